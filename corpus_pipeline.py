"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near duplicates stays, long
passages that several documents share are cut out, the sources are interleaved
to target weights, and what remains is packed.  Each stage reads what the one
before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridframe.llm import mixing, near_duplicates, packing, repeated_text, toxicity
from gridframe.llm.common import documents, shared_folder, stored

# Shared passages of so many bytes (about 40 words) are cut out.
PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of low expected severity; the model is fitted on the labelled ones."""
    labels = stored(spark, root, "labels", "doc_id", "toxic")
    return toxicity.without_toxic(docs, toxicity.train_severity(docs, labels, "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest ``doc_id``, of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents without the passages that occur more than once."""
    return repeated_text.cut_texts(docs, PASSAGE_BYTES)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with the times at which they come up, which keep every source near its target weight."""
    return mixing.mix_times(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in training sequences, which are numbered in the order of the mix."""
    # Files are not read in the order they were written in, so the documents are sorted here.
    return packing.pack_documents(mixing.in_mixed_order(docs), os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_shared_passages),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written to the shared checkpoint folder."""
    docs = documents(spark, root)
    folder = shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
