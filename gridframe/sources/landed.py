"""Landed files: reading, routing by path and classifying payloads."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridframe.sources.archives import zip_readable

LANDED_COLUMNS = ["path", "modification_time", "length", "content"]

REJECT_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("reason", T.StringType())])


class Parsed(NamedTuple):
    """Rows a job produced and the files it rejected, with a reason.

    ``docs`` is the parsed-document stage both are derived from; a caller
    that consumes both can persist it so documents are parsed once.
    """

    rows: DataFrame
    rejects: DataFrame
    docs: DataFrame | None = None


@contextmanager
def parsed_once(parsed: Parsed) -> Iterator[Parsed]:
    """Keep the parsed documents while both rows and rejects are written, so each file is parsed once.

    Blocks spill to disk and are recomputed from the landed files if an
    executor is lost.
    """
    docs = parsed.docs
    if docs is not None:
        docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield parsed
    finally:
        if docs is not None:
            docs.unpersist()


def landed_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Scan a landing folder as ``(path, modification_time, length, content)``.

    Paths are made relative to ``folder`` so that their first folders name
    publisher and feed.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(folder)
    rel = relative_path(F.col("path"), folder)
    return df.select(rel.alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content")


SERIES_END = "</TimeSeries>"


def landed_series(spark: SparkSession, folder: str, glob: str = "*.xml") -> DataFrame:
    """Scan a landing folder of market documents series by series, so that several tasks share a large document.

    Returns ``path``, ``modification_time``, ``content`` and ``series_at``.
    ``content`` is what a document holds up to the end of a series (the last
    row of a document: what follows its last series), ``series_at`` grows
    from row to row of a document.  The market document jobs take these rows
    in place of whole files.  Spark's file scans skip empty files.
    """
    parts = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .option("lineSep", SERIES_END).text(folder))
    # A block's rows are read in order by one task.
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    return parts.select(relative_path(F.col("_metadata.file_path"), folder).alias("path"),
                        F.col("_metadata.file_modification_time").alias("modification_time"),
                        F.col("value").alias("content"), place.alias("series_at"))


def relative_path(path: Column, folder: str) -> Column:
    """The part of a file URI after the landing ``folder`` (matched as plain text)."""
    marker = "/" + folder.strip("/") + "/"
    at = F.instr(path, marker)
    return F.when(at > 0, F.substring(path, at + len(marker), 1 << 30)).otherwise(path)


def under(files: DataFrame, *prefixes: str) -> DataFrame:
    """Files whose path starts with one of ``prefixes``; the filter reaches the Parquet scan."""
    cond = None
    for p in prefixes:
        c = F.col("path").startswith(p)
        cond = c if cond is None else (cond | c)
    return files.filter(cond)


def path_part(index: int) -> Column:
    """The ``index``-th folder of the path (0-based)."""
    return F.get(F.split(F.col("path"), "/"), index)


def feed_of() -> Column:
    """First two folders of the path, such as ``entsoe/load``."""
    return F.concat_ws("/", path_part(0), path_part(1))


def text_of(content: str | Column = "content") -> Column:
    """File bytes as UTF-8 text without a byte-order mark; invalid sequences become replacement characters."""
    c = F.col(content) if isinstance(content, str) else content
    text = F.make_valid_utf8(c.cast("string"))
    return F.when(text.startswith("\ufeff"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def is_json(text: Column) -> Column:
    """Whether a text is a JSON array or object of any size."""
    return F.coalesce(F.json_array_length(text).isNotNull() | F.json_object_keys(text).isNotNull(), F.lit(False))


def root_tag(text: Column) -> Column:
    """Name of an XML document's root element, after any declaration and comments."""
    tag = F.regexp_extract(text, r"^\s*(?:<\?[^>]*\?>\s*)?(?:<!--[\s\S]*?-->\s*)*<([A-Za-z_][\w.\-]*:)?([A-Za-z_][\w.\-]*)", 2)
    return F.when(tag != "", tag)


def landing_order(ordinal: Sequence[Column] = (), first_in_file: bool = False) -> list[Column]:
    """Order under which the latest landing wins: landing time, then path, then position in the file.

    With ``first_in_file`` the earliest element of the winning file wins.
    """
    within = [(-o if first_in_file else o) for o in ordinal]
    return [F.col("modification_time"), F.col("path"), *within]


# -- classification --------------------------------------------------------

XML_OK_ROOTS = ("GL_MarketDocument", "Publication_MarketDocument")
NO_DATA_ROOT = "Acknowledgement_MarketDocument"

_XML_PROBE = T.StructType([T.StructField("type", T.StringType()),
                           T.StructField("_corrupt_record", T.StringType())])


def xml_probe(text: Column) -> Column:
    """Well-formedness and top-level ``type`` of an XML text."""
    return F.from_xml(text, _XML_PROBE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})


def scan_documents(files: DataFrame) -> DataFrame:
    """Classify every landed file by feed and document type.

    ``status`` is ``ok`` when the payload parses in its feed's format,
    ``no_data`` for a well-formed acknowledgement document and ``rejected``
    otherwise (empty, broken, wrong root or unknown feed); ``reason`` says
    why.  One row per file, no shuffle.
    """
    text = text_of("content")
    size = F.octet_length("content")
    feed = feed_of()
    publisher = path_part(0)
    is_xml_feed = publisher == "entsoe"
    is_zip_feed = feed == "rte/eco2mix"
    is_json_feed = (((publisher == "rte") & ~is_zip_feed) | (publisher == "elia")
                    | feed.isin("esios/indicators", "ren/hydro"))
    is_text_feed = publisher == "omie"
    probe = xml_probe(F.when(is_xml_feed, text))
    root = root_tag(text)
    well_formed = is_xml_feed & probe["_corrupt_record"].isNull() & root.isNotNull()
    json_ok = is_json(F.when(is_json_feed, text))
    zip_ok = zip_readable(F.when(is_zip_feed, F.col("content")))
    reason = (F.when(size == 0, F.lit("empty"))
              .when(is_xml_feed & ~well_formed, F.lit("malformed_xml"))
              .when(is_xml_feed & (root == NO_DATA_ROOT), F.lit(None))
              .when(is_xml_feed & ~root.isin(*XML_OK_ROOTS), F.lit("unexpected_root"))
              .when(is_zip_feed & ~F.coalesce(zip_ok, F.lit(False)), F.lit("unreadable_archive"))
              .when(is_json_feed & ~json_ok, F.lit("malformed_json"))
              .when(~(is_xml_feed | is_zip_feed | is_json_feed | is_text_feed), F.lit("unknown_feed")))
    status = (F.when(well_formed & (root == NO_DATA_ROOT) & (size > 0), F.lit("no_data"))
              .when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")))
    doc_type = F.when(well_formed, probe["type"])
    return files.select("path", feed.alias("feed"), doc_type.alias("doc_type"), status.alias("status"),
                        size.cast("bigint").alias("length"), reason.alias("reason"))
