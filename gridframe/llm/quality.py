"""Quality rules run as a short-circuit cascade.

A document is rejected by the first rule that it breaks, and later rules are
not evaluated for it.  The order matters for the cost alone, so it is chosen
from a sample: rules that reject most per second of work come first.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import documents

_SPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
# About how many documents the costs and rejections are measured on.
SAMPLE_ROWS = 2000

# Rules that each accept or reject a text on its own.  True: rejected.
RULES: dict[str, str] = {
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars > 12 * n_words or word_chars < 2 * n_words",
    "repeated_lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * size(split(text, '\\n'))",
    # Texts without two capitals in a row are done after a quick look.
    "shouting": "text rlike '\\\\p{Lu}{2}' and 2 * length(regexp_replace(text, '\\\\P{Lu}+', '')) > word_chars",
    "no_sentence_end": "not text rlike '[.!?\u2026\u3002\uff01\uff1f]'",
}

# Words within three-word windows that occur more than once in `words`.  Windows
# are compared by a hash with the window's position in its lowest bits: sorted,
# equal windows are neighbours (the two cut short at the end match no whole one).
# Each step is bound to a lambda variable, because the optimizer copies plain
# columns into the filters that use them.
REPEATED_WORDS = """
transform(array(words), w -> transform(array(length(bin(size(w)))), bits ->
    transform(array(sort_array(transform(w, (x, i) ->
        shiftleft(shiftright(xxhash64(x, get(w, i + 1), get(w, i + 2)), bits), bits) | i))), keys ->
    aggregate(
        sort_array(transform(filter(keys, (x, i) ->
            shiftright(get(keys, i - 1) ^ x, bits) <=> 0L or shiftright(get(keys, i + 1) ^ x, bits) <=> 0L),
            x -> x & (shiftleft(1L, bits) - 1L))),
        named_struct('n', 0L, 'last', -3L),
        (s, p) -> named_struct('n', s.n + least(3L, p - s.last), 'last', p), s -> s.n))[0])[0])[0]
"""


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``words`` and the base counts to rows with a ``text``."""
    rows = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn(
        "words", F.array_remove(F.split("text", _SPACE), ""))
    without = F.col("text")
    for symbol in SYMBOLS:
        without = F.replace(without, F.lit(symbol), F.lit(""))
    lines = """transform(array(filter(split(text, '\\n'), line -> trim(BOTH ' \\t\\u000b\\u000c\\r' FROM line) <> '')),
        lines -> size(lines) - size(array_distinct(lines)))[0]"""
    return rows.select(
        *docs.columns, "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(without)).cast("long").alias("n_symbols"),
        F.expr(lines).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") < 3, F.lit(0).cast("long")).otherwise(F.expr(REPEATED_WORDS)).alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def _seconds(rows: DataFrame, rule: str | None) -> tuple[float, int]:
    """The shorter of two runs over the sample, and the rejected rows."""
    times, rejected = [], 0
    for _ in range(2):
        start = time.perf_counter()
        rejected = rows.agg(F.count_if(F.expr(rule) if rule else F.lit(False))).first()[0]
        times.append(time.perf_counter() - start)
    return min(times), rejected


def order_rules(docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names, most rejections per second first, as measured on about ``sample_rows`` documents."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = with_statistics(docs.sample(share, 7)).where(~base_failed()).persist()
    try:
        idle = _seconds(sample, None)[0]
        gain = {}
        for name, rule in rules.items():
            seconds, rejected = _seconds(sample, rule)
            gain[name] = rejected / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(gain, key=lambda name: (-gain[name], name))


def judge_quality(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Count what every text holds and decide whether it is kept.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` and ``kept``.  A null or empty text has zero counts and
    fails; repeated rows are judged one by one; an empty table gives no rows.
    """
    rows = docs.select("doc_id", "text")
    rejected = F.when(base_failed(), True)
    for name in order_rules(rows, rules):
        rejected = rejected.when(F.expr(rules[name]), True)
    return with_statistics(rows).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~rejected.otherwise(False)).alias("kept"))


def judge_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict on every stored document."""
    return judge_quality(documents(spark, root, "doc_id", "text"))
