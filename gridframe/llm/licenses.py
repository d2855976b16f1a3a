"""Licences named or quoted in texts, found through the rarest words of known notices.

A notice is recognised by words that hardly occur elsewhere: each notice is
indexed by its rarest words in this corpus and their places in it.  Where
several of them stand in a text at the same distances as in the notice, the
notice may begin at a certain word, and it counts if its key phrase stands there
too.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import documents

# ASCII characters other than digits and letters part words.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a licence wherever they stand.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Notice:
    """A licence's usual notice and the phrase that it can't do without; both in lower case."""

    label: str
    text: str
    key: str


# The wording that the licences themselves recommend or open with.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the "
           "license at http www apache org licenses license 2 0", "except in compliance with the license"),
    Notice("gpl-3.0", "this work is licensed under the gnu general public license version 3",
           "gnu general public license version 3"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license as published by the free software foundation", "redistribute it and or modify it"),
    Notice("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu "
           "lesser general public license as published by the free software foundation",
           "gnu lesser general public license"),
    Notice("mit", "released under the mit license", "under the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction",
           "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
           "hereby granted", "for any purpose with or without fee"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
           "mozilla public license v 2 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license",
           "creative commons attribution 4 0 international"),
    Notice("cc-by-sa-4.0", "this work is licensed under a creative commons attribution sharealike 4 0 international "
           "license", "creative commons attribution sharealike 4 0 international"),
)
# Words by which each notice is indexed, and how many must stand at their distances.
INDEXED_WORDS = 8
ALIGNED_WORDS = 3
# A notice's number and its first word's place share a 64-bit number.
_PLACES = 1 << 40


def words_of(text: Column) -> Column:
    """The words of a text in lower case; null gives none."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lower, _BETWEEN), "")


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def rarest_first(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> list[str]:
    """All words of the notices, those in fewest documents first (the highest inverse document frequency)."""
    known = sorted({word for notice in notices for word in notice.text.split()})
    found = docs.select(F.explode(F.array_intersect(_texts(known), words_of(F.col("text")))).alias("word"))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    return sorted(known, key=lambda word: (counts.get(word, 0), word))


def _postings(order: list[str], notices: tuple[Notice, ...]) -> dict[str, list[int]]:
    """For each indexed word, the notices that hold it, with its place taken from the number of the notice."""
    rank = {word: i for i, word in enumerate(order)}
    postings: dict[str, list[int]] = defaultdict(list)
    for number, notice in enumerate(notices, 1):
        words = notice.text.split()
        for word in sorted(set(words), key=rank.__getitem__)[:INDEXED_WORDS]:
            postings[word] += [number * _PLACES - at for at, other in enumerate(words) if other == word]
    return {word: postings[word] for word in order if word in postings}


def _with_beginnings(rows: DataFrame, postings: dict[str, list[int]]) -> DataFrame:
    """Add ``starts``, where notices may begin: numbers of the form notice * _PLACES + place in ``words``."""
    index = F.create_map(*[x for word, places in postings.items() for x in (F.lit(word), F.array(*map(F.lit, places)))])
    places = F.filter(F.transform("words", lambda word, i: F.when(
        F.array_contains("rare", word), F.struct(word.alias("word"), i.alias("at")))), F.isnotnull)
    starts = F.flatten(F.transform(places, lambda hit: F.transform(
        F.element_at(index, hit["word"]), lambda posting: posting + hit["at"])))
    # Sorted, equal beginnings are neighbours: each is taken once, if enough words agree on it.
    often = F.transform(F.array(F.sort_array(starts)), lambda found: F.filter(found, lambda x, i: (
        x == F.get(found, i + (ALIGNED_WORDS - 1))) & ~x.eqNullSafe(F.get(found, i - 1))))[0]
    return rows.withColumn("rare", F.array_intersect(_texts(list(postings)), F.col("words"))).withColumn(
        "starts", F.when(F.size("rare") >= ALIGNED_WORDS, often).otherwise(F.array().cast("array<bigint>")))


def _verified(notices: tuple[Notice, ...]) -> Column:
    """Labels and shares of the notices that begin at ``starts`` with their key phrase in its place."""
    table = F.array(*[F.struct(
        F.lit(notice.label).alias("label"), _texts(notice.text.split()).alias("text"), _texts(notice.key.split()).alias("key"),
        F.lit(len(f" {notice.text} ".split(f" {notice.key} ")[0].split())).alias("at")) for notice in notices])

    def matched(start: Column) -> Column:
        # A notice may begin before the text does, so places are rounded to the nearest notice.
        number = F.floor((start + _PLACES // 2) / _PLACES)
        notice, place = F.element_at(table, number.cast("int")), (start - number * _PLACES).cast("int")
        agree = F.size(F.filter(notice["text"], lambda word, i: word.eqNullSafe(F.get("words", place + i))))
        key = F.slice("words", F.greatest(place + notice["at"], F.lit(0)) + 1, F.size(notice["key"]))
        return F.struct(notice["label"].alias("label"), (agree / F.size(notice["text"])).alias("share"),
                        ((place + notice["at"] >= 0) & (key == notice["key"])).alias("holds"))

    return F.filter(F.transform("starts", matched), lambda match: match["holds"])


def _places_of(name: str, label: str) -> Column:
    """Each place in ``words`` where a name stands, with its label."""
    parts = name.split()
    stands = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (
        F.get("words", i) == parts[0]) & (F.slice("words", i + 1, len(parts)) == _texts(parts)))
    found = F.transform(stands, lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))
    # Most texts are done after a quick look.
    return F.when(F.contains(F.col("joined"), F.lit(f" {name} ")), found).otherwise(
        F.array().cast("array<struct<at:bigint,label:string>>"))


def _joined(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """The licences that each text names or quotes.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id`` and

    - ``n_words``,
    - ``n_base``: places of the phrases in ``NAMES``; ``first_word`` and
      ``last_word``: the first and last of them, in words from 0 (none: null),
    - ``base_labels``: labels of these phrases; ``labels``: with those of the
      notices found; distinct, sorted and comma-joined (none: empty),
    - ``score``: the greatest share of a notice's words that stand in their
      places; 0 without a notice.

    A null text is empty; repeated rows are scanned one by one; an empty table
    gives no rows.  The ranks of words come from all documents.
    """
    postings = _postings(rarest_first(docs, notices), notices)
    rows = _with_beginnings(docs.select("doc_id", words_of(F.col("text")).alias("words")), postings)
    rows = rows.withColumn("joined", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))
    rows = rows.withColumns({"names": F.concat(*[_places_of(*name) for name in NAMES.items()]),
                             "notices": _verified(notices)})
    return rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("names").cast("long").alias("n_base"),
        F.array_min("names.at").alias("first_word"), F.array_max("names.at").alias("last_word"),
        _joined(F.col("names.label")).alias("base_labels"),
        _joined(F.concat("names.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"))


def scan_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The licences in every stored document."""
    return scan_licenses(documents(spark, root, "doc_id", "text"))
