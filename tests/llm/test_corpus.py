"""Corpus operations against plain-Python readings.  All texts and pages here are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridframe.llm import common, mixing, near_duplicates, neighbours, packing, quality, repeated_text, sharding, toxicity, url_filter, warc
from gridframe.llm.partenum import SPARE_BITS, signatures
from gridframe.llm.shingles import ShingleSets
from gridframe.llm.suffixes import deep_shallow_order

WORDS = [f"w{i}x" for i in range(400)]
SCHEMA = "doc_id long, text string, source string, rows int, kept string"


def sample_docs(spark, n=60):
    """Prose, copies, near copies, shared passages, periodic and odd texts, with clashing extra columns."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice([3, 60, 200]))) for _ in range(n)]
    base = rng.choices(WORDS, k=150)
    texts += [" ".join(base), " ".join(base), " ".join([*base[:70], "CHANGED", *base[71:]]), "again and " * 120]
    texts += ["é" * 300 + " ".join(base[:90]), None, "", "   ", "One", "one"]
    return spark.createDataFrame([(i, t, "big" if i % 3 else None, i, "x") for i, t in enumerate(texts)], SCHEMA)


def test_sorting_orders_long_common_prefixes():
    rng = random.Random(1)
    strings = list({b"p" * 60 + bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(300)})
    assert [strings[i] for i in deep_shallow_order(strings)] == sorted(strings)


def test_mix_keeps_every_row_and_the_weights(spark):
    docs = sample_docs(spark, 900)
    mixed = mixing.mix_sources(docs, {"big": 1.0}).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(docs.count()))
    assert len({(r.mix_slot, r.mix_rank) for r in mixed}) == len(mixed)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def order_of_sources(spark, rows, weights):
    """The sources of made-up documents in mixed order."""
    docs = spark.createDataFrame([(s, n) for s, n in rows.items()], "source string, n int").select(
        "source", F.explode(F.sequence(F.lit(1), "n")).alias("i")).select("source", F.xxhash64("source", "i").alias("doc_id"))
    return [r.source for r in mixing.mix_sources(docs, weights).orderBy("mix_slot", "mix_rank").collect()]


def test_sources_stay_within_one_block_of_their_exact_share(spark):
    rows = {"hot": 50_000} | {f"s{i}": 100_000 // 19 for i in range(19)}
    weights = {s: 1 / 3 if s == "hot" else 2 / 57 for s in rows}
    order, done = order_of_sources(spark, rows, weights), Counter()
    assert len(order) == sum(rows.values())
    for place, source in enumerate(order[:149_000], 1):
        done[source] += 1
        assert abs(done[source] - place * weights[source]) < mixing.BLOCK_ROWS
        assert abs(done["hot"] - place / 3) < mixing.BLOCK_ROWS


def test_forty_thousand_sources_stay_within_one_block(spark):
    rows = {f"s{i}": 2 for i in range(40_000)} | {"hot": 80_000}
    order, done = order_of_sources(spark, rows, {s: 0.5 if s == "hot" else 0.5 / 40_000 for s in rows}), Counter()
    for place, source in enumerate(order, 1):
        done[source] += 1
        assert abs(done["hot"] - place / 2) < mixing.BLOCK_ROWS
        assert abs(done[source] - place / 80_000) < mixing.BLOCK_ROWS or source == "hot"


def test_vanishing_weights_come_last(spark):
    order = order_of_sources(spark, {"a": 30, "b": 30, "c": 5}, {"a": 1.0, "b": 1.0, "c": 1e-300})
    assert set(order[-4:]) == {"c"} and abs(order[:30].count("a") - 15) <= 1


def test_small_sources_keep_their_share_while_they_last(spark):
    order = order_of_sources(spark, {"large": 60_000, "small": 1000}, {"large": 1.0, "small": 1.0})
    assert abs(order[:2000].count("small") - 1000) <= 1


def test_each_of_many_sources_keeps_its_own_weight(spark):
    rows = {f"s{i}": 200 for i in range(300)} | {"wanted": 100}
    order = order_of_sources(spark, rows, {s: 300.0 if s == "wanted" else 1.0 for s in rows})
    assert abs(order[:200].count("wanted") - 100) < 20
    assert order_of_sources(spark, {"a": 50, "b": 50}, {"b": 1.0}) == ["b"] * 50 + ["a"] * 50


def test_quality_counts(spark):
    rows = quality.judge_quality(sample_docs(spark)).collect()
    texts = {r.doc_id: r.text or "" for r in sample_docs(spark).collect()}
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert not (row.base_failed and row.kept)


def test_severity_grades_held_out_texts():
    rng = random.Random(5)
    grades = [i % 3 for i in range(600)]
    texts = pa.array([" ".join([*rng.choices(WORDS, k=20), *["nasty"] * (g > 0), *["vile"] * (g > 1)]) for g in grades])
    row, feature = toxicity.text_features(texts.slice(0, 400))
    model = toxicity.fit_severity(row, feature, np.array(grades[:400]))
    severity = model.above(texts.slice(400)).sum(axis=1)
    assert (np.diff(model.thresholds) > 0).all()
    assert (np.round(severity) == grades[400:]).mean() > 0.95


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    rows = sharding.shard_documents(sample_docs(spark)).collect()
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    assert next(r for r in rows if r.doc_id == 65).size == 1


def test_aliases_of_a_blocked_page_are_blocked(spark):
    link = '<link rel="canonical" href="https://a.com/de/x">'
    pages = spark.createDataFrame(
        [(1, "http://b.net/1", link), (2, "http://a.com/de/x", ""), (3, "http://c.org/", link), (4, None, None), (5, "http://d.net/", "")],
        "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages.where("page_id != 3")).collect()}
    assert got == {1: "block", 2: "block", 4: "allow", 5: "allow"}
    assert {r.page_id: r.verdict for r in url_filter.filter_urls(pages).collect()}[1] == "allow"


def test_rules_on_folders_reach_aliases(spark):
    def link(url):
        return f'<link rel="canonical" href="{url}">'

    pages = spark.createDataFrame(
        [(1, "http://b.net/1", link("http://x.com/de/")), (2, "http://b.net/2", link("http://y.com/fr/")),
         (3, "http://z.com/de/3", link("http://b.net/2")), (4, "http://b.net/4", link("http://w.com/de")), (5, "http://w.com/de/", "")],
        "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "block"}


def test_archives_keep_payloads_and_refer_to_the_first_copy(spark, tmp_path):
    payloads = {1: b"a\r\n\r\nb" * 40, 2: b"a\r\n\r\nb" * 40, 3: b"", 4: b"short"}
    body = b"filedesc://x 0.0.0.0 20240101000000 text/plain 9\n1 0 made\n"
    for page, payload in payloads.items():
        content = b"HTTP/1.1 200 OK\r\nX-Page-Id: %d\r\n\r\n" % page + payload
        body += b"\nhttp://a/%d 192.0.2.1 20240101000000 text/html %d\n" % (page, len(content)) + content
    archives = spark.createDataFrame([("x.arc", bytearray(body)), ("empty", None)], "path string, content binary")
    rows = {r.page_id: r for r in warc.convert_archives(archives, str(tmp_path / "out")).collect()}
    assert {p: (r.payload_bytes, r.payload_digest) for p, r in rows.items()} == {
        p: (len(b), hashlib.sha256(b).hexdigest()) for p, b in payloads.items()}
    assert {p: r.refers_to for p, r in rows.items()} == {1: None, 2: 1, 3: None, 4: None}


def test_repeated_strings_go_everywhere(spark):
    docs, length = sample_docs(spark), 100
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    starts = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for row in repeated_text.remove_repeats(docs, length).collect():
        text = texts[row.doc_id]
        gone = {i + j for i in range(len(text) - length + 1) if starts[text[i:i + length]] > 1 for j in range(length)}
        rest = bytes(b for i, b in enumerate(text) if i not in gone)
        assert (row.n_removed, row.kept_sha256) == (len(gone), hashlib.sha256(rest).hexdigest())
    assert repeated_text.cut_texts(docs, length).columns == docs.columns


def test_repeated_strings_go_from_documents_without_an_id(spark):
    shared, copy = "shared " * 3 + "".join(f"passage {i} " for i in range(20)), "".join(f"copy {i} " for i in range(30))
    texts = [(None, "one " + shared), (1, "two " + shared), (None, copy), (None, copy), (2, copy[:150] + "end"), (None, "alone " * 3)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = Counter((r.doc_id, r.n_bytes, r.n_bytes - r.n_removed) for r in repeated_text.remove_repeats(docs, 100).collect())
    # The space before the shared passage is part of it.
    assert rows == Counter((i, len(t), left) for (i, t), left in zip(texts, (3, 3, 0, 0, 3, 18), strict=True))


def test_texts_without_copies_are_not_shuffled(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    # As on a large corpus, where the documents that go are too many to be sent to every task.
    spark.conf.set(setting, "-1")
    try:
        words = F.concat_ws(" ", *(F.concat(F.lit(f"w{i}x"), F.least("id", F.lit(38))) for i in range(9)))
        docs = spark.range(0, 40, 1, 4).select(F.col("id").alias("doc_id"), words.alias("text"))
        kept = near_duplicates.one_of_each(docs).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.doc_id: r.part for r in kept} == {i: i // 10 for i in range(39)}


def test_marks_miss_no_row_with_a_partner(spark, monkeypatch):
    monkeypatch.setattr(common, "MARK_BITS", 1 << 12)
    rows = spark.range(2000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"))
    others = rows.where("k is null or k % 20 = 0").withColumnRenamed("k", "other")
    found = common.marked(rows, [F.col("k")], others, [F.col("other")], "near").where("near").collect()
    assert {r.k for r in found} >= {None, *range(20, 2000, 20)}
    assert len(found) < 300


def test_near_duplicates_equal_all_pairs(spark):
    docs = sample_docs(spark)
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in range(3):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.similar_documents(docs, 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_a_shared_passage_does_not_join_documents_into_one_group(spark):
    rng = random.Random(8)
    passage = rng.choices(WORDS, k=80)
    texts = [[*passage, *rng.choices(WORDS, k=120)] for _ in range(150)]
    texts += [[*text[:199], "changed"] for text in texts[:20]]
    docs = spark.createDataFrame([(" ".join(text),) for text in texts], "text string")
    signed = docs.mapInArrow(near_duplicates._sign(4, 85), "signature long, number long, spare long")
    holders = Counter(r.signature for r in near_duplicates._telling(signed).distinct().collect())
    assert max(holders.values()) == 2


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_similar_sets_meet_without_their_spare_signatures(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for size in [1, 2, 3, 5, 8, 13, 30, 60, 150, 400, 1000] * 4:
        one = rng.integers(0, 2**64, size, np.uint64)
        # As many elements go as the similarity allows, or some go and others come.
        gone = size * (100 - percent) // 100
        swapped = size * (100 - percent) // (100 + percent)
        sets += [one, one[gone:], np.append(one[swapped:], rng.integers(0, 2**64, swapped, np.uint64))]
    sets = [np.unique(s) for s in sets]
    row, signature, spare = signatures(ShingleSets(np.concatenate(sets), np.cumsum([0, *map(len, sets)])), percent)
    held = Counter(signature.tolist())
    kept = [set() for _ in sets]
    for at in range(len(sets)):
        for band in np.unique(spare[row == at]):
            own = sorted(signature[(row == at) & (spare == band)].tolist(), key=lambda s: (-held[s], s))
            kept[at].update(own[int(band) & ((1 << SPARE_BITS) - 1):])
    for at in range(0, len(sets), 3):
        assert kept[at] & kept[at + 1] and kept[at] & kept[at + 2]


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(4)
    a, b, c = (" ".join(rng.choices(WORDS, k=80)) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, a), (4, c), (5, c + " more"), (6, None), (6, None), (7, ""), (None, b), (None, "alone")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (3, b), (4, c), (6, None), (7, ""), (None, "alone")])


def test_packing_places_every_token_once():
    lengths = [random.Random(7).randint(1, 3000) for _ in range(200)]
    held = Counter()
    for window, pieces in packing.pack(lengths):
        assert sum(n for _, _, n in pieces) == window and window & (window - 1) == 0
        held.update((d, s + i) for d, s, n in pieces for i in range(n))
    assert held == Counter((d, i) for d, n in enumerate(lengths) for i in range(n))


def test_sequences_follow_the_order_of_documents():
    lengths = [random.Random(i).randint(1, 3000) for i in range(300)]
    first = [pieces[0][0] for _, pieces in packing.pack(lengths)]
    assert first == sorted(first)


def test_steps_are_full_across_small_tasks(spark):
    rows = [((task << packing.TASK_BITS) + n, 0, 1024 if n < 3 else 256, n % 3) for task in range(200) for n in range(6)]
    packed = spark.createDataFrame(rows, "sequence_id long, offset long, window int, tier_place long")
    tokens, tiers = Counter(), Counter()
    for row in packing.with_step_groups(packed).collect():
        tokens[row.step_group] += row.window
        tiers[row.step_group, row.window] += 1
    assert len(tokens) == 6 and all(abs(n - packing.STEP_TOKENS) < 8192 for n in tokens.values())
    assert set(tiers.values()) == {100}


def test_packed_corpus_follows_the_mix(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    # Made-up texts: those of one source are long, those of the other short.
    docs = spark.createDataFrame([(i, "long" if i % 2 else "short", "word " * (900 if i % 2 else 300)) for i in range(2000)],
                                 "doc_id long, source string, text string")
    corpus_pipeline.mix(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    packed = corpus_pipeline.pack(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    rows = packed.where("start = 0").orderBy("sequence_id", "offset").collect()
    assert len(rows) == 2000
    assert all(400 < sum(r.doc_id % 2 for r in rows[at:at + 1000]) < 600 for at in (0, 500, 1000))


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 8))
    vectors[10] = vectors[20] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for q in range(0, 300, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -9
        assert [r.vec_id for r in got if r.query_id == q] == np.lexsort((np.arange(300), -near))[:5].tolist()


def test_ties_beyond_the_nearest_few_go_to_smaller_ids(spark):
    rng = np.random.default_rng(3)
    # Sixty made-up vectors in one direction, the longest first, and some far too small to square.
    same = rng.standard_normal(8)
    rows = [(i, (same * 2.0 ** (60 - i)).tolist()) for i in range(60)] + [(70 + i, (rng.standard_normal(8) * 1e-200).tolist()) for i in range(9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id").isin(50, 70), share=1.0).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found[:5]] == [0, 1, 2, 3, 4]
    assert len(found) == 10 and all(abs(r.score) <= 1 + 1e-12 for r in found)


def test_lines_of_form_feeds_hold_no_word(spark):
    rows = [(1, "ff\nff\nf"), (2, "\f\n\f\n\x0b \f"), (3, "a\f\na\f")]
    found = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_dup_lines for r in found} == {1: 1, 2: 0, 3: 1}


def test_urls_without_a_host_have_no_aliases(spark):
    link = '<link rel="canonical" href="http://a.com/de/x">'
    pages = spark.createDataFrame([(1, "about:blank", link), (2, "mailto:x", ""), (3, None, link), (4, "http:///y", link), (5, "http://b.net/", link)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages).collect()}
    assert got == {1: "allow", 2: "allow", 3: "allow", 4: "allow", 5: "block"}
