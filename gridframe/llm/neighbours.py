"""Approximate nearest neighbours by a forest of sorted hash strings.

Every tree gives each vector a string of 64 bits, one for the side of each of
its random planes on which the vector lies, and keeps the strings sorted.
Vectors that share a prefix with a query are a range of that array.  A search
descends to the longest prefixes that match and then ascends in all trees at
once, one bit at a time, until enough candidates share what is left.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.llm.common import stored

_U = np.uint64
BITS = 64
TREES = 48
# Share of a part's vectors compared exactly with each query, and the least number of them.  Vectors spread evenly over
# all directions, the hardest case, need as large a share to find nine in ten of the nearest.
CANDIDATE_SHARE = 0.4
LEAST_CANDIDATES = 600
# Two ways to compute one cosine differ by less.
ROUNDING = 1e-9
# Rows of one part of the index, and queries that search it in one task.
PART_ROWS = 16_384
BLOCK_QUERIES = 4096


class PrefixForest:
    """Sorted hash strings of some vectors (rows of a matrix), for ``trees`` sets of planes."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 11):
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], BITS))
        strings = [self._strings(vectors, planes) for planes in self.planes]
        self.rows = [np.argsort(s, kind="stable") for s in strings]
        self.strings = [s[rows] for s, rows in zip(strings, self.rows, strict=True)]

    @staticmethod
    def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        sides = (vectors @ planes > 0).astype(_U)
        return (sides << np.arange(BITS - 1, -1, -1, dtype=_U)).sum(axis=1, dtype=_U)

    def search(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each query, at least ``wanted`` distinct rows if there are as many, closest prefixes first to be taken."""
        keys = [self._strings(queries, planes) for planes in self.planes]
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
        active = np.arange(len(queries))
        for depth in range(BITS, -1, -1):
            if not len(active):
                break
            free = _U((1 << (BITS - depth)) - 1)
            ranges = [(np.searchsorted(s, k[active] & ~free), np.searchsorted(s, k[active] | free, "right"))
                      for s, k in zip(self.strings, keys, strict=True)]
            enough = np.flatnonzero(sum(high - low for low, high in ranges) >= (wanted if depth else 0))
            kept = np.ones(len(active), bool)
            for i in enough:
                rows = np.unique(np.concatenate([r[low[i]:high[i]] for r, (low, high) in zip(self.rows, ranges, strict=True)]))
                if len(rows) >= min(wanted, len(self.rows[0])) or not depth:
                    found[active[i]] = rows
                    kept[i] = False
            active = active[kept]
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search_part(index_ids: np.ndarray, index: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                k: int, share: float = CANDIDATE_SHARE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows found for each query: (query id, row id, cosine).

    Equal vectors are indexed once.  Only the k + 1 smallest ids of each can
    be among the nearest, as ties go to smaller ids.
    """
    order = np.argsort(index_ids, kind="stable")
    index_ids, index = index_ids[order], np.ascontiguousarray(index[order])
    _, first, same = np.unique(index.view(np.dtype((np.void, index.shape[1] * index.itemsize))).ravel(),
                               return_index=True, return_inverse=True)
    by_vector = np.argsort(same, kind="stable")
    starts = np.searchsorted(same[by_vector], np.arange(len(first) + 1))
    distinct, own = _scaled(index[first]), _scaled(queries)
    distinct_norms = _norms(distinct)
    own_norms = _norms(own)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    forest = PrefixForest(distinct / distinct_norms[:, None])
    wanted = max(LEAST_CANDIDATES, ceil(share * len(distinct)))
    for q, rows in enumerate(forest.search(own / own_norms[:, None], wanted)):
        near = np.einsum("ij,j->i", distinct[rows] / distinct_norms[rows, None], own[q] / own_norms[q])
        # All that rounding could put among the nearest are scored exactly; one of the k + 1 may be the query itself.
        best = np.flatnonzero(near >= np.partition(near, -min(k + 1, len(near)))[-min(k + 1, len(near))] - ROUNDING)
        members = [index_ids[by_vector[starts[r]:min(starts[r + 1], starts[r] + k + 1)]] for r in rows[best]]
        ids = np.concatenate(members)
        vectors = np.repeat(distinct[rows[best]], [len(m) for m in members], axis=0)
        score = np.einsum("ij,ij->i", vectors, np.broadcast_to(own[q], vectors.shape)) / (
            np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) * np.sqrt(np.einsum("i,i->", own[q], own[q])))
        other = ids != query_ids[q]
        ids, score = ids[other], score[other]
        top = np.lexsort((ids, -score))[:k]
        out.append((np.full(len(top), query_ids[q]), ids[top], score[top]))
    return tuple(np.concatenate(part) for part in zip(*out, strict=True))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors whose largest component is near 1, by a power of two: no cosine changes and all squares are in range."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def usable(vector: str) -> F.Column:
    """Neither null nor all zeros, and only finite components."""
    return F.expr(f"{vector} is not null and exists({vector}, x -> x <> 0) and "
                  f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 5, share: float = CANDIDATE_SHARE) -> DataFrame:
    """The ``k`` rows nearest by cosine to every row that ``is_query`` picks.

    Reads ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.  Unusable
    vectors take no part, and vectors are compared with those of their own
    length.  The index is cut into parts of bounded size, the queries into
    blocks, and every block searches every part; the best of all parts remain.
    ``share`` of a part's vectors are compared with a query; 1 finds the exact
    result.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        is_query.alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, blocks = max(1, ceil(total / PART_ROWS)), max(1, ceil(asking / BLOCK_QUERIES))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    block = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int")
    columns = [F.size("embedding").alias("dimensions"), "vec_id", "embedding"]
    index = rows.select(part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                        F.lit(False).alias("asks"), *columns)
    queries = rows.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                                        block.alias("block"), F.lit(True).alias("asks"), *columns)

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, matrix = table.column("vec_id").to_numpy(), _matrix(table.column("embedding"))
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if asks.any() and not asks.all():
            found = search_part(ids[~asks], matrix[~asks], ids[asks], matrix[asks], k, share)
        return pa.table(dict(zip(["query_id", "vec_id", "score"], found, strict=True)))

    found = index.unionByName(queries).groupBy("part", "block", "dimensions").applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors of every stored vector whose number is divisible by 50."""
    return nearest(stored(spark, root, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 50 == 0)
