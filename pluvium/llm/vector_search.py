"""Exact top-k search by inner product over a pivot-distance index.

Inner products become distances: with one extra component every vector gets
the same length, and then the largest product is the smallest distance. The
index keys each vector by its nearest pivot and its distance from it, cut
into rings around the pivot and stored in blocks.

A query first looks into the ring that it lies in itself, which gives a score
that the result must reach. By the triangle inequality no vector of a ring
can be nearer than the ring's distance from the query, so only rings that may
still hold a better score are searched. Rings are dealt out in buckets of
bounded size; queries travel to them in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvium.runtime import fresh_dir, write_and_read

PIVOTS = 16
RINGS = 4
_SAMPLE = 2048  # vectors that the pivots are chosen from
_BLOCK = 1024
_BUCKET_ROWS = 65536
_QUERY_BLOCK = 256
_EXACT = 2**53  # floating point products of integers are exact below this
_FIELDS = "key long, ids binary, vectors binary"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows of equal width; shorter ones are filled with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component added that brings all of them to the same length."""
    x = vectors.astype(np.float64)
    return np.column_stack([x, np.sqrt(np.maximum(longest - (x * x).sum(axis=1), 0))])


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def choose_pivots(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters of a sample."""
    centres = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(sample, centres).argmin(axis=1)
        centres = np.array([sample[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """Per query the positions of its ``k`` best scores, ties to the smaller id; scores of -1 << 62 do not count."""
    kept = []
    for row in scores:
        at = np.flatnonzero(row > -(1 << 62))
        if len(at) > k:
            at = at[row[at] >= np.partition(row[at], -k)[-k]]
        kept.append(at[np.lexsort((ids[at], -row[at]))[:k]])
    return kept


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, pivots: int = PIVOTS, rings: int = RINGS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every query.

    Both tables have columns id (long) and vector (array of long). Returns
    query_id, rank (from 1), id and score; equal scores go to the smaller id,
    and a query with fewer candidates gets all of them. A row is no candidate
    for the query of its own id. Vectors of different lengths are compared as
    if the shorter ended in zeros. Rows with a null id or vector take no part;
    of queries that share an id the smallest vector counts.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "vector-search")
    usable = "id is not null and vector is not null"
    vectors = vectors.select("id", "vector").where(usable)
    queries = queries.select("id", "vector").where(usable).groupBy("id").agg(F.min("vector").alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    shape = vectors.unionByName(queries).agg(F.max(F.size("vector")).alias("width"), F.max(squares).alias("longest")).first()
    width, longest = shape["width"] or 0, shape["longest"] or 0.0
    number = np.float64 if longest < _EXACT else np.int64

    sample = vectors.orderBy(F.xxhash64(F.lit(11), "id"), "id").limit(_SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    centres = choose_pivots(_lifted(_matrix(sample, width), longest), pivots)

    @F.pandas_udf("pivot int, distance double")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = _distances(_lifted(_matrix(pa.array(batch, pa.list_(pa.int64())), width), longest), centres)
            yield pd.DataFrame({"pivot": away.argmin(axis=1), "distance": away.min(axis=1)})

    placed = write_and_read(vectors.withColumn("p", place("vector")).select("id", "vector", "p.*"), f"{folder}/placed")
    cuts = placed.groupBy("pivot").agg(F.percentile_approx("distance", [i / rings for i in range(1, rings)], 1000).alias("cuts")).collect()
    edges = np.full((len(centres), rings - 1), np.inf)
    for row in cuts:
        edges[row["pivot"]] = row["cuts"]
    edge = F.array(*[F.array(*map(F.lit, map(float, e))) for e in edges])
    ring = F.size(F.filter(edge[F.col("pivot")], lambda e: e < F.col("distance")))
    placed = placed.withColumn("ring", F.col("pivot") * rings + ring)
    directory = placed.groupBy("ring").agg(F.min("distance").alias("low"), F.max("distance").alias("high"), F.count(F.lit(1)).alias("n"))
    directory = sorted(directory.collect())  # one row per ring, a fixed number
    names, low, high, held = (np.array(c) for c in zip(*directory))
    buckets = -(-held // _BUCKET_ROWS)
    first_key = np.concatenate([[0], np.cumsum(buckets)])
    keys = F.create_map(*[F.lit(int(x)) for pair in zip(names, first_key) for x in pair])
    spread = F.create_map(*[F.lit(int(x)) for pair in zip(names, buckets) for x in pair])
    key = keys[F.col("ring")] + F.pmod(F.xxhash64("id"), spread[F.col("ring")])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own, ids, x = b.column(0).to_numpy(), b.column(1).to_numpy(), _matrix(b.column(2), width)
            for one in np.unique(own):
                rows = np.flatnonzero(own == one)
                for at in (rows[i : i + _BLOCK] for i in range(0, len(rows), _BLOCK)):
                    yield _block_row(one, ids[at], x[at])

    index = placed.select(key.cast("long").alias("key"), "id", "vector").repartition("key", F.pmod(F.xxhash64("id"), F.lit(16)))
    index = write_and_read(index.sortWithinPartitions("key").mapInArrow(block, _FIELDS), f"{folder}/index")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of queries for every bucket that may hold results; without a threshold, for their own ring."""
        for b in batches:
            all_ids, all_x, all_least = b.column(0).to_numpy(), _matrix(b.column(1), width), b.column(2).to_numpy(zero_copy_only=False)
            for i in range(0, len(all_ids), _QUERY_BLOCK):
                part = slice(i, i + _QUERY_BLOCK)
                ids, x, least = all_ids[part], all_x[part], all_least[part].astype(np.float64)
                away = _distances(np.column_stack([x.astype(np.float64), np.zeros(len(x))]), centres)[:, names // rings]
                gap = np.maximum(np.maximum(low - away, away - high), 0)
                reach = ((x.astype(np.float64) ** 2).sum(axis=1)[:, None] + longest - gap**2) / 2
                slack = 1 + 1e-9 * longest  # for rounding in the distances
                nearest = np.arange(len(names)) == gap.argmin(axis=1)[:, None]
                needed = np.where(np.isnan(least)[:, None], nearest, reach + slack >= least[:, None])
                for r in range(len(names)):
                    at = np.flatnonzero(needed[:, r])
                    for one in range(first_key[r], first_key[r + 1]) if len(at) else ():
                        yield _block_row(one, ids[at], x[at], np.nan_to_num(least[at], nan=-np.inf))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for asked, q, floor, ids, x in zip(*(c.to_pylist() for c in b.columns)):
                asked, ids, floor = np.frombuffer(asked, np.int64), np.frombuffer(ids, np.int64), np.frombuffer(floor)
                q, x = (np.frombuffer(m, np.int64).reshape(n, width).astype(number) for m, n in ((q, len(asked)), (x, len(ids))))
                scores = (q @ x.T).astype(np.int64)
                scores[(asked[:, None] == ids) | (scores < floor[:, None])] = -(1 << 62)
                best = _best(scores, ids, k)
                rows = np.repeat(np.arange(len(asked)), [len(at) for at in best])
                at = np.concatenate(best)
                yield pa.RecordBatch.from_arrays([pa.array(asked[rows]), pa.array(ids[at]), pa.array(scores[rows, at])], ["query_id", "id", "score"])

    def results(thresholds: DataFrame) -> DataFrame:
        asked = thresholds.mapInArrow(ask, f"{_FIELDS}, least binary")
        asked = asked.select("key", F.col("ids").alias("asked"), F.col("vectors").alias("q"), "least")
        pairs = asked.join(index, "key").select("asked", "q", "least", "ids", "vectors")
        found = pairs.mapInArrow(search, "query_id long, id long, score long")
        best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

    queries = write_and_read(queries, f"{folder}/queries")
    near = results(queries.withColumn("least", F.lit(None).cast("double")))
    reached = write_and_read(near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least")), f"{folder}/reached")
    found = results(queries.join(reached, "id", "left").select("id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least")))
    return found.select("query_id", "rank", "id", "score")


def _block_row(key: int, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray | None = None) -> pa.RecordBatch:
    """One row holding a block of ids and vectors as binary columns."""
    parts = {"ids": ids.astype(np.int64), "vectors": vectors} | ({} if least is None else {"least": least})
    columns = [pa.array([int(key)], pa.int64()), *(pa.array([np.ascontiguousarray(p).tobytes()], pa.binary()) for p in parts.values())]
    return pa.RecordBatch.from_arrays(columns, ["key", *parts])
