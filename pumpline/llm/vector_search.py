"""Nearest neighbours by inner product as a block matrix join.

Queries and candidates are cut into blocks; every pair of blocks is one tile.
A tile is first multiplied with 8-bit integers, which bounds each inner
product from both sides; only pairs whose upper bound reaches the k-th best
lower bound are computed again from the original vectors in double precision.
Each query's best of all tiles are then merged.  The bounds are safe, so the
result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpline.llm.common import map_batches
from pumpline.tables import read_table

QUERY_ROWS = 512
TILE_FOUND = "query_id long, vec_id long, score double"


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit levels, the scale of each row, the norm of what rounding lost, and the norm of what is kept."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    levels = np.rint(vectors / scale).astype(np.int8)
    kept = levels * scale
    return levels, scale[:, 0], np.linalg.norm(vectors - kept, axis=1), np.linalg.norm(kept, axis=1)


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best candidates of one tile: query ids, candidate ids and exact scores."""
    q, q_scale, q_lost, q_norm = quantise(queries)
    c, c_scale, c_lost, c_norm = quantise(vectors)
    # Sums of int8 products stay below 2**53, so doubles hold them exactly; 2**24 allows floats for short vectors.
    kind = np.float32 if q.shape[1] <= 1000 else np.float64
    estimate = (q.astype(kind) @ c.astype(kind).T) * q_scale[:, None] * c_scale
    slack = 1e-6 * (q_norm + q_lost)[:, None] * (c_norm + c_lost)
    slack += q_lost[:, None] * (c_norm + c_lost) + q_norm[:, None] * c_lost
    own = query_ids[:, None] == ids
    least = np.where(own, -np.inf, estimate - slack)
    kth = np.partition(least, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(q), -np.inf)
    row, column = np.nonzero((estimate + slack >= kth[:, None]) & ~own)
    score = np.concatenate([(queries[row[i:i + 100_000]] * vectors[column[i:i + 100_000]]).sum(axis=1)
                            for i in range(0, len(row), 100_000)] or [np.zeros(0)])
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return query_ids[row[best]], ids[column[best]], score[best]


def _tiles(k: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for tile in frame.itertuples(index=False):
                sides = [np.frombuffer(x, np.int64) for x in (tile.query_ids, tile.ids)]
                vectors = [np.frombuffer(x, np.float64).reshape(len(i), -1)
                           for x, i in zip((tile.queries, tile.vectors), sides, strict=True)]
                found = tile_neighbours(sides[0], vectors[0], sides[1], vectors[1], k)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))
    return run


def _packed(rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                for at in range(0, len(same), rows):
                    block = same.slice(at, rows)
                    vectors = block.column("embedding").flatten().to_numpy(zero_copy_only=False)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size], pa.int32()), pa.array([block.column("vec_id").to_numpy().tobytes()]),
                         pa.array([vectors.tobytes()])], ["size", "ids", "vectors"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = 8192) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query``
    holds are searched against all rows but those with their own ``vec_id``.
    The score is the inner product in double precision, highest first, ties
    by the smaller ``vec_id``.  Null and zero vectors, vectors with a null or
    non-finite component and rows without ``vec_id`` take no part; vectors of
    different length are never compared.  Repeated rows are separate
    candidates, but one query: of its vectors the least one is asked.  With fewer than ``k`` candidates all are returned.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select("vec_id", F.col("embedding").cast("array<double>"), is_query.alias("asked"))
              .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
              .where(F.exists("embedding", lambda x: x != 0)))
    sized = lambda rows: rows.select("vec_id", "embedding", F.size("embedding").alias("size"))
    packed = "size int, ids binary, vectors binary"
    cells = max(1, -(-vectors.count() // block_rows))
    asked = usable.where("asked").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    queries = map_batches(sized(asked), _packed(QUERY_ROWS), packed).select(
        "size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"))
    # The cell follows from the id, so a task that runs again packs the same vectors.
    cell = F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int")
    candidates = map_batches(sized(usable).repartitionById(cells, cell), _packed(block_rows), packed).withColumn(
        "cell", F.spark_partition_id())
    found = candidates.join(queries, ["size", "cell"]).mapInPandas(_tiles(k), TILE_FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
