"""What the searches by whole-number inner products share.

Candidates are dealt into shards by a hash of their id, and every shard meets
every query.  A task first takes in the candidates of its shard and builds its
index, then answers the queries batch by batch, so it holds one shard and one
batch, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpline.llm.common import map_batches

MOST_ROWS = 1 << 18
LEAST_ROWS = 1 << 12
QUERY_ROWS = 512


def usable_vectors(vectors: DataFrame, per_unit: int) -> DataFrame:
    """Rows with an id and a vector whose components all give a finite number of levels."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double") * per_unit) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).where(finite)


def asked_once(vectors: DataFrame, is_query: Column) -> DataFrame:
    """One row per query id: the least of repeated ones."""
    others = [c for c in vectors.columns if c != "vec_id"]
    return (vectors.where(is_query).groupBy("vec_id").agg(F.min(F.struct(*others)).alias("row"))
            .select("vec_id", "row.*"))


def shard_count(vectors: DataFrame) -> int:
    """Shards that a task can hold, and as many as there are cores where they don't get too small."""
    rows = vectors.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-rows // MOST_ROWS), min(2 * cores, rows // LEAST_ROWS))


def levels(batch: pa.RecordBatch, per_unit: int) -> np.ndarray:
    """The vectors of one length as rows of whole numbers, ``floor(per_unit * x)``."""
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * per_unit).reshape(len(batch), -1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of every row of ``left`` with every row of ``right``.

    No partial sum exceeds the product of the norms, so the narrowest floats
    that hold that many whole numbers are exact.  Beyond doubles, Python's
    integers are used, and results are held within the range of a long.
    """
    most = np.linalg.norm(left, axis=1).max(initial=0) * np.linalg.norm(right, axis=1).max(initial=0)
    if most < 2.0**52:
        kind = np.float32 if most < 2**23 else np.float64
        return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(left) @ whole(right).T, -(2**63), 2**63 - 1).astype(np.int64)


def best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, in order of group, score, then the smaller id."""
    order = np.lexsort((ids, -score, group))
    sorted_group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group) < k]


def _meet(build: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, held, search = None, [], None
        for batch in batches:
            sizes, asked = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("size", "asked"))
            cuts = np.flatnonzero(np.diff(2 * sizes + asked)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if low == high:
                    continue
                if sizes[low] != size:
                    size, held, search = sizes[low], [], None
                if not asked[low]:
                    held.append(batch.slice(low, high - low))
                    continue
                if held:
                    search, held = build(pa.Table.from_batches(held).combine_chunks().to_batches()[0]), []
                for at in range(low, high if search else low, QUERY_ROWS):
                    yield search(batch.slice(at, min(QUERY_ROWS, high - at)))
    return run


def search_shards(candidates: DataFrame, queries: DataFrame, shards: int, build: Callable, schema: str,
                  first: int = 0, last: int | None = None) -> DataFrame:
    """What every shard from ``first`` to before ``last`` finds for every query.

    ``build`` makes a search function of a shard's candidates; both sides are
    Arrow batches with all columns of ``candidates`` and ``queries``.  Only
    vectors of one length meet.
    """
    last = shards if last is None else last
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    held = candidates.withColumn("shard", shard).where(F.col("shard").between(first, last - 1))
    everywhere = queries.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last - 1))))
    rows = (held.withColumn("asked", F.lit(False))
            .unionByName(everywhere.withColumn("asked", F.lit(True)), allowMissingColumns=True)
            .withColumn("size", F.size("embedding")).withColumn("shard", F.col("shard") - first))
    dealt = rows.repartitionById(last - first, "shard").sortWithinPartitions("size", "asked", "vec_id")
    return map_batches(dealt, _meet(build), schema)
