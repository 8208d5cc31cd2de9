"""Exact search for the highest inner products with ball trees.

Each shard of the candidates is a ball tree.  An inner product within a ball is
at most the product with its centre plus the query's norm times the radius;
nodes are opened in order of that bound, and a query leaves a node that cannot
improve its current k-th result.  A first share of the shards is searched
ahead, and its k-th score bounds the search of all others from the start.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpline.llm.common import Staging
from pumpline.llm.vector_shards import asked_once, best, levels, products, search_shards, shard_count, usable_vectors
from pumpline.tables import read_table

LEAF_ROWS = 256
AHEAD = 8  # one shard in so many is searched first
FOUND = "query_id long, vec_id long, score long"
LEAST = np.iinfo(np.int64).min


class BallTree:
    """A balanced tree of balls over rows of whole numbers; node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.rows = {0: np.arange(len(ids))}
        self.ids, self.vectors, self.balls = ids, vectors, {}
        waiting = [0]
        while waiting:
            node = waiting.pop()
            rows = self.rows[node]
            own = vectors[rows]
            centre = own.mean(axis=0)
            away = np.linalg.norm(own - centre, axis=1)
            self.balls[node] = centre, away.max(), ids[rows].min()
            if len(rows) > leaf_rows:
                # Cut in half along the line between two far ends.
                one = own[away.argmax()]
                other = own[np.linalg.norm(own - one, axis=1).argmax()]
                halves = np.argpartition(own @ (other - one), len(rows) // 2)
                for child, half in ((2 * node + 1, halves[:len(rows) // 2]), (2 * node + 2, halves[len(rows) // 2:])):
                    self.rows[child] = rows[half]
                    waiting.append(child)
                del self.rows[node]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, candidate id and score of each query's ``k`` best that score ``least`` or more."""
        norms = np.linalg.norm(queries, axis=1)
        kth, kth_id = least.copy(), np.full(len(ids), np.iinfo(np.int64).max)
        found = tuple(np.zeros(0, np.int64) for _ in range(3))
        heap = [(-np.inf, 0, np.arange(len(ids)), np.full(len(ids), np.inf))]
        while heap:
            _, node, asked, bound = heappop(heap)
            centre, radius, least_id = self.balls[node]
            asked = asked[(bound > kth[asked]) | ((bound == kth[asked]) & (least_id <= kth_id[asked]))]
            if not len(asked):
                continue
            if node not in self.rows:
                for child in (2 * node + 1, 2 * node + 2):
                    centre, radius, _ = self.balls[child]
                    # Scores are whole numbers; the small share covers rounding.
                    bound = queries[asked] @ centre + norms[asked] * radius
                    bound = np.floor(bound + 1e-9 * norms[asked] * (np.linalg.norm(centre) + radius) + 1e-6)
                    heappush(heap, (-bound.max(), child, asked, bound))
                continue
            rows = self.rows[node]
            score, own = products(queries[asked], self.vectors[rows]), self.ids[rows]
            better = (score > kth[asked, None]) | ((score == kth[asked, None]) & (own <= kth_id[asked, None]))
            row, column = np.nonzero(better & (own != ids[asked, None]))
            found = [np.concatenate(x) for x in zip(found, (asked[row], own[column], score[row, column]), strict=True)]
            top = best(found[0], found[2], found[1], k)
            found = [x[top] for x in found]
            number, first, count = np.unique(found[0], return_index=True, return_counts=True)
            full = first[count == k] + k - 1
            kth[number[count == k]], kth_id[number[count == k]] = found[2][full], found[1][full]
        return tuple(found)


def _tree(per_unit: int, k: int):
    def build(held: pa.RecordBatch):
        tree = BallTree(held.column("vec_id").to_numpy(), levels(held, per_unit))

        def search(asked: pa.RecordBatch) -> pa.RecordBatch:
            ids = asked.column("vec_id").to_numpy()
            least = asked.column("least").fill_null(LEAST).to_numpy()
            number, found, score = tree.search(ids, levels(asked, per_unit), k, least)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[number], found, score)],
                                              ["query_id", "vec_id", "score"])
        return search
    return build


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, per_unit: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` highest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components count as
    ``floor(per_unit * x)``; scores are exact whole numbers.  Rows where
    ``is_query`` holds are searched against all rows but those with their own
    ``vec_id``; ties go to the smaller ``vec_id``, and with fewer than ``k``
    candidates all are returned.  Null and empty vectors, vectors with a null
    or non-finite component and rows without ``vec_id`` take no part; vectors
    of different length are never compared.  Repeated rows are separate
    candidates, but one query: of its vectors the least one is asked.  An
    empty table gives an empty result; other columns are ignored.
    """
    shards = shard_count(vectors)
    usable = usable_vectors(vectors.select("vec_id", "embedding", is_query.alias("is_query")), per_unit)
    asked = asked_once(usable, F.col("is_query")).select("vec_id", "embedding")
    candidates, build = usable.select("vec_id", "embedding"), _tree(per_unit, k)
    ahead = -(-shards // AHEAD)
    found = search_shards(candidates, asked.withColumn("least", F.lit(None).cast("long")), shards, build, FOUND, 0, ahead)
    if ahead < shards:
        found = Staging(vectors.sparkSession, "top-products").store(found, "ahead")
        kth = found.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1)).alias("least"))
        found = found.union(search_shards(candidates, asked.join(kth, "vec_id", "left"), shards, build, FOUND, ahead))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 highest whole-number inner products of every vector whose id is divisible by 100."""
    return top_products(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
