"""Hard negatives: rows of another label nearly as close to an anchor as its positives.

Rows of each shard lie in buckets of similar length.  For a least score, the
length of the bucket's longest row gives the least cosine that can reach it,
and that leaves a range of feasible values in every coordinate.  An anchor
looks these up in the bucket's sorted coordinate lists for its focus
coordinates, the ones where it is largest; rows found in all of them are
verified by their exact inner products.  Where even the best list leaves more
than a part of the bucket, the whole bucket is verified at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpline.llm.common import Staging
from pumpline.llm.vector_shards import asked_once, best, levels, products, search_shards, shard_count, usable_vectors

BUCKET_ROWS = 2048
FOCUS = 4
DENSE = 0.3  # share of a bucket from which looking rows up costs more than verifying all
FOUND = "anchor_id long, band int, vec_id long, score long"
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class LengthBucket:
    """Rows of similar length with one sorted list of directions' values per coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        norms = np.linalg.norm(vectors, axis=1)
        self.longest = norms.max()
        directions = (vectors / np.maximum(norms, 1e-300)[:, None]).T
        self.order = np.argsort(directions, axis=1)
        self.values = np.take_along_axis(directions, self.order, axis=1)

    def feasible(self, queries: np.ndarray, norms: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, list]:
        """Queries that need the whole bucket, and for others the rows that may score ``least``.

        Queries for which no row can are in neither.
        """
        reach = norms * self.longest
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(least > 0, least / reach, -1.0) * (1 - 1e-9)
        cosine[(least > 0) & (reach == 0)] = 2
        whole = cosine <= 0
        some = np.flatnonzero(~whole & (cosine <= 1))
        if not len(some):
            return np.flatnonzero(whole), []
        directions = queries[some] / norms[some, None]
        focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]
        angle = np.arccos(np.clip(np.take_along_axis(directions, focus, axis=1), -1, 1))
        spread = np.arccos(cosine[some])[:, None]
        low = np.cos(np.minimum(np.pi, angle + spread)) - 1e-9
        high = np.cos(np.maximum(0, angle - spread)) + 1e-9
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for coordinate in np.unique(focus):
            here = focus == coordinate
            first[here] = np.searchsorted(self.values[coordinate], low[here], "left")
            last[here] = np.searchsorted(self.values[coordinate], high[here], "right")
        dense = (last - first).min(axis=1) > DENSE * len(self.ids)
        whole[some[dense]] = True
        looked_up = []
        for i in np.flatnonzero(~dense):
            hits = np.zeros(len(self.ids), np.int8)
            for coordinate, a, b in zip(focus[i], first[i], last[i], strict=True):
                hits[self.order[coordinate, a:b]] += 1
            rows = np.flatnonzero(hits == focus.shape[1])
            if len(rows):
                looked_up.append((some[i], rows))
        return np.flatnonzero(whole), looked_up


def search_buckets(buckets: list[LengthBucket], ids: np.ndarray, labels: np.ndarray, queries: np.ndarray,
                   low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """Query number, band, row id and score of the ``k`` best of each query's bands.

    A band holds the scores from ``low`` to ``high``, both with one row per
    query and one column per band.  Rows have the query's label or, without
    ``same_label``, another one; a query's own id is left out.
    """
    norms, bands = np.linalg.norm(queries, axis=1), low.shape[1]
    low = low.copy()  # rises to the k-th score found
    found = [np.zeros(0, np.int64) for _ in range(3)]
    for bucket in buckets:
        whole, looked_up = bucket.feasible(queries, norms, low.min(axis=1).astype(np.float64))
        parts = [(whole, np.arange(len(bucket.ids)))] if len(whole) else []
        for asked, rows in [*parts, *((np.array([i]), rows) for i, rows in looked_up)]:
            fits = (bucket.labels[rows] == labels[asked, None]) == same_label
            fits &= bucket.ids[rows] != ids[asked, None]
            score = products(queries[asked], bucket.vectors[rows])
            new = []
            for band in range(bands):
                row, column = np.nonzero(fits & (score >= low[asked, band, None]) & (score <= high[asked, band, None]))
                new.append((asked[row] * bands + band, score[row, column], bucket.ids[rows[column]]))
            if not any(len(x[0]) for x in new):
                continue
            found = [np.concatenate(x) for x in zip(found, *new, strict=True)]
            top = best(*found, k)
            found = [x[top] for x in found]
            group, first, count = np.unique(found[0], return_index=True, return_counts=True)
            low.reshape(-1)[group[count == k]] = found[1][first[count == k] + k - 1]
    return found[0] // bands, found[0] % bands, found[2], found[1]


def _buckets(per_unit: int, k: int, same_label: bool):
    def build(held: pa.RecordBatch):
        vectors = levels(held, per_unit)
        ids, labels = held.column("vec_id").to_numpy(), held.column("label").to_numpy()
        longest_first = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
        cuts = [longest_first[at:at + BUCKET_ROWS] for at in range(0, len(ids), BUCKET_ROWS)]
        buckets = [LengthBucket(ids[rows], labels[rows], vectors[rows]) for rows in cuts]

        def search(asked: pa.RecordBatch) -> pa.RecordBatch:
            own = asked.column("vec_id").to_numpy()
            # Bands that an anchor with few positives lacks stay empty: no score is in them.
            listed = [asked.column(c).to_pylist() for c in ("low", "high")]
            width = max(map(len, listed[0]))
            low, high = (np.array([x + [fill] * (width - len(x)) for x in column], np.int64)
                         for column, fill in zip(listed, (MOST, LEAST), strict=True))
            number, band, found, score = search_buckets(
                buckets, own, asked.column("label").to_numpy(), levels(asked, per_unit), low, high, k, same_label)
            return pa.RecordBatch.from_arrays(
                [pa.array(own[number]), pa.array(band, pa.int32()), pa.array(found), pa.array(score)],
                ["anchor_id", "band", "vec_id", "score"])
        return search
    return build


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, per_unit: int = 256) -> DataFrame:
    """The nearest rows of another label that score no more than a positive, and not much less.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; components count
    as ``floor(per_unit * x)`` and scores are exact inner products with the
    anchor.  An anchor's positives are its ``positives`` highest-scoring other
    rows of the same label; for each, the result lists the ``negatives``
    highest of the rows of other labels with ``least_percent`` to 100 percent
    of its score: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Ties go to the smaller
    ``vec_id``.  A positive that scores below zero has no negatives.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part, and vectors of different length never meet.  Repeated rows
    are separate candidates, but one anchor.  An empty table, or a single
    label, gives an empty result; other columns are ignored.
    """
    shards = shard_count(vectors)
    columns = ["vec_id", "embedding", F.col("label").cast("long").alias("label")]
    usable = usable_vectors(vectors.where(F.col("label").isNotNull()).select(*columns, is_anchor.alias("is_anchor")),
                            per_unit)
    anchors = asked_once(usable, F.col("is_anchor")).drop("is_anchor")
    candidates = usable.drop("is_anchor")
    any_score = anchors.withColumn("low", F.array(F.lit(LEAST))).withColumn("high", F.array(F.lit(MOST)))
    found = _ranked(search_shards(candidates, any_score, shards, _buckets(per_unit, positives, True), FOUND), positives)
    near = Staging(vectors.sparkSession, "hard-negatives").store(
        found.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"),
                     F.col("score").alias("positive_score")), "positives")
    # Whole numbers: the least score with 100 * score >= least_percent * positive_score.
    least = F.expr(f"positive_score div 100 * {least_percent} + (positive_score % 100 * {least_percent} + 99) div 100")
    bands = (near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
             .agg(F.sort_array(F.collect_list(F.struct("band", least.alias("low"), "positive_score"))).alias("bands"))
             .select("vec_id", F.col("bands.low").alias("low"), F.col("bands.positive_score").alias("high")))
    asked = anchors.join(bands, "vec_id")
    negative = _ranked(search_shards(candidates, asked, shards, _buckets(per_unit, negatives, False), FOUND), negatives)
    return negative.join(near, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
