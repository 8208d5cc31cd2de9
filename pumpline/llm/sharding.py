"""Uniform random shuffle of a table into shards of exact size.

A uniform shuffle sends a multivariate hypergeometric number of each
partition's rows to each shard.  Those counts are drawn first, as a
partitions x shards matrix; then every partition permutes its own rows and
deals them out by its row of the matrix, and every shard permutes what it
received.  Shard sizes are exact (row counts differ by at most one) and no
task sees more than one partition or one slice of a shard.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpline.llm.common import Staging
from pumpline.tables import read_table

SLICE_ROWS = 200_000


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, drawn as a uniform shuffle would."""
    total, generator = sum(partition_rows), np.random.default_rng(seed)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for i, rows in enumerate(partition_rows):
        open_rows = int(left.sum())
        for s in range(shards):
            open_rows -= int(left[s])
            matrix[i, s] = hypergeometric(generator, int(left[s]), open_rows, rows)
            rows -= int(matrix[i, s])
        left -= matrix[i]
    return matrix


def _rest(n: int) -> float:
    """What Stirling's ``n * log(n) - n`` leaves of the logarithm of ``n!``."""
    if n < 16:
        return math.lgamma(n + 1) - n * math.log(max(n, 1)) + n
    return math.log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n**3)


def _thinning(n: int, k: int) -> float:
    """Logarithm of ``n * (n - 1) * ... * (n - k + 1) / n**k``, precise for large ``n`` too."""
    return (-(n - k) * math.log1p(-k / n) if k < n else 0.0) - k + _rest(n) - _rest(n - k)


def hypergeometric(generator: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are good, for any number of rows.

    Draws with replacement are proposed and accepted as often as they are
    likelier without; the largest such ratio lies at ``peak``.
    """
    total = good + bad
    if good == 0 or draws == 0:
        return 0
    # Swapping roles gives few draws from at least as many good and bad rows.
    if 2 * draws > total:
        return good - hypergeometric(generator, good, bad, total - draws)
    if 2 * good > total:
        return draws - hypergeometric(generator, bad, good, draws)
    if draws > good:
        good, bad, draws = draws, total - draws, good
    peak = min(draws, good * (draws - 1) // total + 1)
    most = _thinning(good, peak) + _thinning(bad, draws - peak)
    while True:
        found = int(generator.binomial(draws, good / total))
        if math.log(1 - generator.random()) <= _thinning(good, found) + _thinning(bad, draws - found) - most:
            return found


def shuffle_into_shards(table: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``table`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard.

    Slots run from 0 without gaps.  Repeated rows and nulls are rows like any
    other.  An existing column named ``shard`` or ``slot`` is replaced.  An
    empty table gives an empty result.  The same table in the same partitions
    and the same seed give the same shuffle.
    """
    spark = table.sparkSession
    staging = Staging(spark, "shards")
    columns = [c for c in table.columns if c.lower() not in ("shard", "slot")]
    packed = table.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                          F.monotonically_increasing_id().alias("at"))
    rows = staging.store(packed.withColumn("part", F.shiftright("at", 33).cast("int")), "rows")
    parts = sorted((r["part"], r["count"]) for r in rows.groupBy("part").count().collect())
    matrix = communication_matrix([n for _, n in parts], shards, seed)
    ends = [(part, [int(x) for x in np.cumsum(row)]) for (part, _), row in zip(parts, matrix, strict=True)]
    dealt = (rows.join(spark.createDataFrame(ends, "part int, ends array<long>"), "part")
             .withColumn("turn", F.row_number().over(
                 Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), "at"), "at")))
             .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("turn")))))
    # A shard is permuted slice by slice, so its rows never meet in one task.
    slices = max(1, -(-sum(n for _, n in parts) // (shards * SLICE_ROWS)))
    mixed = staging.store(dealt.select("row", "at", "shard", F.xxhash64(F.lit(seed + 1), "at").alias("key"))
                          .withColumn("slice", F.pmod(F.shiftright("key", 20), F.lit(slices)).cast("int")), "dealt")
    staging_counts = mixed.groupBy("shard", "slice").count()
    before = staging_counts.select("shard", "slice", (F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")) - F.col("count")).alias("before"))
    placed = mixed.join(before, ["shard", "slice"]).withColumn("slot", F.col("before") - 1 + F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("key", "at")))
    return placed.select("row.*", "shard", "slot")


def run_shard_documents(spark: SparkSession, tables: str, shards: int = 8) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by at most one.

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` its
    checksum; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(documents, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
