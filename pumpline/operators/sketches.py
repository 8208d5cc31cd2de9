"""Approximate answers with stated error, and audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.operators.analytics import plausible
from pumpline.tables import read_table


def approx_distinct_stations_daily(lake: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations per day and fuel.

    With ``rsd=0.01`` the sketch has 2^14 registers; a 5% error is five
    standard errors, and small counts fall in the exact linear-counting
    range.  Sketches merge map-side, so a hot station costs nothing extra.
    """
    return (lake.groupBy("p_maj_date", "p_carburant")
            .agg(F.approx_count_distinct("s_id", rsd).cast("double").alias("approx_stations")))


def approx_price_quantiles(lake: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of plausible prices per month and
    fuel; rank error at most n / ``accuracy``."""
    q = F.percentile_approx("p_prix", [0.1, 0.5, 0.9], accuracy)
    agg = plausible(lake).groupBy("year", "month", "p_carburant").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("year", "month", "p_carburant", "n", F.col("_q")[0].alias("p10"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def sample_price_audit(lake: DataFrame, fraction: float = 0.01, seed: int = 20250115,
                       fractions: dict[str, float] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (or its
    fuel's rate in ``fractions``): proportional stratified sampling by fuel.
    The draw hashes a row's file name and place in the file, so the same seed
    over the same files gives the same sample, however the scan is split."""
    rate = F.lit(fraction)
    if fractions:
        rate = F.coalesce(F.element_at(F.create_map(*[x for k, v in fractions.items()
                                                      for x in (F.lit(k), F.lit(v))]), F.col("p_carburant")),
                          F.lit(fraction))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), 11)
    return lake.where(draw / float(1 << 53) < rate)


def run_approx_distinct_stations_daily(spark, tables):
    return approx_distinct_stations_daily(read_table(spark, tables, "price_lake"))


def run_approx_price_quantiles(spark, tables):
    return approx_price_quantiles(read_table(spark, tables, "price_lake"))


def run_sample_price_audit(spark, tables):
    return sample_price_audit(read_table(spark, tables, "price_lake"))
