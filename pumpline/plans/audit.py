"""What a refresh did to the lake.

A refresh replaces whole days, so a poor feed can erase good prices.  The audit
compares the lake before and after, row by row, and keeps what is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.plans.ingest import REFRESH_DAILY_SQL, feeds_from_table, refresh_daily, stage_lake
from pumpline.schemas import LAKE_COLUMNS
from pumpline.session import work_dir
from pumpline.sources.archives import store_once
from pumpline.sources.lake import read_lake
from pumpline.tables import read_table


def _contents(lake: DataFrame, rows: str) -> DataFrame:
    """Rows of each day and two checksums of them that don't depend on their order."""
    sums = [F.sum(F.xxhash64(F.lit(salt), *LAKE_COLUMNS).cast("decimal(38,0)")).alias(f"sum{salt}") for salt in (1, 2)]
    return lake.groupBy("p_maj_date").agg(F.count(F.lit(1)).alias(rows), F.struct(*sums).alias(f"{rows}_sums"))


def audit_refresh(before: DataFrame, after: DataFrame, removed_path: str) -> DataFrame:
    """Per day: rows before and after, how many were kept, removed and added, and stations that lost all rows.

    Rows are equal when all columns are; one that occurs several times is kept
    as often as both sides have it.  Removed rows replace the table at
    ``removed_path``, each as often as it was removed.

    A refresh touches few days of a long history.  Checksums find those, and
    only their rows are shuffled and compared.
    """
    days = store_once(_contents(before, "rows_before").join(_contents(after, "rows_after"), "p_maj_date", "full"),
                      work_dir(before.sparkSession, "audit") + "/days")
    # One row per calendar day, so this side of the joins stays small however large the lake is.
    changed = F.broadcast(days.where(~F.col("rows_before_sums").eqNullSafe(F.col("rows_after_sums"))
                                     | ~F.col("rows_before").eqNullSafe(F.col("rows_after"))).select("p_maj_date"))
    sides = [lake.join(changed, "p_maj_date", "left_semi").select(*LAKE_COLUMNS, F.lit(a).alias("a"), F.lit(b).alias("b"))
             for lake, a, b in ((before, 1, 0), (after, 0, 1))]
    rows = store_once(sides[0].unionByName(sides[1]).groupBy(*LAKE_COLUMNS).agg(F.sum("a").alias("a"), F.sum("b").alias("b")),
                      work_dir(before.sparkSession, "audit") + "/rows")
    (rows.where("a > b").select(*LAKE_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("a") - F.col("b"))).alias("copy"))
     .drop("copy").write.mode("overwrite").parquet(removed_path))
    stations = rows.groupBy("p_maj_date", "s_id").agg(F.sum(F.least("a", "b")).alias("kept"), F.sum("a").alias("a"),
                                                      F.sum("b").alias("b"))
    compared = stations.groupBy("p_maj_date").agg(F.sum("kept").alias("same"),
                                                  F.count_if((F.col("a") > 0) & (F.col("b") == 0)).alias("lost"))
    had, has = (F.coalesce(c, F.lit(0)) for c in ("rows_before", "rows_after"))
    kept = F.coalesce("same", had)
    return days.join(compared, "p_maj_date", "left").select(
        F.col("p_maj_date").alias("day"), had.alias("rows_before"), has.alias("rows_after"), kept.alias("kept"),
        (had - kept).alias("removed"), (has - kept).alias("added"), F.coalesce("lost", F.lit(0)).alias("stations_lost"))


# Runnable over a tables folder -------------------------------------------------

def run_audit_refresh(spark, tables, as_of=None):
    """Refresh a stored copy of the lake and audit it."""
    base, before = work_dir(spark, "audit_refresh"), read_table(spark, tables, "price_lake")
    stage_lake(before, f"{base}/daily_prices")
    refresh_daily(spark, f"{base}/daily_prices", feeds_from_table(read_table(spark, tables, "price_feed")), as_of)
    return audit_refresh(before, read_lake(spark, f"{base}/daily_prices"), f"{base}/removed")


# Expected results as DuckDB SQL, used by the tests ------------------------------------

AUDIT_REFRESH_SQL = f"""
WITH b AS (SELECT {", ".join(LAKE_COLUMNS)} FROM price_lake),
a AS (SELECT {", ".join(LAKE_COLUMNS)} FROM ({REFRESH_DAILY_SQL}) x),
gone AS (SELECT p_maj_date AS day, count(*) AS n FROM (FROM b EXCEPT ALL FROM a) x GROUP BY 1),
had AS (SELECT p_maj_date AS day, count(*) AS n FROM b GROUP BY 1),
has AS (SELECT p_maj_date AS day, count(*) AS n FROM a GROUP BY 1),
lost AS (SELECT day, count(*) AS n FROM (SELECT p_maj_date AS day, s_id FROM b EXCEPT SELECT p_maj_date, s_id FROM a) x
         GROUP BY 1)
SELECT day, coalesce(had.n, 0) AS rows_before, coalesce(has.n, 0) AS rows_after,
       coalesce(had.n, 0) - coalesce(gone.n, 0) AS kept, coalesce(gone.n, 0) AS removed,
       coalesce(has.n, 0) - coalesce(had.n, 0) + coalesce(gone.n, 0) AS added, coalesce(lost.n, 0) AS stations_lost
FROM had FULL JOIN has USING (day) LEFT JOIN gone USING (day) LEFT JOIN lost USING (day)
"""
