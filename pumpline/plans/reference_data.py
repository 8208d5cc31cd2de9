"""Reference tables: communes (loaded once) and oil quotes (replaced daily)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpline.config import QUOTE_HISTORY_MONTHS, QUOTE_TICKERS, resolve_as_of
from pumpline.schemas import QUOTES_SCHEMA
from pumpline.session import work_dir
from pumpline.sources.communes import parse_csv_lines
from pumpline.sources.lake import read_or_empty, table_exists, write_snapshot
from pumpline.sources.quotes import scan_quotes, unpivot_quotes
from pumpline.tables import read_table


def load_communes(spark: SparkSession, lines: DataFrame | None, target: str) -> DataFrame:
    """Parse and store the commune table unless it already exists; when it
    exists neither the source nor the target is rewritten."""
    if not table_exists(spark, target):
        if lines is None:
            raise ValueError("the commune table is missing and no source was given")
        write_snapshot(parse_csv_lines(lines), target)
    return spark.read.parquet(target)


def refresh_quotes(spark: SparkSession, wide: DataFrame, target: str, as_of=None,
                   tickers: list[str] = QUOTE_TICKERS, months: int = QUOTE_HISTORY_MONTHS) -> DataFrame:
    """Replace the stored quotes with the last ``months`` months of ``tickers``
    in long form; an empty result leaves the old table in place."""
    as_of = resolve_as_of(spark, as_of)
    fresh = scan_quotes(unpivot_quotes(wide), tickers, as_of, months)
    if not fresh.isEmpty():
        write_snapshot(fresh, target)
    return read_or_empty(spark, target, QUOTES_SCHEMA)


# Runnable over a tables folder -------------------------------------------------

def run_load_communes(spark, tables):
    target = work_dir(spark, "load_communes") + "/communes"
    return load_communes(spark, read_table(spark, tables, "commune_csv"), target)


def run_refresh_quotes(spark, tables, as_of=None):
    target = work_dir(spark, "refresh_quotes") + "/quotes"
    return refresh_quotes(spark, read_table(spark, tables, "quote_wide"), target, as_of)


def run_unpivot_quotes(spark, tables):
    return unpivot_quotes(read_table(spark, tables, "quote_wide"))


# Expected results as DuckDB SQL, used by the tests ------------------------------------

UNPIVOT_QUOTES_SQL = """
SELECT * FROM (
  SELECT CAST(date AS TIMESTAMP) AS Date, 'BZ=F' AS Ticker, close_bz_f AS Close, high_bz_f AS High,
         low_bz_f AS Low, open_bz_f AS Open, CAST(volume_bz_f AS BIGINT) AS Volume FROM quote_wide
  UNION ALL
  SELECT CAST(date AS TIMESTAMP), 'QX=F', close_qx_f, high_qx_f, low_qx_f, open_qx_f,
         CAST(volume_qx_f AS BIGINT) FROM quote_wide) q
WHERE Close IS NOT NULL OR High IS NOT NULL OR Low IS NOT NULL OR Open IS NOT NULL OR Volume IS NOT NULL
"""

REFRESH_QUOTES_SQL = f"""
SELECT * FROM ({UNPIVOT_QUOTES_SQL}) u
WHERE Ticker = 'BZ=F' AND CAST(Date AS DATE) BETWEEN DATE '2020-01-15' AND DATE '2025-01-15'
"""
