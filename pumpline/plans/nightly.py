"""The nightly run: prices, quotes, communes, station info, then compaction.

One ``as_of`` drives every job.  Jobs run in that fixed order and an
exception in one stops the run before the next starts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.config import resolve_as_of, resolve_run_time
from pumpline.plans.compaction import compact_lake
from pumpline.plans.enrich import PageFetcher, pages_from_answers, refresh_station_info
from pumpline.plans.ingest import FeedLoader, feeds_from_table, refresh_daily, stage_lake
from pumpline.plans.reference_data import load_communes, refresh_quotes
from pumpline.session import work_dir
from pumpline.sources.lake import read_lake, table_exists
from pumpline.tables import read_table


@dataclass
class LakeLayout:
    """Where each stored table lives."""
    root: str

    @property
    def daily_prices(self):
        return f"{self.root}/daily_prices"

    @property
    def monthly_prices(self):
        return f"{self.root}/monthly_prices"

    @property
    def quotes(self):
        return f"{self.root}/stocks_data"

    @property
    def communes(self):
        return f"{self.root}/communes_data"

    @property
    def station_info(self):
        return f"{self.root}/infos_stations"


def nightly_run(spark: SparkSession, layout: LakeLayout, feeds: FeedLoader, quote_wide: DataFrame,
                commune_lines: DataFrame, pages: PageFetcher, as_of=None, run_time=None) -> DataFrame:
    """Run every job and report ``(table_name, rows)`` of each stored table."""
    as_of = resolve_as_of(spark, as_of)
    run_time = resolve_run_time(spark, run_time, as_of)
    refresh_daily(spark, layout.daily_prices, feeds, as_of)
    refresh_quotes(spark, quote_wide, layout.quotes, as_of)
    load_communes(spark, commune_lines, layout.communes)
    refresh_station_info(spark, read_lake(spark, layout.daily_prices), layout.station_info, pages, run_time)
    compact_lake(spark, layout.daily_prices, layout.monthly_prices)
    sizes = []
    for name, path in [("daily_prices", layout.daily_prices), ("monthly_prices", layout.monthly_prices),
                       ("quotes", layout.quotes), ("communes", layout.communes),
                       ("station_info", layout.station_info)]:
        if table_exists(spark, path):
            size = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        else:
            # A job with nothing to write (an empty lake, no new station) leaves no table.
            size = spark.createDataFrame([(0,)], "rows bigint")
        sizes.append(size.select(F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, sizes)


def run_nightly_run(spark, tables, as_of=None):
    """Stage the stored lake and station info, then run the night's jobs."""
    layout = LakeLayout(work_dir(spark, "nightly"))
    stage_lake(read_table(spark, tables, "price_lake"), layout.daily_prices)
    read_table(spark, tables, "station_info").write.parquet(layout.station_info)
    return nightly_run(spark, layout, feeds_from_table(read_table(spark, tables, "price_feed")),
                       read_table(spark, tables, "quote_wide"), read_table(spark, tables, "commune_csv"),
                       pages_from_answers(read_table(spark, tables, "station_pages")), as_of)
