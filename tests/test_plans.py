"""Physical plans have the shape the design relies on.

Rows, pages and files built here are made up for the tests."""

import contextlib
import datetime as dt
import io
import re

from pumpline.operators import analytics, dashboard, stations
from pumpline.schemas import LAKE_SCHEMA
from pumpline.sources.lake import latest_partition_date, read_lake, write_day_partitions

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _lake(spark, scratch):
    rows = []
    for y, m in [(2024, 11), (2024, 12), (2025, 1), (2025, 2)]:
        for sid in (1, 2):
            ts = dt.datetime(y, m, 5, 8)
            rows.append((sid, 45.0, 5.0, "01000", "R", "a", "b", 1, "Gazole", 1.7, ts, ts.date(), y, m, 5))
    root = f"{scratch}/lake"
    write_day_partitions(spark.createDataFrame(rows, LAKE_SCHEMA), root)
    return read_lake(spark, root)


def test_month_window_prunes_partitions(spark, scratch):
    p = plan(dashboard.latest_price(_lake(spark, scratch), dt.date(2025, 1, 15)))
    filters = [line for line in p.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "year" in filters[0] and "month" in filters[0]


def test_resume_date_reads_only_partition_columns(spark, scratch):
    p = plan(latest_partition_date(_lake(spark, scratch), dt.date(2025, 1, 15)))
    assert "ReadSchema: struct<>" in p


def test_unseen_ids_use_an_anti_join(spark, scratch):
    lake = _lake(spark, scratch)
    info = spark.createDataFrame([(1, "A", "B", dt.datetime(2025, 1, 1))],
                                 "Id_Pdv long, Nom_Station string, Marque string, Date_Scraping timestamp_ntz")
    p = plan(stations.unseen_station_ids(lake, info, dt.date(2025, 1, 1)))
    assert "LeftAnti" in p


def test_scans_read_only_needed_columns(spark, scratch):
    p = plan(dashboard.daily_avg_price(_lake(spark, scratch)))
    schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    assert "s_adresse" not in schema and "p_prix" in schema


def test_analytics_plans_stay_in_the_jvm(spark, scratch):
    lake = _lake(spark, scratch)
    info = spark.createDataFrame([(1, "A", "B", dt.datetime(2025, 1, 1))],
                                 "Id_Pdv long, Nom_Station string, Marque string, Date_Scraping timestamp_ntz")
    as_of = dt.date(2025, 1, 15)
    for df in [dashboard.daily_avg_price(lake), dashboard.latest_price(lake, as_of),
               dashboard.station_directory(lake, info), analytics.price_changes(lake),
               analytics.rolling_7d_avg(lake), analytics.price_rollup(lake, as_of),
               analytics.station_price_history(lake)]:
        assert not PYTHON_NODES.search(plan(df))


def test_price_changes_shuffle_rows_once(spark, scratch):
    p = plan(analytics.price_changes(_lake(spark, scratch)))
    big = [line for line in p.splitlines() if re.match(r"\(\d+\) Exchange", line)]
    # One exchange of the rows, two small ones for the per-day summary, and
    # at most one for the join when AQE does not broadcast the summary.
    assert len(big) <= 4


def test_resume_search_prunes_to_recent_days(spark, scratch):
    from pumpline.plans.ingest import resume_date
    lake = _lake(spark, scratch)
    assert resume_date(lake, dt.date(2025, 1, 15)) == dt.date(2025, 1, 5)
    assert resume_date(lake, dt.date(2026, 6, 1)) == dt.date(2025, 2, 5)
    assert resume_date(lake, dt.date(2020, 1, 1)) is None
