"""Stopped writes, taken-over lakes and repairs; all rows are made up for the tests."""

import datetime as dt
import hashlib
import os
import shutil

import pytest
from pyspark.sql import functions as F

from pumpline.operators.analytics import run_dedup_price_updates
from pumpline.plans import repair
from pumpline.plans.ingest import feeds_from_table, refresh_daily
from pumpline.plans.lake_import import import_existing_lake, tier_contents
from pumpline.schemas import FEED_SCHEMA, LAKE_SCHEMA
from pumpline.sources import day_writer
from pumpline.sources.lake import read_lake, read_month_tier, write_day_partitions
from tests.test_lake_jobs import P, lake_row, multiset

AS_OF = dt.date(2025, 1, 12)


def feed(spark, *days, station="1"):
    """One feed per listed day with that day's price and one from the day before."""
    return spark.createDataFrame([
        (day, f"u{day}", station, "4500000", "500000", "01000", "R", ["a"], ["b"],
         [P("Gazole", f"{day}T08:00:00", "1.6"), P("Gazole", f"{day - dt.timedelta(days=1)} 09:00:00", "1.70")])
        for day in days], FEED_SCHEMA)


@pytest.fixture
def old_lake(spark, scratch):
    root = f"{scratch}/lake"
    write_day_partitions(spark.createDataFrame(
        [lake_row(5, dt.datetime(2025, 1, d, 6)) for d in (1, 9, 10, 20)], LAKE_SCHEMA), root)
    return root


@pytest.mark.parametrize("lost", [False, True])
def test_a_refresh_stopped_during_its_commit_is_finished_by_the_next(spark, scratch, old_lake, lost, monkeypatch):
    feeds = feed(spark, *[dt.date(2025, 1, d) for d in (9, 10, 11, 12)])
    whole = f"{scratch}/whole"
    shutil.copytree(old_lake, whole)
    refresh_daily(spark, whole, feeds_from_table(feeds), AS_OF)

    def stopped(rows, root):
        """Moves only the newest day in; in one case the old files of another day are gone as well."""
        write_day_partitions(rows.where(F.col("day") == 12), root)
        if lost:
            shutil.rmtree(f"{root}/year=2025/month=01/day=10")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(day_writer, "write_day_partitions", stopped)
        with pytest.raises(KeyboardInterrupt):
            refresh_daily(spark, old_lake, feeds_from_table(feeds), AS_OF)
    assert multiset(read_lake(spark, old_lake)) != multiset(read_lake(spark, whole))
    refresh_daily(spark, old_lake, feeds_from_table(feeds), AS_OF)
    assert multiset(read_lake(spark, old_lake)) == multiset(read_lake(spark, whole))
    assert day_writer.DayWriter(spark, old_lake).recovered == []


def test_rows_that_were_never_stored_are_not_replayed(spark, old_lake):
    before = multiset(read_lake(spark, old_lake))
    bad = spark.range(1).select(*[F.raise_error(F.lit("no row")).cast(f.dataType).alias(f.name) for f in LAKE_SCHEMA])
    with pytest.raises(Exception, match="no row"):
        day_writer.DayWriter(spark, old_lake).replace(bad)
    writer = day_writer.DayWriter(spark, old_lake)
    assert writer.recovered == [] and multiset(read_lake(spark, old_lake)) == before
    writer.replace(spark.createDataFrame([lake_row(6, dt.datetime(2025, 1, 9, 7))], LAKE_SCHEMA))
    assert [r[0] for r in multiset(read_lake(spark, old_lake))] == [5, 5, 5, 6]


def test_each_tier_of_a_mixed_lake_is_taken_over_alone(spark, scratch):
    rows = [lake_row(s, dt.datetime(2024, m, d, 8)) for s in (1, 1, 2) for m in (1, 2) for d in (3, 4)]
    stale = [r for r in rows if r[0] == 1 and r[11].month == 1]
    mixed = f"{scratch}/mixed"

    def put(some, folder):
        """One file that also holds the partition columns."""
        made = f"{scratch}/{folder.replace('/', '-')}"
        spark.createDataFrame(some, LAKE_SCHEMA).coalesce(1).write.parquet(made)
        part, = (f for f in os.listdir(made) if f.startswith("part-"))
        os.makedirs(f"{mixed}/{folder}", exist_ok=True)
        shutil.copy(f"{made}/{part}", f"{mixed}/{folder}/data.parquet")

    for m in (1, 2):
        for d in (3, 4):
            put([r for r in rows if (r[11].month, r[11].day) == (m, d)], f"year=2024/month=0{m}/day=0{d}")
    put(stale, "year=2024/month=01")

    def files():
        return {os.path.join(d, n): hashlib.sha256(open(os.path.join(d, n), "rb").read()).digest()
                for d, _, names in os.walk(mixed) for n in names}

    before = files()
    import_existing_lake(spark, mixed, f"{scratch}/days", f"{scratch}/months")
    assert files() == before
    assert multiset(read_lake(spark, f"{scratch}/days")) == sorted(rows)
    assert multiset(read_month_tier(spark, f"{scratch}/months")) == sorted(stale)
    found = {(r.tier, r.month): (r.rows, r.stations) for r in
             tier_contents(spark, f"{scratch}/days", f"{scratch}/months").collect()}
    assert found == {("day", 1): (6, 2), ("day", 2): (6, 2), ("month", 1): (4, 1)}


def test_a_lake_without_month_files_is_taken_over(spark, scratch, old_lake):
    import_existing_lake(spark, old_lake, f"{scratch}/days", f"{scratch}/months")
    assert multiset(read_lake(spark, f"{scratch}/days")) == multiset(read_lake(spark, old_lake))
    assert tier_contents(spark, f"{scratch}/days", f"{scratch}/months").where("tier = 'month'").count() == 0


def test_a_lake_is_taken_over_without_a_shuffle(spark, scratch, old_lake):
    context = spark.sparkContext
    context.setJobGroup(scratch, "take over")
    try:
        import_existing_lake(spark, old_lake, f"{scratch}/days", f"{scratch}/months")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [list(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(scratch)]
    # A shuffle would add a job or a stage to the one that writes.
    assert [len(s) for s in stages if tracker.getStageInfo(s[-1]).name.startswith("parquet")] == [1]


def test_repeated_rows_are_counted_in_more_tasks_for_more_input(spark, scratch):
    rows = [lake_row(s, dt.datetime(2025, 1, d, 6)) for s in range(5) for d in (1, 2, 2)]
    spark.createDataFrame(rows, LAKE_SCHEMA).write.parquet(f"{scratch}/price_lake.parquet")
    counted = run_dedup_price_updates(spark, scratch)
    assert sorted((r.s_id, r.day, r.copies) for r in counted.collect()) == [(s, d, d) for s in range(5) for d in (1, 2)]
    read = spark.read.parquet(f"{scratch}/price_lake.parquet").rdd.getNumPartitions()
    assert counted.rdd.getNumPartitions() == 8 * read


def test_late_updates_are_added_once(spark, scratch, old_lake):
    before = multiset(read_lake(spark, old_lake))
    days = [dt.date(2025, 1, d) for d in (10, 11, 12)]
    wrong = feed(spark, dt.date(2025, 1, 11), station="x1")
    feeds = feed(spark, *days).unionByName(feed(spark, days[0])).unionByName(wrong)
    added = repair.recover_late_updates(spark, feeds, old_lake, f"{scratch}/rejects").collect()
    assert sorted((r.p_maj.day, r.p_prix, r.first_feed.day, r.copies) for r in added) == [
        (9, 1.7, 10, 2), (10, 1.7, 11, 1), (11, 1.7, 12, 1)]
    after = multiset(read_lake(spark, old_lake))
    assert [r for r in after if r[0] == 5] == before and len(after) == len(before) + 3
    assert [r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()] == ["bad_station_id"]
    assert repair.recover_late_updates(spark, feeds, old_lake, f"{scratch}/rejects").count() == 0
    assert multiset(read_lake(spark, old_lake)) == after
    nothing = feeds.where("feed_date < '2020-01-01'")
    assert repair.recover_late_updates(spark, nothing, old_lake, f"{scratch}/rejects").count() == 0
