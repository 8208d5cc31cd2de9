"""Rows that a job must not lose, and inputs that must not stop it.  All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pumpline.functions.station_page import extract
from pumpline.operators import analytics, dashboard, feed_rows, models, sketches
from pumpline.plans.reference_data import load_communes
from pumpline.schemas import FEED_SCHEMA, LAKE_SCHEMA
from pumpline.sources.lake import write_month_partitions

DAY = dt.date(2025, 1, 10)


def lake(spark, rows):
    """Lake rows from (station, fuel, time, price)."""
    full = [(s, 48.0, 2.0, "75001", "R", "1 rue A", "Paris", 1, fuel, price, at, at.date(), at.year, at.month, at.day)
            for s, fuel, at, price in rows]
    return spark.createDataFrame(full, LAKE_SCHEMA)


def feed(spark, station, time):
    price = [{"_nom": "Gazole", "_id": "1", "_maj": time, "_valeur": "1.7"}]
    return spark.createDataFrame([(DAY, "u", station, "1", "1", "75001", "R", ["a"], ["b"], price)], FEED_SCHEMA)


def test_unreadable_time_stops_a_strict_load_and_is_quarantined_otherwise(spark):
    rows = feed(spark, "1", "yesterday")
    with pytest.raises(Exception, match="malformed update time"):
        feed_rows.feed_to_lake_rows(rows).collect()
    good, bad = feed_rows.split_good_and_bad(rows)
    assert good.count() == 0
    assert [r.reason for r in bad.collect()] == ["bad_time"]
    report = feed_rows.feed_quality_report(rows).first()
    assert report.elements == report.incomplete + report.late + report.admitted


def test_missing_station_id_is_quarantined(spark):
    good, bad = feed_rows.split_good_and_bad(feed(spark, None, "2025-01-10T08:00:00"))
    assert good.count() == 0
    assert [r.reason for r in bad.collect()] == ["bad_station_id"]


def test_volatility_keeps_series_with_one_update(spark):
    rows = analytics.price_volatility(lake(spark, [(1, "Gazole", dt.datetime(2025, 1, 9), 1.7)]), DAY).collect()
    assert [(r.updates, r.avg_prix, r.std_prix) for r in rows] == [(1, 1.7, 0.0)]


def test_forecast_covers_a_fuel_without_history(spark):
    rows = [(1, "Gazole", dt.datetime(2024, 11, d), 1.5 + d / 100) for d in range(20, 31)]
    rows += [(1, fuel, dt.datetime(2024, 12, 1), 1.9) for fuel in ("Gazole", "E10")]
    got = {r.p_carburant: r.forecast for r in models.price_forecast(
        lake(spark, rows), dt.date(2024, 12, 1), dt.date(2024, 12, 31)).collect()}
    assert got == pytest.approx({"Gazole": 1.81, "E10": 1.81})


def test_anomaly_baseline_moves_from_fuel_to_station_with_history(spark):
    rows = [(2, "Gazole", dt.datetime(2024, 6, 1, i), 1.5) for i in range(20)]
    rows += [(1, "Gazole", dt.datetime(2024, 6, 2, i), 2.0) for i in range(5)]
    rows += [(s, "Gazole", dt.datetime(2025, 1, 5), 2.0) for s in (1, 3)]
    got = {r.s_id: (r.baseline, r.station_share) for r in models.price_anomaly_model(lake(spark, rows), DAY).collect()}
    assert got[1] == pytest.approx((1.75, 0.5))
    assert got[3] == pytest.approx((1.5, 0.0))


def test_busiest_stations_by_hand(spark):
    at = dt.datetime(2025, 1, 1)
    rows = lake(spark, [(1, "Gazole", at, 1.7)] * 3 + [(2, "Gazole", at, 1.7), (2, "E10", at, 1.8), (3, "E10", at, 1.8)])
    got = [tuple(r) for r in analytics.busiest_stations(rows, top=2).orderBy("rank").collect()]
    assert got == [(1, 1, 3, 1, 0.5), (2, 2, 2, 2, 2 / 6)]


def test_date_windows_skip_folders(spark, scratch):
    path = f"{scratch}/lake"
    lake(spark, [(1, "Gazole", dt.datetime(2025, 1, 9), 1.7), (1, "Gazole", dt.datetime(2024, 1, 9), 1.7)]).write \
        .partitionBy("year", "month", "day").parquet(path)
    stored = spark.read.schema(LAKE_SCHEMA).parquet(path)
    for query in (dashboard.price_trend_90d(stored, DAY), analytics.fuel_availability(stored, DAY),
                  analytics.price_volatility(stored, DAY)):
        plan = query._jdf.queryExecution().executedPlan().toString()
        assert "make_date" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_month_files_are_in_order(spark, scratch):
    rows = [(s, "Gazole", dt.datetime(2025, m, d), 1.7) for s in (2, 1) for m in (2, 1) for d in (9, 3)]
    write_month_partitions(lake(spark, rows), f"{scratch}/months")
    files = spark.read.parquet(f"{scratch}/months").select(
        F.input_file_name().alias("f"), F.col("_metadata.row_index").alias("i"), "p_maj_date", "s_id").collect()
    keys = [(r.f, r.p_maj_date, r.s_id) for r in sorted(files, key=lambda r: (r.f, r.i))]
    assert keys == sorted(keys)


def test_commune_load_recovers_from_a_failed_first_write(spark, scratch):
    spark.createDataFrame([], "a int").write.parquet(f"{scratch}/communes")
    for part in __import__("pathlib").Path(f"{scratch}/communes").glob("*.parquet"):
        part.unlink()
    header = "code_insee,nom_standard,code_postal,dep_code,dep_nom,reg_nom,population"
    lines = spark.createDataFrame([(1, header), (2, "01001,A,01400,01,Ain,ARA,800")], "line_no long, line string")
    assert load_communes(spark, lines, f"{scratch}/communes").count() == 1


def test_deeply_nested_page_is_read():
    page = "<li>" * 5000 + '<p class="fr-h2">Relais</p><strong>Marque</strong> : Total'
    assert extract(page) == ("Relais", "Total", True)


def test_audit_sample_does_not_depend_on_the_split(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/price_lake.parquet")
    first = sketches.sample_price_audit(rows).count()
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert sketches.sample_price_audit(rows).count() == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_search_page_numbers_rows_across_pages(spark):
    rows = spark.createDataFrame([(DAY, f"Relais {i:02}", "Total", "Lyon", "69001", "E10", 1.7) for i in range(60)]
                                 + [(DAY, "Autre", "Esso", "Paris", "75001", "E10", 1.7)],
                                 "date date, nom string, marque string, ville string, `Code Postal` string, "
                                 "carburant string, prix double")
    page = dashboard.price_search_page(rows, "LYON", 3).collect()
    assert [(r.row_number, r.nom) for r in page] == [(i + 1, f"Relais {i:02}") for i in range(50, 60)]
