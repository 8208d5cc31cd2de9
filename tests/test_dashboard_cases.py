"""Dashboard semantics on small built lakes.

Rows, pages and files built here are made up for the tests."""

import datetime as dt

from pumpline.operators import dashboard
from pumpline.schemas import LAKE_SCHEMA

AS_OF = dt.date(2024, 1, 30)


def row(sid, fuel, ts, price, adresse="1 rue A", ville="Ville-A", cp="01000"):
    return (sid, 45.0, 5.0, cp, "R", adresse, ville, 1, fuel, price, ts, ts.date(), ts.year, ts.month, ts.day)


def info(spark, rows):
    return spark.createDataFrame(rows, "Id_Pdv long, Nom_Station string, Marque string, Date_Scraping timestamp_ntz")


def test_latest_price_breaks_time_ties_by_higher_price(spark):
    t = dt.datetime(2024, 1, 20, 18, 30)
    lake = spark.createDataFrame([row(1, "Gazole", dt.datetime(2024, 1, 20, 7), 1.799), row(1, "Gazole", t, 1.759),
                                  row(2, "E10", t, 1.80), row(2, "E10", t, 1.85), row(2, "E10", t, 1.85)], LAKE_SCHEMA)
    got = {(r.s_id, r.p_carburant): r.p_prix for r in dashboard.latest_price(lake, AS_OF).collect()}
    assert got == {(1, "Gazole"): 1.759, (2, "E10"): 1.85}


def test_daily_mean_counts_every_update(spark):
    d = dt.datetime(2024, 1, 20, 8)
    lake = spark.createDataFrame([row(1, "Gazole", d, 1.0), row(1, "Gazole", d, 2.0), row(2, "Gazole", d, 3.0)],
                                 LAKE_SCHEMA)
    assert dashboard.daily_avg_price(lake).collect()[0].prix == 2.0


def test_address_change_fans_out_detail_rows(spark):
    lake = spark.createDataFrame([row(7, "Gazole", dt.datetime(2024, 1, 10, 8), 1.7),
                                  row(7, "Gazole", dt.datetime(2024, 1, 20, 8), 1.8, adresse="1 avenue B"),
                                  row(8, "Gazole", dt.datetime(2024, 1, 20, 8), 1.9)], LAKE_SCHEMA)
    stations = dashboard.station_directory(lake, info(spark, [(7, "Relais", "Alpha", dt.datetime(2024, 1, 1))]))
    assert stations.where("id = 7").count() == 2
    assert stations.where("id = 8").first().nom is None
    detail = dashboard.price_detail(dashboard.latest_price(lake, AS_OF), stations)
    assert detail.where("nom = 'Relais'").count() == 2


def test_pivot_merges_equal_labels_with_lowest_price(spark):
    d = dt.datetime(2024, 1, 20, 8)
    lake = spark.createDataFrame([row(1, "Gazole", d, 1.7), row(2, "Gazole", d, 1.8), row(3, "SP98", d, 1.9)],
                                 LAKE_SCHEMA)
    stations = dashboard.station_directory(lake, info(spark, []))
    pivot = dashboard.price_pivot(dashboard.price_detail(dashboard.latest_price(lake, AS_OF), stations))
    rows = pivot.collect()
    assert len(rows) == 1 and rows[0].Gazole == 1.7 and rows[0].SP98 == 1.9 and rows[0].GPLc is None
    assert pivot.columns == ["Nom", "Marque", "Ville", "Code Postal", "E10", "E85", "GPLc", "Gazole", "SP95", "SP98"]


def test_chart_range_keeps_day_90_and_drops_day_91(spark):
    as_of = dt.date(2024, 6, 30)
    d90 = dt.datetime.combine(as_of - dt.timedelta(days=90), dt.time(8))
    d91 = dt.datetime.combine(as_of - dt.timedelta(days=91), dt.time(8))
    lake = spark.createDataFrame([row(1, "E10", d90, 1.7), row(1, "E10", d91, 1.6)], LAKE_SCHEMA)
    got = [r.p_maj_date for r in dashboard.price_trend_90d(lake, as_of).collect()]
    assert got == [d90.date()]


def test_pivot_discovers_fuels_when_not_given(spark):
    d = dt.datetime(2024, 1, 20, 8)
    lake = spark.createDataFrame([row(1, "Gazole", d, 1.7), row(2, "SP98", d, 1.9)], LAKE_SCHEMA)
    detail = dashboard.price_detail(dashboard.latest_price(lake, AS_OF),
                                    dashboard.station_directory(lake, info(spark, [])))
    pivot = dashboard.price_pivot(detail, fuels=None)
    assert pivot.columns == ["Nom", "Marque", "Ville", "Code Postal", "Gazole", "SP98"]
    hits = dashboard.search_rows(pivot, "VILLE-a", ["Ville", "Code Postal"])
    assert hits.count() == 1


def test_detail_and_pivot_rows(spark):
    d = dt.datetime(2024, 1, 20, 8)
    lake = spark.createDataFrame(
        [row(1, "Gazole", d, 1.7), row(1, "E10", d, 1.6), row(2, "Gazole", d, 1.5, ville="Ville-B", cp=None)], LAKE_SCHEMA)
    latest = dashboard.latest_price(lake, AS_OF).union(
        spark.createDataFrame([(3, d.date(), "E10", 1.4)], "s_id long, d date, f string, p double"))
    directory = dashboard.station_directory(lake, info(spark, [(1, "Relais", "Alpha", d), (1, "Relais", "Beta", d)]))
    detail = dashboard.price_detail(latest, directory)
    day = d.date()
    assert sorted(map(tuple, detail.collect()), key=str) == sorted([
        (day, "Relais", "Alpha", "Ville-A", "01000", "Gazole", 1.7), (day, "Relais", "Beta", "Ville-A", "01000", "Gazole", 1.7),
        (day, "Relais", "Alpha", "Ville-A", "01000", "E10", 1.6), (day, "Relais", "Beta", "Ville-A", "01000", "E10", 1.6),
        (day, None, None, "Ville-B", None, "Gazole", 1.5), (day, None, None, None, None, "E10", 1.4)], key=str)
    assert sorted(map(tuple, dashboard.price_pivot(detail, ["E10", "Gazole"]).collect()), key=str) == sorted([
        ("Relais", "Alpha", "Ville-A", "01000", 1.6, 1.7), ("Relais", "Beta", "Ville-A", "01000", 1.6, 1.7),
        (None, None, "Ville-B", None, None, 1.5), (None, None, None, None, 1.4, None)], key=str)
