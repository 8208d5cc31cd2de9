"""Geography, sketches, sampling, models and the ordered-series helper,
checked against brute force or stated error bounds.

Rows, pages and files built here are made up for the tests."""

import datetime as dt
import math
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from pumpline.functions.places import EARTH_RADIUS_KM
from pumpline.operators import geo, models, sketches
from pumpline.operators.components import connected_components
from pumpline.operators.series import with_previous


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    x = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(x)))


def brute_clusters(pos, radius):
    parent = {s: s for s in pos}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    ids = sorted(pos)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if hav(pos[a], pos[b]) <= radius:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comp = {s: find(s) for s in ids}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {s: (min(x for x in ids if comp[x] == comp[s]), size[comp[s]]) for s in ids}


def test_clusters_match_brute_force(spark):
    rnd = random.Random(3)
    pos = {}
    # A chain of stations 0.9 km apart, a crowded spot, and scattered ones near the antimeridian.
    for i in range(8):
        pos[100 + i] = (48.85, 2.35 + i * 0.9 / (111.195 * math.cos(math.radians(48.85))))
    for i in range(5):
        pos[200 + i] = (43.3, 5.4)
    for i in range(40):
        pos[300 + i] = (rnd.uniform(-60, 60), rnd.choice([rnd.uniform(179.9, 180), rnd.uniform(-180, -179.9)]))
    for i in range(60):
        pos[400 + i] = (45 + rnd.uniform(0, 0.05), 4 + rnd.uniform(0, 0.05))
    for i in range(150):
        pos[500 + i] = (43.6 + rnd.uniform(0, 0.003), 1.44 + rnd.uniform(0, 0.003))
    for i in range(30):
        pos[700 + i] = (89.995 + rnd.uniform(0, 0.004), rnd.uniform(-180, 180))
    df = spark.createDataFrame([(k, v[0], v[1]) for k, v in pos.items()], "s_id long, lat double, lon double")
    got = {r.s_id: (r.cluster_id, r.cluster_size) for r in geo.station_clusters(df, 1.0).collect()}
    assert got == brute_clusters(pos, 1.0)


def test_station_positions_take_newest_located_row(spark):
    rows = [(1, 45.0, 5.0, dt.datetime(2025, 1, 1)), (1, None, None, dt.datetime(2025, 1, 3)),
            (1, 46.0, 6.0, dt.datetime(2025, 1, 2)), (1, 44.0, 6.0, dt.datetime(2025, 1, 2))]
    df = spark.createDataFrame(rows, "s_id long, s_latitude double, s_longitude double, p_maj timestamp_ntz")
    assert [tuple(r) for r in geo.station_positions(df).collect()] == [(1, 44.0, 6.0)]


def test_kmeans_assigns_every_station_once(spark, data_root):
    lake = spark.read.parquet(os.path.join(data_root, "sf0.01", "price_lake.parquet"))
    pos = geo.station_positions(lake)
    zones = geo.station_zones_kmeans(pos, k=10)
    assert zones.count() == pos.count() == zones.select("s_id").distinct().count()
    assert zones.select("zone").distinct().count() <= 10


def test_approx_distinct_within_bound(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {(r.p_maj_date, r.p_carburant): r.approx_stations for r in
           sketches.run_approx_distinct_stations_daily(spark, tables).collect()}
    exact = duckdb.sql(f"SELECT p_maj_date, p_carburant, count(DISTINCT s_id) FROM "
                       f"'{tables}/price_lake.parquet' GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for d, f, n in exact:
        est = got[(d, f)]
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_quantiles_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    lake = spark.read.parquet(f"{tables}/price_lake.parquet").where(F.col("p_prix").between(0.3, 4.0))
    groups = {}
    for r in lake.select("year", "month", "p_carburant", "p_prix").collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for r in sketches.run_approx_price_quantiles(spark, tables).collect():
        vals = sorted(groups[(r.year, r.month, r.p_carburant)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sample_rate_per_fuel_and_rows_are_real(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    lake = spark.read.parquet(f"{tables}/price_lake.parquet")
    sample = sketches.sample_price_audit(lake)
    assert sample.exceptAll(lake).count() == 0
    counts = {r[0]: r[1] for r in lake.groupBy("p_carburant").count().collect()}
    got = {r[0]: r[1] for r in sample.groupBy("p_carburant").count().collect()}
    for fuel, n in counts.items():
        assert abs(got.get(fuel, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, sketches.sample_price_audit(lake).collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_naive(spark, data_root, scale):
    lake = spark.read.parquet(os.path.join(data_root, scale, "price_lake.parquet"))
    start, end = dt.date(2024, 12, 1), dt.date(2024, 12, 31)
    fc = {r.p_carburant: r.mape for r in models.mape(models.price_forecast(lake, start, end)).collect()}
    nv = {r.p_carburant: r.mape for r in models.mape(models.naive_forecast(lake, start, end)).collect()}
    for fuel in ("Gazole", "E10", "SP98"):
        assert fc[fuel] <= nv[fuel] and fc[fuel] <= 0.05


def test_anomaly_model_flags_a_wild_price(spark):
    base = dt.datetime(2024, 11, 1, 8)
    rows = [(1, "Gazole", base + dt.timedelta(days=i), 1.80 + 0.01 * (i % 3)) for i in range(40)]
    rows += [(1, "Gazole", dt.datetime(2025, 1, 10, 8), 2.60), (1, "Gazole", dt.datetime(2025, 1, 11, 8), 1.81)]
    df = spark.createDataFrame(rows, "s_id long, p_carburant string, p_maj timestamp_ntz, p_prix double") \
        .withColumn("p_maj_date", F.to_date("p_maj")) \
        .withColumns({c: getattr(F, f)("p_maj") for c, f in (("year", "year"), ("month", "month"), ("day", "day"))})
    got = {r.p_prix: r.is_anomaly for r in models.price_anomaly_model(df, dt.date(2025, 1, 15)).collect()}
    assert got == {2.60: True, 1.81: False}


def test_with_previous_matches_a_plain_window(spark):
    rnd = random.Random(5)
    rows = []
    for k in range(4):
        n = 400 if k == 0 else 20  # one hot key
        for _ in range(n):
            ts = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))
            rows.append((k, ts, ts.date(), float(rnd.randrange(100))))
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, d date, v double").distinct()
    got = with_previous(df, ["k"], ["t", "v"], ["v"], "d")
    from pyspark.sql import Window
    ref = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("t", "v")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ref.collect()))


def test_clustering_sends_no_table_through_the_driver(spark):
    positions = spark.createDataFrame([(i, 45.0 + i / 200, 5.0) for i in range(50)], "s_id long, lat double, lon double")
    clusters = geo.station_clusters(positions)
    assert {tuple(r)[1:] for r in clusters.collect()} == {(0, 50)}
    links = positions.selectExpr("s_id as src", "s_id + 1 as dst")
    components = connected_components(positions.selectExpr("s_id as node"), links)
    components.collect()
    for result in (clusters, components):
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
