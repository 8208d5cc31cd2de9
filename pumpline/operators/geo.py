"""Station geography: positions, neighbour clusters, nearest cheaper
station and k-means zones.

Pairs of nearby stations come from an equi-join on grid cells: each
station joins the stations of the few cells that can lie within the radius
of it, and the exact great-circle distance filters the candidates.  No
cross join is ever formed.  Stations at identical coordinates are merged
into one point first, and clustering merges every fine-grid cell into one
node, so a crowded spot adds no pairs.

Station-level inputs (one row per station) are derived from the whole lake
and used several times, so they are checkpointed once into the cluster's
checkpoint folder instead of being recomputed from the lake each time.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.config import PLAUSIBLE_MAX, PLAUSIBLE_MIN, resolve_as_of
from pumpline.functions.places import (
    EARTH_RADIUS_KM,
    fine_cell,
    fine_cell_neighbours,
    grid_cell,
    grid_neighbours,
    haversine_km,
)
from pumpline.operators.analytics import PRICE_CHANGES_SQL, current_prices, price_changes
from pumpline.operators.components import connected_components
from pumpline.operators.dashboard import LATEST_PRICE_SQL
from pumpline.operators.stations import COMMUNES_SQL
from pumpline.session import checkpoint_root, ship_package, work_dir
from pumpline.sources.archives import store_once
from pumpline.sources.communes import parse_csv_lines
from pumpline.tables import read_table

#: Pairs of one station's slots and its rivals that are compared at once.
PAIRS_AT_ONCE = 1 << 20


def station_positions(lake: DataFrame) -> DataFrame:
    """Each station's position from its newest row with coordinates (ties:
    least latitude, then least longitude)."""
    located = lake.where(F.col("s_latitude").isNotNull() & F.col("s_longitude").isNotNull())
    best = located.groupBy("s_id").agg(F.max(F.struct(
        "p_maj", (-F.col("s_latitude")).alias("nlat"), (-F.col("s_longitude")).alias("nlon"))).alias("b"))
    return best.select("s_id", (-F.col("b.nlat")).alias("lat"), (-F.col("b.nlon")).alias("lon"))


def pairs_within(left: DataFrame, right: DataFrame, radius_km: float) -> DataFrame:
    """All (left, right) rows within ``radius_km``; both have ``lat``, ``lon``.

    Left rows expand to their neighbour cells, right rows sit in their home
    cell, and the join key is the cell."""
    probe = left.select("*", F.explode(grid_neighbours("lat", "lon", radius_km)).alias("_cell"))
    build = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns],
                         grid_cell("lat", "lon", radius_km).alias("_cell"))
    j = probe.join(build, "_cell").drop("_cell")
    d = haversine_km("lat", "lon", "r_lat", "r_lon")
    return j.withColumn("distance_km", d).where(F.col("distance_km") <= radius_km)


def _materialize(df: DataFrame) -> DataFrame:
    """Write a small, reused intermediate once and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def station_clusters(positions: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Connected components of stations linked within ``radius_km``;
    ``cluster_id`` is the least station id of the component.

    Stations sit on a fine grid with cells at most ``radius_km / 2`` on a
    side, so any two stations of one cell are linked: a cell is one node
    and no pair inside it is ever formed.  Links between cells come from
    point pairs of different cells within the radius, found by an
    equi-join on cell keys; components are computed over cell nodes.
    """
    side = radius_km / 2
    positions = _materialize(positions.select("s_id", "lat", "lon"))
    points = _materialize(positions.groupBy("lat", "lon").agg(F.min("s_id").alias("point"))
                          .withColumn("cell", fine_cell("lat", "lon", side)))
    cells = points.groupBy("cell").agg(F.min("point").alias("node"))
    probe = points.select("lat", "lon", "cell",
                          F.explode(fine_cell_neighbours("lat", "lon", side, radius_km)).alias("_to"))
    build = points.select(F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"), F.col("cell").alias("_to"))
    # Merge joins, as broadcasts would send every table here through the driver.
    near = (probe.join(build.hint("merge"), "_to")
            .where(haversine_km("lat", "lon", "r_lat", "r_lon") <= radius_km)
            .select(F.col("cell").alias("a"), F.col("_to").alias("b")).distinct())
    edges = (near.join(cells.select(F.col("cell").alias("a"), F.col("node").alias("src")).hint("merge"), "a")
             .join(cells.select(F.col("cell").alias("b"), F.col("node").alias("dst")).hint("merge"), "b")
             .select("src", "dst"))
    comp = connected_components(cells.select("node"), edges)
    at_cell = (positions.join(points.select("lat", "lon", "cell").hint("merge"), ["lat", "lon"])
               .join(cells.hint("merge"), "cell").join(comp.hint("merge"), "node"))
    sizes = at_cell.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return at_cell.join(sizes.hint("merge"), "component").select("s_id", F.col("component").alias("cluster_id"), "cluster_size")


def nearest_cheaper_station(lake: DataFrame, as_of: dt.date, fuel: str = "Gazole",
                            radius_km: float = 5.0) -> DataFrame:
    """For each station's current ``fuel`` price, the nearest other station
    within ``radius_km`` selling it strictly cheaper (ties: smaller id)."""
    cur = _materialize(
        current_prices(lake, as_of, ["s_latitude", "s_longitude"])
        .where((F.col("p_carburant") == fuel) & F.col("s_latitude").isNotNull() & F.col("s_longitude").isNotNull())
        .select("s_id", "p_prix", F.col("s_latitude").alias("lat"), F.col("s_longitude").alias("lon")))
    pairs = pairs_within(cur, cur, radius_km).where(
        (F.col("r_s_id") != F.col("s_id")) & (F.col("r_p_prix") < F.col("p_prix")))
    best = pairs.groupBy("s_id").agg(F.min(F.struct("distance_km", "r_s_id", "r_p_prix")).alias("b"))
    out = cur.select("s_id", "p_prix").join(best, "s_id", "left")
    return out.select("s_id", "p_prix", F.col("b.r_s_id").alias("cheaper_id"),
                      F.col("b.r_p_prix").alias("cheaper_prix"), F.col("b.distance_km").alias("distance_km"))


def _followers_in_area(radius_km: float, span: int):
    """For the stations that an area owns, what their rivals did in the same and the next slot of ``span`` microseconds.

    ``area`` has one row per station, fuel and slot.  Rivals are looked up in
    one sorted array, a bounded number of pairs at a time.
    """
    lowest, highest = np.iinfo(np.int64).min, np.iinfo(np.int64).max

    def run(area: pa.Table) -> pa.Table:
        station, at, number = np.unique(area["s_id"].to_numpy(), return_index=True, return_inverse=True)
        lat, lon = (np.radians(area[c].to_numpy()[at]) for c in ("lat", "lon"))
        fuels = area["p_carburant"].combine_chunks().dictionary_encode()
        fuel = fuels.indices.to_numpy()
        first, last = (area[c].cast(pa.int64()).to_numpy() for c in ("first", "last"))
        slot = first // span
        width = slot.max() - slot.min() + 2
        stride = len(fuels.dictionary) * width
        key = number * stride + fuel * width + slot - slot.min()
        order = np.argsort(key)
        fuel, slot = fuel[order], slot[order]
        key, first, last = (np.append(x[order], [highest] * 2) for x in (key, first, last))
        begin, found = np.searchsorted(key, np.arange(len(station) + 1) * stride), []
        for one in np.flatnonzero(area["own"].to_numpy()[at]):
            a = (np.sin((lat - lat[one]) / 2) ** 2
                 + np.cos(lat[one]) * np.cos(lat) * np.sin((lon - lon[one]) / 2) ** 2)
            near = np.flatnonzero(2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(a))) <= radius_km)
            near, rows = near[near != one], slice(begin[one], begin[one + 1])
            own, starts = key[rows, None], np.flatnonzero(np.diff(fuel[rows], prepend=-1))
            later, soon = np.full(len(own), lowest), np.full(len(own), highest)
            followers, step = np.zeros(len(starts), np.int64), max(1, PAIRS_AT_ONCE // len(own))
            for rivals in (near[i:i + step] for i in range(0, len(near), step)):
                wanted = own + (rivals - one) * stride
                place = np.searchsorted(key, wanted)
                there = key[place] == wanted
                same = there & (last[place] > first[rows, None])
                place_after = place + there
                after = (key[place_after] == wanted + 1) & (first[place_after] <= last[rows, None] + span)
                later = np.maximum(later, np.where(same, last[place], lowest).max(axis=1))
                soon = np.minimum(soon, np.where(after, first[place_after], highest).min(axis=1))
                followers += np.logical_or.reduceat(same | after, starts, axis=0).sum(axis=1)
            met = np.flatnonzero((later > lowest) | (soon < highest))
            found.append((np.full(len(met), station[one]), fuel[rows][met], slot[rows][met], later[met], soon[met],
                          np.repeat(followers, np.diff(np.append(starts, len(own))))[met]))
        s_id, fuel, slot, later, soon, followers = (
            np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 6
        time = pa.timestamp("us")
        return pa.table({"s_id": s_id, "p_carburant": fuels.dictionary.take(pa.array(fuel)), "slot": slot,
                         "later": pa.array(later, mask=later == lowest).cast(time),
                         "soon": pa.array(soon, mask=soon == highest).cast(time), "followers": followers})
    return run


def price_leaders(changes: DataFrame, positions: DataFrame, radius_km: float = 5.0, hours: int = 24) -> DataFrame:
    """How often rivals follow a station's price cuts, per fuel.

    ``changes`` are rows of ``price_changes``; a cut lowers one plausible
    price to another.  A rival is another station within ``radius_km``, and
    it follows a cut by cutting the same fuel later, at most ``hours`` later.
    Cuts of stations without a position are left out.

    No two cuts are ever paired.  Time is cut into slots of ``hours``, and a
    station's cuts of one slot reduce to the first and the last: a cut is
    followed if a rival's last cut of that slot is later, or its first cut of
    the next slot is near enough.  Stations meet their rivals within areas
    that also hold what lies around them, so a slot is sent to the few areas
    in reach of its station, however many rivals there are.
    """
    ship_package(changes.sparkSession)
    real = [F.col(c).between(PLAUSIBLE_MIN, PLAUSIBLE_MAX) for c in ("p_prix", "prev_prix")]
    slot = F.floor((F.unix_date(F.to_date("p_maj")) * 24 + F.hour("p_maj")) / hours).alias("slot")
    cuts = store_once(changes.where(real[0] & real[1] & (F.col("delta") < 0))
                      .join(positions.select("s_id"), "s_id", "left_semi")
                      .select("s_id", "p_carburant", "p_maj", slot), f"{work_dir(changes.sparkSession, 'price_leaders')}/cuts")
    slots = (cuts.groupBy("s_id", "p_carburant", "slot").agg(F.min("p_maj").alias("first"), F.max("p_maj").alias("last"))
             .drop("slot").dropna())
    side = 4 * radius_km
    around = F.transform(fine_cell_neighbours("lat", "lon", side, radius_km),
                         lambda c: F.struct(c.alias("area"), F.lit(False).alias("own")))
    home = F.array(F.struct(fine_cell("lat", "lon", side).alias("area"), F.lit(True).alias("own")))
    areas = positions.select("s_id", "lat", "lon", F.inline(F.concat(home, around)))
    nearest = slots.join(areas, "s_id").groupBy("area").applyInArrow(
        _followers_in_area(radius_km, hours * 3_600_000_000),
        "s_id long, p_carburant string, slot long, later timestamp_ntz, soon timestamp_ntz, followers long")
    followed = F.coalesce(F.col("later") > F.col("p_maj"), F.lit(False)) | F.coalesce(
        F.col("soon") <= F.col("p_maj") + F.expr(f"INTERVAL '{hours}' HOUR"), F.lit(False))
    return cuts.join(nearest, ["s_id", "p_carburant", "slot"], "left").groupBy("s_id", "p_carburant").agg(
        F.count(F.lit(1)).alias("cuts"), F.count_if(followed).alias("followed"),
        F.coalesce(F.max("followers"), F.lit(0)).alias("followers")).withColumn("share", F.col("followed") / F.col("cuts"))


def cheapest_near_commune(prices: DataFrame, positions: DataFrame, communes: DataFrame,
                          radius_km: float = 10.0) -> DataFrame:
    """For every commune and fuel, the cheapest price within ``radius_km`` of the town hall.

    ``prices`` holds one current price per station and fuel.  ``stations``
    counts those in reach; a commune without any has 0 and nulls.  Ties go to
    the nearer station, then the smaller id.
    """
    halls = (communes.where("code_insee IS NOT NULL AND latitude_mairie IS NOT NULL AND longitude_mairie IS NOT NULL")
             .groupBy("code_insee").agg(F.min(F.struct(F.col("latitude_mairie").alias("lat"),
                                                       F.col("longitude_mairie").alias("lon"))).alias("at"))
             .select("code_insee", "at.*"))
    prices = _materialize(prices.join(positions, "s_id").select("s_id", "p_carburant", "p_prix", "lat", "lon"))
    near = pairs_within(halls, prices, radius_km).groupBy("code_insee", F.col("r_p_carburant").alias("p_carburant")).agg(
        F.count(F.lit(1)).alias("stations"), F.min(F.struct("r_p_prix", "distance_km", "r_s_id")).alias("best"))
    # A handful of fuels, so each commune can list them all.
    fuels = sorted(r["p_carburant"] for r in prices.select("p_carburant").distinct().collect())
    listed = halls.select("code_insee", F.explode(F.array(*map(F.lit, fuels)).cast("array<string>")).alias("p_carburant"))
    return listed.join(near, ["code_insee", "p_carburant"], "left").select(
        "code_insee", "p_carburant", F.coalesce("stations", F.lit(0)).alias("stations"), F.col("best.r_s_id").alias("s_id"),
        F.col("best.r_p_prix").alias("p_prix"), "best.distance_km")


def station_zones_kmeans(positions: DataFrame, k: int = 100, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Partition stations into ``k`` zones by k-means on their positions.

    Longitude is scaled by the cosine of latitude so that distances are
    roughly isotropic.  Spark ML runs each iteration as a distributed
    aggregation over the stations.  Output: zone, its centre and size, and
    each station's great-circle distance to its centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from pyspark import StorageLevel

    feats = _materialize(positions.select("s_id", "lat", "lon",
                                          (F.col("lon") * F.cos(F.radians("lat"))).alias("x"),
                                          F.col("lat").alias("y")))
    # k-means passes over its input once per iteration: keep the small
    # station table cached rather than rescanning it each time.
    vec = (VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(feats)
           .persist(StorageLevel.MEMORY_AND_DISK))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="zone").fit(vec)
    assigned = _materialize(model.transform(vec).select("s_id", "lat", "lon", F.col("zone").cast("int").alias("zone")))
    vec.unpersist()
    centres = assigned.groupBy("zone").agg(F.avg("lat").alias("zone_lat"), F.avg("lon").alias("zone_lon"),
                                           F.count(F.lit(1)).alias("zone_size"))
    out = assigned.join(centres, "zone")
    return out.select("s_id", "zone", "zone_lat", "zone_lon", "zone_size",
                      haversine_km("lat", "lon", "zone_lat", "zone_lon").alias("distance_km"))


def run_station_clusters(spark, tables):
    return station_clusters(station_positions(read_table(spark, tables, "price_lake")))


def run_nearest_cheaper_station(spark, tables, as_of=None):
    return nearest_cheaper_station(read_table(spark, tables, "price_lake"), resolve_as_of(spark, as_of))


def run_price_leaders(spark, tables):
    lake = read_table(spark, tables, "price_lake")
    return price_leaders(price_changes(lake), station_positions(lake))


def run_cheapest_near_commune(spark, tables, as_of=None):
    lake = read_table(spark, tables, "price_lake")
    return cheapest_near_commune(current_prices(lake, resolve_as_of(spark, as_of), []), station_positions(lake),
                                 parse_csv_lines(read_table(spark, tables, "commune_csv")))


def run_station_zones_kmeans(spark, tables):
    return station_zones_kmeans(station_positions(read_table(spark, tables, "price_lake")))


# Expected results as DuckDB SQL, used by the tests ------------------------------------

NEAREST_CHEAPER_STATION_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC) AS rn
    FROM price_lake
    WHERE make_date(CAST(year AS INT), CAST(month AS INT), 1)
            >= date_trunc('month', DATE '2025-01-15' - INTERVAL 3 DAY) AND year <= 2025) t
  WHERE rn = 1 AND p_prix BETWEEN 0.3 AND 4.0),
c AS (SELECT s_id, p_prix, s_latitude AS lat, s_longitude AS lon FROM l
      WHERE p_carburant = 'Gazole' AND s_latitude IS NOT NULL AND s_longitude IS NOT NULL),
p AS (SELECT a.s_id, b.s_id AS cid, b.p_prix AS cp,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS d
      FROM c a JOIN c b ON b.s_id <> a.s_id AND b.p_prix < a.p_prix),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY s_id ORDER BY d, cid) AS rn FROM p WHERE d <= 5.0) t
         WHERE rn = 1)
SELECT c.s_id, c.p_prix, best.cid AS cheaper_id, best.cp AS cheaper_prix, best.d AS distance_km
FROM c LEFT JOIN best ON best.s_id = c.s_id
"""

POSITIONS_SQL = """
SELECT s_id, s_latitude AS lat, s_longitude AS lon FROM price_lake
WHERE s_latitude IS NOT NULL AND s_longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s_id ORDER BY p_maj DESC, s_latitude, s_longitude) = 1
"""

_KM_SQL = """2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""

PRICE_LEADERS_SQL = f"""
WITH placed AS MATERIALIZED ({POSITIONS_SQL}),
near AS MATERIALIZED (SELECT a.s_id, b.s_id AS rival FROM placed a JOIN placed b ON a.s_id <> b.s_id AND {_KM_SQL} <= 5.0),
cuts AS MATERIALIZED (
  SELECT row_number() OVER () AS cut, s_id, p_carburant, p_maj FROM ({PRICE_CHANGES_SQL}) c SEMI JOIN placed USING (s_id)
  WHERE p_prix < prev_prix AND p_prix BETWEEN 0.3 AND 4.0 AND prev_prix BETWEEN 0.3 AND 4.0),
met AS (SELECT c.cut, c.s_id, c.p_carburant, r.s_id AS rival FROM cuts c JOIN near USING (s_id)
        JOIN cuts r ON r.s_id = near.rival AND r.p_carburant = c.p_carburant
          AND r.p_maj > c.p_maj AND r.p_maj <= c.p_maj + INTERVAL 24 HOUR)
SELECT c.s_id, c.p_carburant, count(DISTINCT c.cut) AS cuts, count(DISTINCT m.cut) AS followed,
       count(DISTINCT m.rival) AS followers, count(DISTINCT m.cut) / count(DISTINCT c.cut) AS share
FROM cuts c LEFT JOIN met m ON m.cut = c.cut GROUP BY ALL
"""

CHEAPEST_NEAR_COMMUNE_SQL = f"""
WITH b AS MATERIALIZED (SELECT p.*, q.lat, q.lon FROM ({LATEST_PRICE_SQL}) p JOIN ({POSITIONS_SQL}) q USING (s_id)
                        WHERE p_prix BETWEEN 0.3 AND 4.0),
a AS MATERIALIZED (
  SELECT code_insee, latitude_mairie AS lat, longitude_mairie AS lon FROM ({COMMUNES_SQL}) m
  WHERE code_insee IS NOT NULL AND latitude_mairie IS NOT NULL AND longitude_mairie IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY latitude_mairie, longitude_mairie) = 1),
near AS (SELECT a.code_insee, b.*, {_KM_SQL} AS km FROM a JOIN b ON abs(a.lat - b.lat) < 0.1 WHERE km <= 10.0)
SELECT a.code_insee, f.p_carburant, count(n.s_id) AS stations,
       arg_min(n.s_id, (n.p_prix, n.km, n.s_id)) AS s_id, min(n.p_prix) AS p_prix,
       arg_min(n.km, (n.p_prix, n.km, n.s_id)) AS distance_km
FROM a CROSS JOIN (SELECT DISTINCT p_carburant FROM b) f
LEFT JOIN near n ON n.code_insee = a.code_insee AND n.p_carburant = f.p_carburant
GROUP BY ALL
"""
