"""Streaming queries resume from their checkpoints without losing or doubling rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pumpline.operators.feed_rows import feed_to_lake_rows
from pumpline.schemas import LAKE_COLUMNS, LAKE_SCHEMA
from pumpline.sources.lake import read_lake
from pumpline.streaming import queries as sq
from tests.compare import assert_same
from tests.test_lake_jobs import lake_row


def ms(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((v is None, repr(v)) for v in r))


def _split(spark, path, out_dir, parts):
    # Rows of every station land in every part, so each series arrives out of order across batches.
    raw = spark.read.parquet(path)
    df = raw.withColumn("_part", F.pmod(F.xxhash64(*raw.columns), F.lit(parts)))
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{out_dir}/landing_{p}")
    return [f"{out_dir}/landing_{p}" for p in range(parts)]


def _land(src_dirs, landing):
    os.makedirs(landing, exist_ok=True)
    for i, d in enumerate(src_dirs):
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(landing, f"{i}-{name}"))


def test_feed_ingest_resumes_after_stop(spark, data_root, scratch):
    feed_path = os.path.join(data_root, "sf0.001", "price_feed.parquet")
    parts = _split(spark, feed_path, scratch, 3)
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/prices", f"{scratch}/ckpt"
    _land(parts[:1], landing)
    sq.stream_feed_ingest(spark, landing, target, ckpt, files_per_batch=1)
    _land(parts[1:], f"{scratch}/landing")
    sq.stream_feed_ingest(spark, landing, target, ckpt, files_per_batch=1)
    sq.stream_feed_ingest(spark, landing, target, ckpt, files_per_batch=1)
    got = ms(read_lake(spark, target).collect())
    want = ms(feed_to_lake_rows(spark.read.parquet(feed_path)).select(*LAKE_COLUMNS).collect())
    assert got == want


def test_latest_price_and_alerts_any_arrival_order(spark, data_root, scratch):
    lake_path = os.path.join(data_root, "sf0.001", "price_lake.parquet")
    parts = _split(spark, lake_path, scratch, 3)
    landing = f"{scratch}/landing"
    _land(parts[2:], landing)
    sq.stream_latest_price(spark, landing, f"{scratch}/lp", f"{scratch}/c1", files_per_batch=1)
    sq.stream_price_alerts(spark, landing, f"{scratch}/al", f"{scratch}/c2", files_per_batch=1)
    sq.stream_station_sessions(spark, landing, f"{scratch}/ss", f"{scratch}/c3", files_per_batch=1)
    _land(parts[:2], f"{scratch}/landing2")
    for name in os.listdir(f"{scratch}/landing2"):
        os.link(f"{scratch}/landing2/{name}", f"{landing}/{name}")
    sq.stream_latest_price(spark, landing, f"{scratch}/lp", f"{scratch}/c1", files_per_batch=1)
    sq.stream_price_alerts(spark, landing, f"{scratch}/al", f"{scratch}/c2", files_per_batch=1)
    sq.stream_station_sessions(spark, landing, f"{scratch}/ss", f"{scratch}/c3", files_per_batch=1)
    tables = os.path.join(data_root, "sf0.001")
    assert_same(sq.latest_price_view(spark, f"{scratch}/lp"), sq.STREAM_LATEST_PRICE_SQL, tables)
    assert_same(sq.alerts_view(spark, f"{scratch}/al"), sq.STREAM_PRICE_ALERTS_SQL, tables)
    assert_same(sq.sessions_view(spark, f"{scratch}/ss"), sq.STREAM_STATION_SESSIONS_SQL, tables)


def test_late_updates_join_sessions_and_replace_moves(spark, scratch):
    # Made-up updates around midnight; each batch brings what lies between earlier ones.
    def land(name, *updates):
        rows = [lake_row(1, dt.datetime(2025, 1, day, hour, minute), price) for day, hour, minute, price in updates]
        spark.createDataFrame(rows, LAKE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/made/{name}")
        _land([f"{scratch}/made/{name}"], f"{scratch}/landing/{name}")
        for stream, out in ((sq.stream_station_sessions, "ss"), (sq.stream_price_alerts, "al")):
            stream(spark, f"{scratch}/landing/*", f"{scratch}/{out}", f"{scratch}/{out}-checkpoint")
        sessions = sq.sessions_view(spark, f"{scratch}/ss").orderBy("session_start").collect()
        alerts = sq.alerts_view(spark, f"{scratch}/al").orderBy("p_maj").collect()
        return [r.updates for r in sessions], [(r.prev_prix, r.p_prix) for r in alerts]

    assert land("a", (5, 23, 20, 1.0), (6, 0, 10, 1.2)) == ([1, 1], [(1.0, 1.2)])
    assert land("b", (5, 23, 45, 1.1), (5, 23, 45, 1.1)) == ([4], [(1.0, 1.1), (1.1, 1.2)])
    assert land("c", (5, 23, 50, 1.16), (6, 0, 40, 0.0), (7, 0, 0, 1.0)) == (
        [5, 1, 1], [(1.0, 1.1), (1.1, 1.16), (1.2, 0.0)])
