"""Streaming queries over feed rows and lake rows.

* ``stream_feed_ingest``: feed station rows become lake rows, appended to
  a day-partitioned table by the file sink.
* ``stream_latest_price``: a keyed max aggregate in the state store.
* ``stream_hourly_update_counts``: tumbling one-hour windows; no watermark,
  so no row is dropped as late (state is one row per hour and fuel).
* ``stream_station_sessions``: sessions split by 30 minutes of silence.
* ``stream_price_alerts``: price moves above 5%, judged in update-time
  order whatever the arrival order.

State, its versions and recovery are Spark's: every query is an aggregation
whose checkpoint holds the state.  On a cluster keep large states in RocksDB
(see ``session.cluster_settings``).  Batches write the groups they changed, and
a view takes each group from its newest batch.

The ``run_*`` helpers drive a query to the end of its input
(``availableNow``), optionally a few files per batch, and read the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpline.operators.feed_rows import feed_to_lake_rows
from pumpline.schemas import FEED_SCHEMA, LAKE_SCHEMA
from pumpline.sources.lake import padded_partition_values, read_lake
from pumpline.session import work_dir


def table_glob(path: str) -> str:
    """A glob matching exactly ``path``.  A file stream source reads a
    folder or a glob; a single file is named through a one-file glob."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet rows with an explicit schema; ``path`` is a
    landing folder or a glob."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


# Ingestion --------------------------------------------------------------------

def stream_feed_ingest(spark: SparkSession, feed_source: str, target: str, checkpoint: str,
                       files_per_batch: int | None = None, strict: bool = True) -> None:
    """Validate, admit, type and append feed rows to a day-partitioned table.

    The file sink's commit log makes each batch land exactly once, also
    across a restart from the same checkpoint.
    """
    rows = feed_to_lake_rows(read_stream(spark, feed_source, FEED_SCHEMA, files_per_batch), strict=strict)
    out = padded_partition_values(rows, ["year", "month", "day"])
    _run(out.writeStream.format("parquet").outputMode("append").partitionBy("year", "month", "day")
         .option("path", target), checkpoint)


# Keyed state through foreachBatch -----------------------------------------------

def _batch_folder_sink(base: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")
    return write


def stream_latest_price(spark: SparkSession, lake_source: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None) -> None:
    """Keep the newest (p_maj, then p_prix) update per station and fuel.

    ``max`` over a struct is order-independent, so an update arriving
    after a newer one never replaces it.  Each batch writes the keys it
    changed; the final view takes the greatest value per key."""
    lake = read_stream(spark, lake_source, LAKE_SCHEMA, files_per_batch)
    agg = lake.groupBy("s_id", "p_carburant").agg(F.max(F.struct("p_maj", "p_prix")).alias("b"))
    _run(agg.writeStream.outputMode("update").foreachBatch(_batch_folder_sink(out)), checkpoint)


def latest_price_view(spark: SparkSession, out: str) -> DataFrame:
    changes = spark.read.parquet(out)
    best = changes.groupBy("s_id", "p_carburant").agg(F.max("b").alias("b"))
    return best.select("s_id", "p_carburant", F.col("b.p_maj").alias("p_maj"), F.col("b.p_prix").alias("p_prix"))


def stream_hourly_update_counts(spark: SparkSession, lake_source: str, out: str, checkpoint: str,
                                files_per_batch: int | None = None) -> None:
    """Updates and price sum per fuel and whole hour of update time."""
    lake = read_stream(spark, lake_source, LAKE_SCHEMA, files_per_batch)
    agg = (lake.groupBy(F.window(F.col("p_maj"), "1 hour").alias("w"), "p_carburant")
           .agg(F.count(F.lit(1)).alias("updates"), F.sum("p_prix").alias("total")))
    _run(agg.writeStream.outputMode("update").foreachBatch(_batch_folder_sink(out)), checkpoint)


def hourly_counts_view(spark: SparkSession, out: str) -> DataFrame:
    """Per window and fuel, the counts emitted by the latest batch (counts
    in state only grow, so that row is the final one)."""
    changes = spark.read.parquet(out)
    best = changes.groupBy("w", "p_carburant").agg(F.max(F.struct("batch", "updates", "total")).alias("b"))
    return best.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                       F.col("w.end").cast("timestamp_ntz").alias("window_end"), "p_carburant",
                       F.col("b.updates").alias("updates"), (F.col("b.total") / F.col("b.updates")).alias("avg_prix"))


def _newest(spark: SparkSession, out: str, keys: list[str], value: str) -> DataFrame:
    """``value`` of each key as the last batch that changed it left it."""
    return spark.read.parquet(out).groupBy(*keys).agg(F.max_by(value, "batch").alias(value))


def _sessions(rows: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Runs of rows (``first``, ``last``, ``updates``, ``fuels``) that follow each other by less than the gap."""
    series = Window.partitionBy(*keys).orderBy("first")
    before = F.lag("last").over(series)
    opens = before.isNull() | (F.col("first") >= before + F.expr(f"INTERVAL {gap_minutes} MINUTES"))
    # Rows of one moment are peers of the running sum, so they share their session.
    numbered = rows.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(series))
    return numbered.groupBy(*keys, "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("updates").alias("updates"),
        F.array_distinct(F.flatten(F.collect_set("fuels"))).alias("fuels"))


def stream_station_sessions(spark: SparkSession, lake_source: str, out: str, checkpoint: str,
                            files_per_batch: int | None = None, gap_minutes: int = 30) -> None:
    """Activity sessions per station, right whatever the arrival order.

    The state store keeps the updates of each station and day, so an update
    of any age finds the others of its day.  A batch writes the sessions of the
    days it changed; ``sessions_view`` joins those that meet at midnight.
    """
    def write(days: DataFrame, batch_id: int) -> None:
        rows = days.select("s_id", "p_maj_date", F.inline("rows")).select(
            "s_id", "p_maj_date", F.col("p_maj").alias("first"), F.col("p_maj").alias("last"),
            F.lit(1).alias("updates"), F.array("p_carburant").alias("fuels"))
        found = _sessions(rows, ["s_id", "p_maj_date"], gap_minutes)
        (found.groupBy("s_id", "p_maj_date").agg(F.collect_list(F.struct("first", "last", "updates", "fuels")).alias("sessions"))
         .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))

    lake = read_stream(spark, lake_source, LAKE_SCHEMA, files_per_batch)
    days = lake.groupBy("s_id", "p_maj_date").agg(F.collect_list(F.struct("p_maj", "p_carburant")).alias("rows"))
    _run(days.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def sessions_view(spark: SparkSession, out: str, gap_minutes: int = 30) -> DataFrame:
    """All sessions so far; ``gap_minutes`` as given to the stream.

    A station has few sessions a day, however many updates it sends, so its
    sessions fit one window."""
    days = _newest(spark, out, ["s_id", "p_maj_date"], "sessions").select("s_id", F.inline("sessions"))
    return _sessions(days, ["s_id"], gap_minutes).select(
        "s_id", F.col("first").alias("session_start"),
        (F.col("last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        "updates", F.size("fuels").cast("long").alias("fuels"))


SERIES = ["s_id", "p_carburant"]


def _is_alert(before, after, threshold: float):
    return (before != 0) & (F.try_divide(F.abs(after - before), before) > threshold)


def stream_price_alerts(spark: SparkSession, lake_source: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None, threshold: float = 0.05) -> None:
    """Alerts for price moves above ``threshold``, right whatever the arrival order.

    The state store keeps the distinct updates of each station, fuel and day.
    A batch writes, for the days it changed, the moves within the day and its
    first and last update; ``alerts_view`` adds the moves from one day to the
    next.  A late update that comes between two others replaces their move.
    """
    def write(days: DataFrame, batch_id: int) -> None:
        moves = F.transform(F.slice("rows", 2, F.size("rows")), lambda row, i: F.struct(
            row["p_maj"].alias("p_maj"), F.get("rows", i)["p_prix"].alias("prev_prix"), row["p_prix"].alias("p_prix")))
        day = F.struct(F.get("rows", F.lit(0)).alias("first"), F.element_at("rows", -1).alias("last"),
                       F.filter(moves, lambda m: _is_alert(m["prev_prix"], m["p_prix"], threshold)).alias("moves"))
        (days.withColumn("rows", F.array_sort("rows")).select(*SERIES, "p_maj_date", day.alias("day"))
         .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))

    lake = read_stream(spark, lake_source, LAKE_SCHEMA, files_per_batch)
    days = lake.groupBy(*SERIES, "p_maj_date").agg(F.collect_set(F.struct("p_maj", "p_prix")).alias("rows"))
    _run(days.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def alerts_view(spark: SparkSession, out: str, threshold: float = 0.05) -> DataFrame:
    """All alerts so far, each once; ``threshold`` as given to the stream."""
    days = _newest(spark, out, [*SERIES, "p_maj_date"], "day").select(*SERIES, "p_maj_date", "day.*")
    before = F.lag("last.p_prix").over(Window.partitionBy(*SERIES).orderBy("p_maj_date"))
    overnight = F.when(_is_alert(before, F.col("first.p_prix"), threshold), F.array(F.struct(
        F.col("first.p_maj").alias("p_maj"), before.alias("prev_prix"), F.col("first.p_prix").alias("p_prix"))))
    alerts = days.select(*SERIES, "moves", overnight.alias("overnight")).select(
        *SERIES, F.inline(F.concat("moves", F.coalesce("overnight", F.slice("moves", 1, 0)))))
    return alerts.withColumn("pct", (F.col("p_prix") - F.col("prev_prix")) / F.col("prev_prix") * 100)


# Runnable over a tables folder -------------------------------------------------

def _paths(spark, label):
    base = work_dir(spark, label)
    return base, f"{base}/checkpoint"


def run_stream_feed_ingest(spark, tables, files_per_batch=None):
    base, ckpt = _paths(spark, "stream_feed_ingest")
    stream_feed_ingest(spark, table_glob(f"{tables}/price_feed.parquet"), f"{base}/prices", ckpt, files_per_batch)
    return read_lake(spark, f"{base}/prices")


def run_stream_latest_price(spark, tables, files_per_batch=None):
    base, ckpt = _paths(spark, "stream_latest_price")
    stream_latest_price(spark, table_glob(f"{tables}/price_lake.parquet"), f"{base}/out", ckpt, files_per_batch)
    return latest_price_view(spark, f"{base}/out")


def run_stream_hourly_update_counts(spark, tables, files_per_batch=None):
    base, ckpt = _paths(spark, "stream_hourly_update_counts")
    stream_hourly_update_counts(spark, table_glob(f"{tables}/price_lake.parquet"), f"{base}/out", ckpt, files_per_batch)
    return hourly_counts_view(spark, f"{base}/out")


def run_stream_station_sessions(spark, tables, files_per_batch=None):
    base, ckpt = _paths(spark, "stream_station_sessions")
    stream_station_sessions(spark, table_glob(f"{tables}/price_lake.parquet"), f"{base}/out", ckpt, files_per_batch)
    return sessions_view(spark, f"{base}/out")


def run_stream_price_alerts(spark, tables, files_per_batch=None):
    base, ckpt = _paths(spark, "stream_price_alerts")
    stream_price_alerts(spark, table_glob(f"{tables}/price_lake.parquet"), f"{base}/out", ckpt, files_per_batch)
    return alerts_view(spark, f"{base}/out")


# Expected results as DuckDB SQL, used by the tests ------------------------------------

STREAM_FEED_INGEST_SQL = """
SELECT CAST(_id AS BIGINT) AS s_id, CAST(_latitude AS DOUBLE) / 100000 AS s_latitude,
       CAST(_longitude AS DOUBLE) / 100000 AS s_longitude, _cp AS s_cp, _pop AS s_pop,
       nullif(adresse[1], '') AS s_adresse, nullif(ville[1], '') AS s_ville,
       CAST(p._id AS BIGINT) AS p_carburant_id, p._nom AS p_carburant, CAST(p._valeur AS DOUBLE) AS p_prix,
       CAST(replace(p._maj, 'T', ' ') AS TIMESTAMP) AS p_maj,
       CAST(CAST(replace(p._maj, 'T', ' ') AS TIMESTAMP) AS DATE) AS p_maj_date,
       CAST(year(CAST(replace(p._maj, 'T', ' ') AS TIMESTAMP)) AS BIGINT) AS year,
       CAST(month(CAST(replace(p._maj, 'T', ' ') AS TIMESTAMP)) AS BIGINT) AS month,
       CAST(day(CAST(replace(p._maj, 'T', ' ') AS TIMESTAMP)) AS BIGINT) AS day
FROM (SELECT *, unnest(prix) AS p FROM price_feed) f
WHERE coalesce(p._nom, '') <> '' AND coalesce(p._valeur, '') <> '' AND coalesce(p._maj, '') <> ''
  AND CAST(try_cast(replace(p._maj, 'T', ' ') AS TIMESTAMP) AS DATE) >= feed_date
"""

STREAM_LATEST_PRICE_SQL = """
SELECT s_id, p_carburant, p_maj, p_prix FROM (
  SELECT *, row_number() OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC) AS rn
  FROM price_lake) t WHERE rn = 1
"""

STREAM_HOURLY_UPDATE_COUNTS_SQL = """
SELECT date_trunc('hour', p_maj) AS window_start, date_trunc('hour', p_maj) + INTERVAL 1 HOUR AS window_end,
       p_carburant, count(*) AS updates, avg(p_prix) AS avg_prix
FROM price_lake GROUP BY 1, 2, 3
"""

STREAM_STATION_SESSIONS_SQL = """
WITH r AS (SELECT s_id, p_maj, p_carburant, row_number() OVER (PARTITION BY s_id ORDER BY p_maj) AS rn FROM price_lake),
o AS (SELECT *, CASE WHEN lag(p_maj) OVER (PARTITION BY s_id ORDER BY rn) > p_maj - INTERVAL 30 MINUTE
                     THEN 0 ELSE 1 END AS new_session FROM r),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY s_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT s_id, min(p_maj) AS session_start, max(p_maj) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS updates, count(DISTINCT p_carburant) AS fuels
FROM s GROUP BY s_id, sid
"""

STREAM_PRICE_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_lake),
o AS (SELECT s_id, p_carburant, p_maj, p_prix,
             lag(p_prix) OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj, p_prix) AS prev_prix FROM d)
SELECT s_id, p_carburant, p_maj, prev_prix, p_prix, (p_prix - prev_prix) / prev_prix * 100 AS pct
FROM o WHERE prev_prix IS NOT NULL AND prev_prix <> 0 AND p_prix <> prev_prix
  AND abs(p_prix - prev_prix) / prev_prix > 0.05
"""
