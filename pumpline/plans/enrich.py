"""Station enrichment: name and brand for stations priced since the last scrape.

Unseen ids stay in a DataFrame; only the last scrape date reaches the
driver, as a literal that prunes the lake's day partitions.  New rows are
appended; stored rows are never rewritten (rewriting a table while
reading it would lose it).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.config import resolve_run_time
from pumpline.operators.stations import extract_station_info, newest_page, unseen_station_ids
from pumpline.schemas import STATION_INFO_SCHEMA
from pumpline.session import work_dir
from pumpline.sources.lake import read_or_empty
from pumpline.tables import read_table

PageFetcher = Callable[[DataFrame], DataFrame]


def pages_from_answers(answers: DataFrame) -> PageFetcher:
    """Fetcher over recorded answers ``(s_id, status, html, fetched_at)``:
    per station the newest successful page."""
    def fetch(ids: DataFrame) -> DataFrame:
        return newest_page(answers.join(ids.select("s_id"), "s_id", "left_semi"))
    return fetch


PAGE_SCHEMA = "s_id long, status int, html string, fetched_at timestamp_ntz"


def pages_from_server(spark: SparkSession, transport, url_template: str, concurrency: int = 4) -> PageFetcher:
    """Fetcher that requests ``url_template.format(id=...)`` for each id.

    Requests run in ``concurrency`` tasks (bounding parallel requests), the
    transport applies its own timeout, and answers are stored once before
    use, so a retried task downstream never fetches again.  Errors, 404,
    429, 503 and no response are kept as answers and skipped by selection.
    """
    import datetime as dt

    import pandas as pd

    from pumpline.session import ship_package, work_dir
    ship_package(spark)

    def run(batches):
        for pdf in batches:
            out = []
            for sid in pdf["s_id"]:
                status, body = transport(url_template.format(id=int(sid)))
                html = body.decode("utf-8", "replace") if body is not None else None
                out.append((int(sid), int(status), html, dt.datetime.now()))
            yield pd.DataFrame(out, columns=["s_id", "status", "html", "fetched_at"])

    def fetch(ids: DataFrame) -> DataFrame:
        answers = ids.select("s_id").repartition(concurrency).mapInPandas(run, PAGE_SCHEMA)
        path = work_dir(spark, "station_pages")
        answers.write.mode("overwrite").parquet(path)
        return newest_page(spark.read.parquet(path))
    return fetch


def read_station_info(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, STATION_INFO_SCHEMA)


def refresh_station_info(spark: SparkSession, lake: DataFrame, info_path: str, fetch: PageFetcher,
                         run_time=None) -> int:
    """Append name and brand of every unseen station whose page can be read.
    Returns the number of unseen stations; nothing is written when it is 0."""
    run_time = resolve_run_time(spark, run_time)
    info = read_station_info(spark, info_path)
    since = info.agg(F.to_date(F.max("Date_Scraping"))).first()[0]
    ids = unseen_station_ids(lake, info, since)
    store = work_dir(spark, "unseen_ids")
    ids.write.mode("overwrite").parquet(store)
    ids = spark.read.parquet(store)
    n = ids.count()
    if n == 0:
        return 0
    extracted = extract_station_info(fetch(ids).withColumn("status", F.lit(200)))
    new_rows = extracted.select(F.col("s_id").alias("Id_Pdv"), "Nom_Station", "Marque",
                                F.lit(run_time.isoformat(" ")).cast("timestamp_ntz").alias("Date_Scraping"))
    new_rows.write.mode("append").parquet(info_path)
    return n


def run_refresh_station_info(spark, tables):
    base = work_dir(spark, "refresh_station_info")
    info_path = f"{base}/infos_stations"
    read_table(spark, tables, "station_info").write.parquet(info_path)
    refresh_station_info(spark, read_table(spark, tables, "price_lake"), info_path,
                         pages_from_answers(read_table(spark, tables, "station_pages")))
    return read_station_info(spark, info_path)

