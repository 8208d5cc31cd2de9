"""Station elements from feed XML, read by Spark's XML source.

Each archive's XML (or each bounded chunk of it, see
``archives.unzip_in_chunks``) is staged as a text file under
``archive_id=/feed_date=[/chunk=]`` folders, then scanned with
``rowTag=pdv`` and an all-string schema: the reader decodes entities, keeps
postal codes as written and leaves text untrimmed.  Chunking keeps files
small, so a large archive is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpline.schemas import STATION_ELEMENT_SCHEMA

FOLDER_FIELDS = [T.StructField("archive_id", T.LongType()), T.StructField("feed_date", T.DateType())]


def stage_xml(unzipped: DataFrame, path: str) -> None:
    """Write each document as UTF-8 text in a folder of its own
    (per archive, and per chunk when the input is chunked): the XML reader
    reads one document per file.  Declarations are dropped, since the
    reader would honour a declared single-byte encoding."""
    utf8 = F.regexp_replace("xml", r"^\s*<\?xml[^>]*\?>", "")
    parts = ["archive_id", "feed_date"] + (["chunk"] if "chunk" in unzipped.columns else [])
    (unzipped.select(*parts, utf8.alias("value"))
     .write.mode("overwrite").partitionBy(*parts).text(path))


def read_station_elements(spark: SparkSession, path: str, element: T.StructType = STATION_ELEMENT_SCHEMA) -> DataFrame:
    raw = (spark.read.format("xml").option("rowTag", "pdv").option("ignoreSurroundingSpaces", "false")
           .option("attributePrefix", "_").schema(T.StructType(element.fields + FOLDER_FIELDS)).load(path))
    return raw.select("archive_id", "feed_date", *element.fieldNames())


def scan_station_xml(unzipped: DataFrame, staging_path: str, element: T.StructType = STATION_ELEMENT_SCHEMA) -> DataFrame:
    """One nested row per ``<pdv>`` element of each document, any root name, with the parts that ``element`` names."""
    stage_xml(unzipped, staging_path)
    return read_station_elements(unzipped.sparkSession, staging_path, element)


def feed_rows(elements: DataFrame, archives: DataFrame) -> DataFrame:
    """Station elements with their feed's date and url, as the ingest chain expects."""
    urls = archives.select("archive_id", F.col("url").alias("feed_url"))
    return elements.join(urls, "archive_id").select(
        "feed_date", "feed_url", *[f.name for f in STATION_ELEMENT_SCHEMA.fields])
