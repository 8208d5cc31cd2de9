"""Replacing days of the lake so that a stopped write can be finished.

When Spark commits a write over existing partitions it deletes the old files of
a day and then moves the new ones in, one day after the other.  A job that is
stopped meanwhile leaves some days new, some old and perhaps one missing, and
the newest day no longer tells where the next run has to start.

A writer therefore stores its rows beside the lake first, in
``<root>_journal/batches``, and notes the batch in ``<root>_journal/entries``;
only then does it touch the lake.  The next writer of that lake finds a batch
that was started but not finished and writes its days again, so every day ends
up with all its new rows.  A job stopped before its entry leaves the lake as it
was.  One writer at a time may work on a lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpline.schemas import LAKE_COLUMNS, LAKE_SCHEMA
from pumpline.sources.lake import read_or_empty, write_day_partitions

ENTRY_SCHEMA = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("finished", T.BooleanType()),
])


class DayWriter:
    """Writes days of the lake at ``root``; making one finishes what a stopped writer left."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.journal = f"{self.root}_journal"
        entries = read_or_empty(spark, f"{self.journal}/entries", ENTRY_SCHEMA)
        state = entries.groupBy("batch").agg(F.max("finished").alias("finished"))
        # One row: the last batch, and those left unfinished (one, unless writers met).
        found = state.agg(F.max("batch").alias("last"),
                          F.sort_array(F.collect_list(F.when(~F.col("finished"), F.col("batch")))).alias("open")).first()
        self.batch = (found["last"] or 0) + 1
        self.recovered = found["open"]
        for batch in self.recovered:
            write_day_partitions(self._stored(batch), self.root)
            self._note(batch, True)

    def replace(self, rows: DataFrame) -> None:
        """Replace exactly the days present in ``rows``; every other day stays."""
        batch, self.batch = self.batch, self.batch + 1
        # A job stopped while storing its rows leaves a folder without an entry; its number is used again.
        rows.select(*LAKE_COLUMNS).write.mode("overwrite").parquet(self._folder(batch))
        self._note(batch, False)
        write_day_partitions(self._stored(batch), self.root)
        self._note(batch, True)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder(batch))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def _folder(self, batch: int) -> str:
        return f"{self.journal}/batches/{batch}"

    def _stored(self, batch: int) -> DataFrame:
        return self.spark.read.schema(LAKE_SCHEMA).parquet(self._folder(batch))

    def _note(self, batch: int, finished: bool) -> None:
        entry = self.spark.range(1).select(F.lit(batch).cast("bigint").alias("batch"), F.lit(finished).alias("finished"))
        entry.coalesce(1).write.mode("append").parquet(f"{self.journal}/entries")
