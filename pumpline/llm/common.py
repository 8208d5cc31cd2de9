"""What the operators share: Arrow batch mapping and staged tables."""

from __future__ import annotations

import gc
import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pumpline.session import checkpoint_root, ship_package


def map_batches(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Run an Arrow batch function in the executors' Python workers."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


class Staging:
    """Tables written once to the cluster's shared folder and read many times.

    A staged table cuts the lineage: a lost executor re-reads files instead
    of repeating the work before them.  ``drop`` removes tables that no later
    step reads; the ones a returned DataFrame still reads stay.  Shuffle files
    of finished work are deleted when the driver collects garbage, which may
    take long in a driver with little to do, so ``store`` asks for it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/pumpline-{label}-{uuid.uuid4().hex[:12]}"

    def store(self, frame: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        frame.write.option("compression", "zstd").parquet(path)
        for _ in range(2):  # the first round lets go of what the second one finds
            gc.collect()
            self.spark._jvm.System.gc()
            time.sleep(0.3)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
