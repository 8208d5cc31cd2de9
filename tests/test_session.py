"""Session helpers: sizing and bounded fetch concurrency."""

import datetime as dt

from pumpline.session import cluster_settings
from pumpline.sources.archives import fetch


def test_cluster_settings_scale_with_input():
    small = cluster_settings(10 * 2**30, 64)
    big = cluster_settings(100 * 2**40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 192
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 2**20)


class Recorder:
    """A transport that answers 404 for every url, made up for the test."""

    def __call__(self, url):
        return 404, None


def test_fetch_runs_in_the_requested_number_of_tasks(spark):
    manifest = spark.createDataFrame([(dt.date(2025, 1, d), f"u{d}") for d in range(1, 11)],
                                     "feed_date date, url string")
    answers = fetch(manifest, Recorder(), concurrency=3)
    assert answers.rdd.getNumPartitions() == 3
    assert {r.status for r in answers.collect()} == {404}
