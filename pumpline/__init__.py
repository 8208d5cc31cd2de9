"""pumpline: a Spark-native fuel-price lake.

Loads station price feeds (zipped XML) into a day-partitioned Parquet lake,
keeps that lake fresh and compacted, enriches stations with names and brands
read from their web pages, loads commune and oil-quote reference tables, and
answers the price questions a dashboard or an analyst asks of the lake.

Every operator is a function from DataFrames to a DataFrame, so plans compose
and Catalyst optimizes across them.  I/O sits at the edges in ``sources`` and
the composite jobs live in ``plans``.
"""

__version__ = "0.1.0"
