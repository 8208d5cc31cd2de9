"""Explicit schemas of the stored and read tables."""

from pyspark.sql import types as T

# One stored price update, in the lake's column order.
LAKE_COLUMNS = [
    "s_id", "s_latitude", "s_longitude", "s_cp", "s_pop", "s_adresse", "s_ville",
    "p_carburant_id", "p_carburant", "p_prix", "p_maj", "p_maj_date", "year", "month", "day",
]
LAKE_SCHEMA = T.StructType([
    T.StructField("s_id", T.LongType()),
    T.StructField("s_latitude", T.DoubleType()),
    T.StructField("s_longitude", T.DoubleType()),
    T.StructField("s_cp", T.StringType()),
    T.StructField("s_pop", T.StringType()),
    T.StructField("s_adresse", T.StringType()),
    T.StructField("s_ville", T.StringType()),
    T.StructField("p_carburant_id", T.LongType()),
    T.StructField("p_carburant", T.StringType()),
    T.StructField("p_prix", T.DoubleType()),
    T.StructField("p_maj", T.TimestampNTZType()),
    T.StructField("p_maj_date", T.DateType()),
    T.StructField("year", T.LongType()),
    T.StructField("month", T.LongType()),
    T.StructField("day", T.LongType()),
])
LAKE_PARTITION_COLUMNS = ["year", "month", "day"]

# A price element of a station element, all attributes as text.
PRICE_ELEMENT = T.StructType([
    T.StructField("_nom", T.StringType()),
    T.StructField("_id", T.StringType()),
    T.StructField("_maj", T.StringType()),
    T.StructField("_valeur", T.StringType()),
])

# One <pdv> station element as the XML reader yields it: no inference, so
# postal codes keep their leading zeros and nothing becomes a number.
STATION_ELEMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("_latitude", T.StringType()),
    T.StructField("_longitude", T.StringType()),
    T.StructField("_cp", T.StringType()),
    T.StructField("_pop", T.StringType()),
    T.StructField("adresse", T.ArrayType(T.StringType())),
    T.StructField("ville", T.ArrayType(T.StringType())),
    T.StructField("prix", T.ArrayType(PRICE_ELEMENT)),
])

# The parts of a station element that report fuels it has run out of.
SHORTAGE_ELEMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("rupture", T.ArrayType(T.StructType([
        T.StructField(name, T.StringType()) for name in ("_nom", "_debut", "_fin", "_type")]))),
])

# Downloaded feed rows: the station element plus the feed it came from.
FEED_SCHEMA = T.StructType(
    [T.StructField("feed_date", T.DateType()), T.StructField("feed_url", T.StringType())]
    + STATION_ELEMENT_SCHEMA.fields
)

STATION_INFO_SCHEMA = T.StructType([
    T.StructField("Id_Pdv", T.LongType()),
    T.StructField("Nom_Station", T.StringType()),
    T.StructField("Marque", T.StringType()),
    T.StructField("Date_Scraping", T.TimestampNTZType()),
])

# Commune CSV: these columns are numbers, every other column is text.
COMMUNE_NUMERIC_COLUMNS = [
    "population", "superficie_hectare", "superficie_km2", "densite",
    "altitude_moyenne", "altitude_minimale", "altitude_maximale",
    "latitude_mairie", "longitude_mairie", "latitude_centre", "longitude_centre",
]

QUOTE_FIELDS = ["Close", "High", "Low", "Open", "Volume"]
QUOTES_SCHEMA = T.StructType([
    T.StructField("Date", T.TimestampNTZType()),
    T.StructField("Ticker", T.StringType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])
