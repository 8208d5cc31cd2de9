"""Learned views of prices: a daily mean forecast and per-station anomaly scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.config import resolve_as_of
from pumpline.functions.dates import stored_since
from pumpline.session import checkpoint_root
from pumpline.operators.analytics import plausible
from pumpline.tables import read_table

def daily_means(lake: DataFrame) -> DataFrame:
    return plausible(lake).groupBy("p_maj_date", "p_carburant").agg(F.avg("p_prix").alias("mean"))


def price_forecast(lake: DataFrame, start: dt.date, end: dt.date, half_life_days: float = 7) -> DataFrame:
    """Forecast each fuel's daily mean on ``start``..``end`` from days before ``start``.

    Model: the weighted least-squares line through all earlier daily means,
    where a day's weight halves every ``half_life_days``, extended forward.
    Fitting is one grouped aggregate of weighted sums.  A fuel without
    earlier days gets the line through the means of all fuels.  One row per
    fuel and day in the horizon on which the fuel has an actual daily mean.
    """
    checkpoint_root(lake.sparkSession)
    # One row per day and fuel, used for both fitting and scoring.
    means = daily_means(lake).checkpoint()
    age = F.datediff(F.col("p_maj_date"), F.lit(start)).cast("double")
    weighted = means.where(F.col("p_maj_date") < F.lit(start)).select(
        "p_carburant", "mean", age.alias("x"), F.pow(F.lit(2.0), age / half_life_days).alias("w"))
    w, x, y = F.col("w"), F.col("x"), F.col("mean")
    sums = weighted.rollup("p_carburant").agg(
        F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * y).alias("wy"), F.sum(w * x * x).alias("wxx"),
        F.sum(w * x * y).alias("wxy"), F.countDistinct("x").alias("days"), F.grouping_id().alias("all_fuels"))
    slope = F.when(F.col("days") > 1, F.try_divide(
        F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy"), F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")))
    slope = F.coalesce(slope, F.lit(0.0))
    line = F.struct(slope.alias("slope"), ((F.col("wy") - slope * F.col("wx")) / F.col("w")).alias("level"))
    own = sums.where("all_fuels = 0").select("p_carburant", line.alias("own"))
    every = sums.where("all_fuels = 1").select(line.alias("every")).scalar()
    actual = means.where(F.col("p_maj_date").between(F.lit(start), F.lit(end)))
    fit = F.coalesce("own", every)
    return actual.join(own, "p_carburant", "left").select(
        "p_maj_date", "p_carburant", (fit["level"] + fit["slope"] * age).alias("forecast"), F.col("mean").alias("actual"))


def naive_forecast(lake: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Last daily mean before ``start``, held flat: the baseline to beat."""
    means = daily_means(lake)
    last = (means.where(F.col("p_maj_date") < F.lit(start)).groupBy("p_carburant")
            .agg(F.max(F.struct("p_maj_date", "mean")).alias("b")))
    actual = means.where(F.col("p_maj_date").between(F.lit(start), F.lit(end)))
    return actual.join(last, "p_carburant").select("p_maj_date", "p_carburant",
                                                   F.col("b.mean").alias("forecast"), F.col("mean").alias("actual"))


def mape(forecasts: DataFrame) -> DataFrame:
    """Mean absolute percentage error per fuel."""
    return forecasts.groupBy("p_carburant").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual")) / F.col("actual")).alias("mape"))


def price_anomaly_model(lake: DataFrame, as_of: dt.date, score_days: int = 30,
                        fuel_weight: float = 5, threshold: float = 3.5) -> DataFrame:
    """Score recent updates against each station's usual price for the fuel.

    Training: plausible updates dated before ``as_of - score_days``.  One
    ``rollup`` pass gives, per (fuel, station) and per fuel, the median
    and the quartiles by ``percentile_approx`` (mergeable, so a hot station
    is reduced map-side); the robust spread is IQR / 1.349.  A station's
    baseline is drawn towards its fuel's as if by ``fuel_weight`` more rows,
    which matters less the more rows the station has.
    Scored: every update from ``as_of - score_days`` on, with
    z = |price - median| / spread; anomalous above ``threshold``.
    """
    cut = as_of - dt.timedelta(days=score_days)
    train = plausible(lake).where(F.col("p_maj_date") < F.lit(cut))
    q = F.percentile_approx("p_prix", [0.25, 0.5, 0.75], 1000)
    checkpoint_root(lake.sparkSession)
    # One row per (fuel, station) and per fuel, read by both baselines below:
    # checkpointed so the training rows are scanned once.
    stats = (train.rollup("p_carburant", "s_id")
             .agg(q.alias("q"), F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
             .where(F.col("p_carburant").isNotNull())
             .select("p_carburant", "s_id", "g", "n", F.col("q")[1].alias("median"),
                     ((F.col("q")[2] - F.col("q")[0]) / 1.349).alias("spread"))
             .checkpoint())
    station = stats.where(F.col("g") == 0).select("p_carburant", "s_id", "n", "median", "spread")
    fuel = stats.where(F.col("g") == 1).select("p_carburant", F.col("median").alias("f_median"),
                                               F.col("spread").alias("f_spread"))
    scored = (lake.where(stored_since(cut) & (F.col("p_maj_date") >= F.lit(cut)))
              .select("s_id", "p_carburant", "p_maj", "p_prix")
              .join(station, ["s_id", "p_carburant"], "left")
              .join(fuel, "p_carburant", "left"))
    share = F.coalesce(F.col("n") / (F.col("n") + fuel_weight), F.lit(0.0))
    blend = lambda own, fuel: F.coalesce(share * F.col(own) + (1 - share) * F.col(fuel), F.col(fuel))
    base, spread = blend("median", "f_median"), F.greatest(blend("spread", "f_spread"), F.lit(0.005))
    z = F.abs(F.col("p_prix") - base) / spread
    return scored.select("s_id", "p_carburant", "p_maj", "p_prix", base.alias("baseline"),
                         share.alias("station_share"),
                         z.alias("score"), (F.coalesce(z, F.lit(0.0)) > threshold).alias("is_anomaly"))


def run_price_forecast(spark, tables):
    return price_forecast(read_table(spark, tables, "price_lake"), dt.date(2024, 12, 1), dt.date(2024, 12, 31))


def run_price_anomaly_model(spark, tables, as_of=None):
    return price_anomaly_model(read_table(spark, tables, "price_lake"), resolve_as_of(spark, as_of))
