"""Units that each product will sell in the next months.

A product's level is a weighted mean of its monthly units, adjusted for the season.  How
fast older months lose weight, and whether the season counts, is decided by the past: every
candidate forecasts earlier quarters from what was known before them, and the one with the
smallest squared error over all products is used.  Levels and errors are sums over a
product's months, so one aggregation serves all candidates and quarters.
"""

from __future__ import annotations

import datetime as dt
from itertools import product as pairs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import fold
from strata.plans import silver
from strata.session import materialize

ORIGIN = dt.date(2024, 10, 1)
HORIZON = 3
# How many months back a month counts half as much as the latest one; a negative number is a plain mean of so many.
MEMORIES = (3.0, 6.0, 12.0, 24.0, -6, -12, -24)
TRIALS = (3, 6, 9, 12)  # months before the origin from which candidates are tried


def _weight(age: Column, memory: float) -> Column:
    recent = F.when(age >= 0, 1.0).otherwise(0.0)
    return F.when((age >= 0) & (age < -memory), 1.0).otherwise(0.0) if memory < 0 else recent * F.pow(F.lit(0.5), age / memory)


def _total(memory: float, months: int) -> float:
    """Sum of a candidate's weights over ``months`` months."""
    return float(min(-memory, months)) if memory < 0 else sum(0.5 ** (a / memory) for a in range(months))


def monthly_units(sales: DataFrame) -> DataFrame:
    """Units ordered per product (case and trailing spaces ignored) and month; undated lines don't count."""
    return (sales.filter("sls_order_dt IS NOT NULL").groupBy(fold("sls_prd_key").alias("product"), F.trunc("sls_order_dt", "month").alias("month"))
            .agg(F.coalesce(F.sum("sls_quantity"), F.lit(0)).cast("double").alias("units")))


def _seasons(units: DataFrame, origin: dt.date) -> list[float]:
    """How much each calendar month sells compared with the mean of its year, pulled halfway to 1."""
    totals = units.filter(F.col("month") >= F.add_months(F.lit(origin), -36)).groupBy(F.month("month")).agg(F.avg("units"), F.sum("units")).collect()
    mean = sum(r[2] for r in totals) / max(len(totals), 1)
    found = {r[0]: r[2] / mean for r in totals} if mean > 0 else {}
    return [max((found.get(m, 1.0) + 1) / 2, 0.1) for m in range(1, 13)]


def forecast_units(sales: DataFrame, origin: dt.date = ORIGIN, horizon: int = HORIZON) -> DataFrame:
    """``product``, ``month`` and ``forecast_units`` for every product sold before ``origin`` and each of the
    ``horizon`` months from then on.  Later lines are never read."""
    units = monthly_units(sales.filter(F.col("sls_order_dt") < F.lit(origin)))
    # Read several times below: the sales lines are cleansed and added up once.
    units = materialize(units.withColumn("age", F.months_between(F.lit(origin), "month").cast("int") - 1))
    months = (units.agg(F.max("age")).first()[0] or 0) + 1
    seasons = {False: [1.0] * 12, True: _seasons(units, origin)}
    season = lambda seasonal, month: F.array(*map(F.lit, seasons[seasonal]))[month - 1]
    after = lambda back, step: F.lit((origin.month - 1 - back + step) % 12 + 1)

    candidates = list(pairs(MEMORIES, (False, True)))
    level = lambda memory, seasonal, back: F.sum(
        F.col("units") / season(seasonal, F.month("month")) * _weight(F.col("age") - back, memory)) / _total(memory, max(months - back, 1))
    levels = [level(*c, back).alias(f"c{i}_{back}") for i, c in enumerate(candidates) for back in (0, *TRIALS)]
    actual = [F.sum(F.when(F.col("age") == age, F.col("units")).otherwise(0.0)).alias(f"a{age}") for age in range(max(TRIALS))]
    fitted = materialize(units.groupBy("product").agg(*levels, *actual))

    def error(i: int, seasonal: bool) -> Column:
        misses = [F.pow(F.greatest(F.col(f"c{i}_{back}"), F.lit(0.0)) * season(seasonal, after(back, step)) - F.col(f"a{back - 1 - step}"), F.lit(2))
                  for back in TRIALS for step in range(min(horizon, back))]
        return F.sum(sum(misses[1:], misses[0]))

    errors = fitted.agg(*[error(i, seasonal) for i, (_, seasonal) in enumerate(candidates)]).first()
    best = min(range(len(candidates)), key=lambda i: (errors[i] is None, errors[i]))
    steps = F.array(*[F.struct(F.add_months(F.lit(origin), s).alias("month"), season(candidates[best][1], after(0, s)).alias("season"))
                      for s in range(horizon)])
    return fitted.select("product", F.greatest(F.col(f"c{best}_0"), F.lit(0.0)).alias("level"), F.explode(steps).alias("step")).select(
        "product", "step.month", (F.col("level") * F.col("step.season")).alias("forecast_units"))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units of every product in the three months from October 2024 on, for purchasing."""
    return forecast_units(silver.silver_sales(spark, folder))
