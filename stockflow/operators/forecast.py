"""Forecast units per product from its sales in past periods of equal length.

The last period alone is a noisy guess, a long average a slow one. Forecasts mix both, and the mix is
chosen by how well it would have told the last period from those before it. All products together
tell how much a period sold; before periods are averaged, each is brought to the level of the latest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.calc import as_date

#: Past periods that are averaged, and shares of the average that are tried.
PERIODS = 4
MIXES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)


def period_units(products: DataFrame, sales: DataFrame, as_of, horizon: int) -> DataFrame:
    """Units of each product in its last PERIODS + 1 periods of `horizon` days, the latest first.
    Sales after as_of and without a date don't count."""
    age = F.floor(F.date_diff(as_date(as_of), "sale_date") / horizon)
    known = sales.where(F.col("sale_date") <= as_date(as_of)).withColumn("_age", age).where(F.col("_age") <= PERIODS)
    sums = known.groupBy("msku").agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("_age") == i, F.col("quantity"))), F.lit(0)) for i in range(PERIODS + 1)]).alias("units"))
    none = F.array(*[F.lit(0).cast("long")] * (PERIODS + 1))
    return products.select("msku").join(sums, "msku", "left").withColumn("units", F.coalesce("units", none))


def levels(units: DataFrame) -> list[int]:
    """Units of all products in each period."""
    return [x or 0 for x in units.agg(*[F.sum(F.col("units")[i]) for i in range(PERIODS + 1)]).first()]


def expected_units(first: int, mix: float, level: list[int]) -> Column:
    """Units of the period before number `first`, from that one and the average from there on."""
    past = [F.col("units")[i] * (level[first] / level[i]) for i in range(first, min(first + PERIODS, PERIODS + 1)) if level[i]]
    if not past:
        return F.lit(0.0)
    return (1 - mix) * F.col("units")[first] + mix * sum(past[1:], past[0]) / len(past)


def tried_mixes(units: DataFrame, level: list[int]) -> DataFrame:
    """For each mix, how far forecasts of the last period from earlier ones are off over all products."""
    off = [F.coalesce(F.sum(F.abs(expected_units(1, mix, level) - F.col("units")[0])), F.lit(0.0)) for mix in MIXES]
    return units.agg(F.array(*[F.struct(off_by.alias("units_off"), F.lit(mix).alias("mix")) for off_by, mix in zip(off, MIXES)])
                     .alias("tried")).select(F.inline("tried"))


def forecast(units: DataFrame, mix: float, level: list[int]) -> DataFrame:
    """Units of the last period and those expected in the next one."""
    expected = F.greatest(expected_units(0, mix, level).cast("double"), F.lit(0.0))
    return units.select("msku", F.col("units")[0].cast("long").alias("units_before"), expected.alias("forecast_units"))
