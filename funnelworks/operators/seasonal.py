"""Seasonal decomposition of a daily measure: expected values, anomaly flags and forecasts.

A day's expected value is ``level(year) x month_factor x weekday_factor``:

* ``level(year)`` is the year's mean daily value; beyond the fitted years
  it follows a log-linear trend through those means (steady yearly growth).
* ``month_factor`` is, per calendar month, the median over years of that
  month's mean daily value relative to its year's level. The median keeps
  one broken month (an outage) from bending the pattern of every year.
* ``weekday_factor`` is, per ISO weekday, the mean ratio of actual to the
  level-and-month expectation.

Everything runs on calendar-grained tables (one row per day, month, year or
weekday), whose size is fixed by the date range, not by the fact volume; the
factor tables are a dozen rows and are broadcast where they meet the days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.dates import iso_weekday


@dataclass(frozen=True)
class Profile:
    """Fitted factors of one measure."""

    years: DataFrame  # year, level
    months: DataFrame  # month, month_factor
    weekdays: DataFrame  # dow, weekday_factor
    intercept: float  # of ln(level) on year
    slope: float


def _days(daily: DataFrame, measure: str, start: dt.date, end: dt.date) -> DataFrame:
    d = F.col("full_date")
    return daily.where(d.between(start, end)).select(
        "full_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        iso_weekday(d).alias("dow"),
        F.col(measure).cast("double").alias("value"),
    )


def fit_profile(daily: DataFrame, measure: str, start: dt.date, end: dt.date) -> Profile:
    """Fit the factors of ``measure`` on the days ``start``..``end`` of a daily table."""
    days = _days(daily, measure, start, end)
    years = days.groupBy("year").agg(F.avg("value").alias("level")).where(F.col("level") > 0)
    ym = days.groupBy("year", "month").agg(F.avg("value").alias("month_mean"))
    months = (
        ym.join(F.broadcast(years), "year")
        .groupBy("month")
        .agg(F.median(F.col("month_mean") / F.col("level")).alias("month_factor"))
    )
    base = days.join(F.broadcast(years), "year").join(F.broadcast(months), "month")
    weekdays = (
        base.where(F.col("level") * F.col("month_factor") > 0)
        .groupBy("dow")
        .agg(F.avg(F.col("value") / (F.col("level") * F.col("month_factor"))).alias("weekday_factor"))
    )
    ln = F.log(F.col("level"))
    stats = years.agg(
        F.avg("year").alias("my"),
        F.avg(ln).alias("ml"),
        F.covar_pop(F.col("year").cast("double"), ln).alias("c"),
        F.var_pop(F.col("year").cast("double")).alias("v"),
    )
    # One row of four numbers, fetched once: the trend line through the yearly levels.
    row = stats.first()
    slope = (row["c"] / row["v"]) if row["v"] else 0.0
    intercept = (row["ml"] - slope * row["my"]) if row["ml"] is not None else 0.0
    return Profile(years, months, weekdays, intercept, slope)


def expected_values(days: DataFrame, profile: Profile, in_sample: bool = True) -> DataFrame:
    """``days`` (a ``full_date`` column) plus ``expected``.

    A fitted year uses its own level when ``in_sample``; any other year uses
    the trend line.
    """
    d = F.col("full_date")
    t = days.select("full_date", F.year(d).alias("year"), F.month(d).alias("month"), iso_weekday(d).alias("dow"))
    t = (
        t.join(F.broadcast(profile.months), "month", "left")
        .join(F.broadcast(profile.weekdays), "dow", "left")
    )
    if in_sample:
        t = t.join(F.broadcast(profile.years), "year", "left")
    else:
        t = t.withColumn("level", F.lit(None).cast("double"))
    trend_level = F.exp(F.lit(profile.intercept) + F.lit(profile.slope) * F.col("year"))
    level = F.coalesce(F.col("level"), trend_level)
    exp_value = level * F.coalesce("month_factor", F.lit(1.0)) * F.coalesce("weekday_factor", F.lit(1.0))
    return t.select("full_date", F.greatest(exp_value, F.lit(0.0)).alias("expected"))


def _robust_z(df: DataFrame, residual: str) -> DataFrame:
    """Add ``z_score``: distance from the median residual over 1.2533 x the mean distance.

    For normal residuals that is their standard deviation, and it is above 0 as
    soon as any two differ, also where most days are quiet.
    """
    med = df.agg(F.median(residual)).first()[0]
    if med is None:
        return df.withColumn("z_score", F.lit(None).cast("double"))
    spread = df.agg(F.mean(F.abs(F.col(residual) - F.lit(med)))).first()[0]
    z = F.try_divide(F.col(residual) - F.lit(med), F.lit(1.2533 * spread))
    return df.withColumn("z_score", z)


def flag_anomalies(
    daily: DataFrame,
    measure: str,
    start: dt.date,
    end: dt.date,
    day_threshold: float = 4.0,
    month_threshold: float = 3.5,
) -> DataFrame:
    """Days and months of ``measure`` far from their seasonal expectation.

    A month's residual is the log ratio ``ln((actual + 1) / (expected + 1))``,
    so a halving counts the same at any level. A day's residual is
    ``sqrt(actual) - sqrt(expected)``, which steadies the noise of small
    daily counts so that a quiet day is not mistaken for an outage. Each is
    scaled by a robust sigma over all periods of its grain. Returns ``grain,
    period_start, measure, actual, expected, z_score`` for periods beyond
    the threshold.
    """
    profile = fit_profile(daily, measure, start, end)
    days = _days(daily, measure, start, end)
    exp_days = days.join(expected_values(days.select("full_date"), profile), "full_date")

    def ratio(a: str, e: str) -> F.Column:
        return F.log((F.col(a) + F.lit(1.0)) / (F.col(e) + F.lit(1.0)))

    per_day = exp_days.select(
        F.lit("day").alias("grain"),
        F.col("full_date").alias("period_start"),
        F.col("value").alias("actual"),
        "expected",
    ).withColumn("_r", F.sqrt(F.greatest(F.col("actual"), F.lit(0.0))) - F.sqrt(F.col("expected")))
    per_month = (
        exp_days.groupBy(F.trunc("full_date", "month").alias("period_start"))
        .agg(F.sum("value").alias("actual"), F.sum("expected").alias("expected"))
        .select(F.lit("month").alias("grain"), "period_start", "actual", "expected")
        .withColumn("_r", ratio("actual", "expected"))
    )
    flagged_days = _robust_z(per_day, "_r").where(F.abs("z_score") > day_threshold)
    flagged_months = _robust_z(per_month, "_r").where(F.abs("z_score") > month_threshold)
    return flagged_months.unionByName(flagged_days).select(
        "grain",
        "period_start",
        F.lit(measure).alias("measure"),
        F.round("actual", 2).alias("actual"),
        F.round("expected", 2).alias("expected"),
        F.round("z_score", 2).alias("z_score"),
    )


def forecast(
    daily: DataFrame,
    measure: str,
    start: dt.date,
    end: dt.date,
    horizon_days: int,
    lower_q: float = 0.1,
    upper_q: float = 0.9,
) -> DataFrame:
    """Daily forecast of ``measure`` for the ``horizon_days`` after ``end``.

    Fitted on ``start``..``end``; the forecast year's level comes from the
    trend. ``lower`` and ``upper`` scale the forecast by the ``lower_q`` and
    ``upper_q`` quantiles of the in-sample actual-to-expected ratio.
    """
    profile = fit_profile(daily, measure, start, end)
    days = _days(daily, measure, start, end)
    fitted = days.join(expected_values(days.select("full_date"), profile), "full_date")
    q = fitted.where(F.col("expected") > 0).agg(
        F.percentile_approx(F.col("value") / F.col("expected"), [lower_q, upper_q], 10000)
    ).first()[0] or [None, None]
    session = daily.sparkSession
    first = end + dt.timedelta(days=1)
    ahead = session.range(0, horizon_days, numPartitions=1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("full_date")
    )
    predicted = expected_values(ahead, profile, in_sample=False)
    return predicted.select(
        "full_date",
        F.round("expected", 2).alias("forecast"),
        F.round(F.col("expected") * F.lit(q[0]), 2).alias("lower"),
        F.round(F.col("expected") * F.lit(q[1]), 2).alias("upper"),
    )
