"""Forecast daily visitors per channel from a weekly trend and day-of-week seasonality."""

from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import present
from shoptrail.operators.joins import look_up
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize, measure

FIRST_FORECAST_DAY = date(2025, 4, 14)

# Above this many visitor-days, a channel's own seasonality outweighs the site-wide prior.
_SITE_PATTERN_WEIGHT = 5000
# Fraction of the fitted trend that is extrapolated into the forecast.
_TREND_DAMPING = 0.8
# Days below this fraction of typical traffic are treated as outliers (clock errors or outages).
_OUTLIER_DAY_SHARE = 0.1


def forecast_visitors(
    hits: DataFrame,
    start_date: date = FIRST_FORECAST_DAY,
    horizon_days: int = 14,
    half_life_weeks: float = 8,
) -> DataFrame:
    """Forecast visitors per channel for ``horizon_days`` from ``start_date``, alongside actuals.

    The model multiplies day-of-week seasonality by a linear weekly trend. Both are fitted on all
    days before ``start_date``, using Gaussian decay weights that reach 0.5 at ``half_life_weeks``.
    All channels are fitted together from grouped sums, in which a day with no visitors for a
    channel counts as zero.
    """
    day_offset = datediff("visit_date", lit(start_date))
    daily_visitors = materialize(
        hits.filter(present("visit_date", "channel_grouping", "full_visitor_id"))
        .filter(col("visit_date") < start_date + timedelta(days=horizon_days))
        .groupBy("channel_grouping", day_offset.alias("day"))
        .agg(count_distinct("full_visitor_id").alias("visitors"))
    )
    history = daily_visitors.filter(col("day") < 0)
    calendar = materialize(_build_weighted_calendar(history, half_life_weeks))
    site = _compute_site_profile(calendar)

    total = col("total")
    centered_week = _week_index() - site.centre
    slope = (col("by_week") - site.centre * total) * site.precision
    level = try_divide(total + _TREND_DAMPING * slope * centered_week, lit(site.total))
    baseline, site_share = (
        lit(values)[_weekday_index()] for values in (site.usual, site.shares)
    )
    channel_seasonality = try_divide(get("by_weekday", _weekday_index()), site_share)
    seasonality = (
        baseline
        * (channel_seasonality + _SITE_PATTERN_WEIGHT)
        / (total + _SITE_PATTERN_WEIGHT)
    )
    return (
        _aggregate_by_channel(look_up(history, calendar, ["day"]))
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(daily_visitors, ["channel_grouping", "day"], "left")
        .select(
            "channel_grouping",
            date_add(lit(start_date), "day").alias("visit_date"),
            greatest(level * seasonality, lit(0.0)).alias("forecast"),
            coalesce("visitors", lit(0)).alias("actual_visitors"),
        )
    )


class _SiteProfile(NamedTuple):
    """Site-wide weighted statistics: total visitors, the mean and inverse variance of the week
    index, and each weekday's mean visitors and share of the total."""

    total: float
    centre: float
    precision: float
    usual: list[float]
    shares: list[float]


def _week_index() -> Column:
    return floor(col("day") / 7)


def _weekday_index() -> Column:
    return pmod("day", lit(7))


def _agg_by_weekday(
    value: Column, agg_func: Callable[[Column], Column] = F.sum
) -> Column:
    return array(
        *(
            agg_func(when(_weekday_index() == weekday, value).otherwise(0.0))
            for weekday in range(7)
        )
    )


def _build_weighted_calendar(history: DataFrame, half_life_weeks: float) -> DataFrame:
    """Return each ``day``, its ``weight`` and its weekday's mean site visitors (``usual``)."""
    daily_totals = history.groupBy("day").agg(
        F.sum("visitors").cast("double").alias("site")
    )
    traffic = col("site")
    decay = F.pow(0.5, (_week_index() / half_life_weeks) ** 2)
    typical_traffic = measure(
        daily_totals,
        usual=try_divide(F.sum(decay * traffic**2), F.sum(decay * traffic)),
    ).usual
    weight = decay * least(
        traffic / (_OUTLIER_DAY_SHARE * (typical_traffic or 1)), lit(1.0)
    )
    weekday_window = Window.partitionBy(_weekday_index())
    baseline = try_divide(
        F.sum(weight * traffic).over(weekday_window), F.sum(weight).over(weekday_window)
    )
    return daily_totals.select(
        "day", weight.alias("weight"), coalesce(baseline, lit(0.0)).alias("usual")
    )


def _compute_site_profile(calendar: DataFrame) -> _SiteProfile:
    weighted_baseline = col("weight") * col("usual")
    stats = measure(
        calendar,
        total=F.sum(weighted_baseline),
        weeks=F.sum(weighted_baseline * _week_index()),
        squares=F.sum(weighted_baseline * _week_index() ** 2),
        usual=_agg_by_weekday(col("usual"), F.max),
        parts=_agg_by_weekday(weighted_baseline),
    )
    if not stats.total:
        return _SiteProfile(0.0, 0.0, 0.0, [0.0] * 7, [0.0] * 7)
    mean_week = stats.weeks / stats.total
    variance = stats.squares / stats.total - mean_week**2
    precision = 1 / variance if variance > 1e-6 else 0.0
    shares = [weekday_total / stats.total for weekday_total in stats.parts]
    return _SiteProfile(stats.total, mean_week, precision, stats.usual, shares)


def _aggregate_by_channel(history: DataFrame) -> DataFrame:
    weighted_visitors = col("weight") * col("visitors")
    return history.groupBy("channel_grouping").agg(
        F.sum(weighted_visitors).alias("total"),
        F.sum(weighted_visitors * _week_index()).alias("by_week"),
        _agg_by_weekday(weighted_visitors).alias("by_weekday"),
    )


@query()
def forecast_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast unique visitors per channel for 14 days, alongside the actual counts."""
    return forecast_visitors(Dataset(spark, data_dir).hits())
