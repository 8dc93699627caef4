"""Estimate a solar meter's export for days with missing readings.

Daily export is modelled as system size * seasonal factor * weather factor. Size and seasonality are fitted
on earlier days. Weather is inferred from other meters' export on the same day, favouring nearby meters.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.bits import bitset_agg
from wattshed.functions.clock import day_of, in_period, month_start, slot_of_day
from wattshed.functions.energy import wh_to_kwh
from wattshed.functions.geometry import is_valid_lon_lat
from wattshed.operators import meters, solar
from wattshed.operators.joins import join_null_safe
from wattshed.period import REPORTING_YEAR, Period
from wattshed.sources import Source, Tables
from wattshed.workspace import checkpoint

COMPLETE_DAY_SLOTS = 44
WEATHER_AREAS_PER_DEGREE = 2
# Cap on brightness, the ratio of actual to usual daily export. Higher values indicate a metering fault.
MAX_BRIGHTNESS = 2.5
# Prior weights, as meter counts, that shrink the network mean towards 1 and each area mean towards the network mean.
BASELINE_PRIOR_WEIGHT = 0.5
NETWORK_PRIOR_WEIGHT = 2.0


def daily_export_estimate(
    spark: SparkSession,
    source: Source,
    *,
    test_from: date = date(2023, 4, 1),
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Return estimated and actual export for complete days on or after ``test_from``.

    Only meters with a complete day before ``test_from`` are estimated. A meter's own readings from
    the test period are never used in its estimates.
    """
    tables = Tables(spark, source)
    days = checkpoint(
        complete_days(tables, period).join(_weather_areas(tables), "meter_id", "left")
    )
    train = days.filter(F.col("read_date") < test_from)
    seasonality = F.exp(_fit_seasonal_slope(train) * _seasonal_cosine())
    # Size is underestimated for meters observed on only a few cloudy days, so refit it after adjusting for weather.
    sizes = _estimate_system_sizes(
        _with_weather(train, _estimate_system_sizes(train, seasonality), seasonality),
        seasonality * F.col("weather"),
    )
    test = _with_weather(
        days.filter(F.col("read_date") >= test_from), sizes, seasonality
    )
    return test.selectExpr(
        "meter_id", "read_date", "actual_kwh", "usual_kwh * weather AS estimated_kwh"
    )


def complete_days(tables: Tables, period: Period) -> DataFrame:
    """Return (meter_id, read_date, actual_kwh) for days when an eligible meter has values in nearly all half-hours."""
    days = (
        tables.reads_for(period)
        .filter(
            in_period("read_at", period.whole_months()) & F.col("export_wh").isNotNull()
        )
        .groupBy("meter_id", day_of("read_at").alias("read_date"))
        .agg(
            F.bit_count(bitset_agg(slot_of_day("read_at"))).alias("slots"),
            wh_to_kwh(F.expr("sum(greatest(export_wh, 0))")).alias("actual_kwh"),
        )
        .filter(F.col("slots") >= COMPLETE_DAY_SLOTS)
        .withColumn("the_month", month_start("read_date"))
    )
    return solar.filter_eligible(days, tables.meter_history, period).select(
        "meter_id", "read_date", "actual_kwh"
    )


def _weather_areas(tables: Tables) -> DataFrame:
    area = F.expr(
        f"struct(floor(lon * {WEATHER_AREAS_PER_DEGREE}) AS x, floor(lat * {WEATHER_AREAS_PER_DEGREE}) AS y)"
    )
    valid_locations = tables.meter_locations.filter(
        meters.is_current() & is_valid_lon_lat()
    )
    return valid_locations.groupBy("meter_id").agg(F.min(area).alias("area"))


def _seasonal_cosine() -> Column:
    """Return an annual cosine that is 1 at the December solstice and -1 at the June solstice.

    The sign of the fitted slope accounts for the hemisphere.
    """
    return F.expr("cos(2 * pi() * (dayofyear(read_date) + 10) / 365.25)")


def _fit_seasonal_slope(days: DataFrame) -> float:
    """Fit the within-meter regression slope of log export on the seasonal cosine."""
    y, x = F.ln("actual_kwh"), _seasonal_cosine()
    per_meter = days.groupBy("meter_id").agg(
        F.regr_sxy(y, x).alias("xy"), F.regr_sxx(y, x).alias("xx")
    )
    # The added 1 is a ridge penalty that shrinks the slope towards 0 when the data covers too little of the year.
    return per_meter.selectExpr("round(sum(xy) / (sum(xx) + 1), 6)").first()[0] or 0.0


def _estimate_system_sizes(days: DataFrame, scale_factor: Column) -> DataFrame:
    """Return (meter_id, size), the median of kWh / ``scale_factor`` over days with export, or 0 if there are none."""
    normalised_kwh = F.when(F.col("actual_kwh") > 0, F.col("actual_kwh") / scale_factor)
    return days.groupBy("meter_id").agg(
        F.coalesce(F.median(normalised_kwh), F.lit(0.0)).alias("size")
    )


def _with_weather(days: DataFrame, sizes: DataFrame, seasonality: Column) -> DataFrame:
    """Add ``usual_kwh`` and a leave-one-out ``weather`` factor, keeping only meters with a size estimate."""
    # Use a decimal so a meter's own contribution can be subtracted from a sum without rounding error.
    brightness = (
        f"CAST(least(actual_kwh / usual_kwh, {MAX_BRIGHTNESS}) AS decimal(8,6))"
    )
    with_brightness = checkpoint(
        days.join(sizes, "meter_id")
        .withColumn("usual_kwh", F.col("size") * seasonality)
        .withColumn(
            "brightness",
            F.expr(f"if(actual_kwh > 0 AND usual_kwh > 0, {brightness}, NULL)"),
        )
    )
    day_window = Window.partitionBy("read_date")
    brightness_totals = (
        with_brightness.groupBy("read_date", "area")
        .agg(
            F.sum("brightness").alias("area_sum"),
            F.count("brightness").alias("area_count"),
        )
        .withColumns(
            {
                "day_sum": F.sum("area_sum").over(day_window),
                "day_count": F.sum("area_count").over(day_window),
            }
        )
    )
    network_mean = _leave_one_out_mean("day", F.lit(1.0), BASELINE_PRIOR_WEIGHT)
    weather = F.when(F.col("area").isNull(), network_mean).otherwise(
        _leave_one_out_mean("area", network_mean, NETWORK_PRIOR_WEIGHT)
    )
    return join_null_safe(
        with_brightness, brightness_totals, ["read_date", "area"]
    ).withColumn("weather", weather)


def _leave_one_out_mean(group: str, prior: Column, prior_weight: float) -> Column:
    """Return the mean brightness of the group's other meters, shrunk towards ``prior`` for small groups."""
    total = F.expr(f"double(coalesce({group}_sum, 0) - coalesce(brightness, 0))")
    count = F.expr(f"{group}_count - int(brightness IS NOT NULL)")
    return (total + prior * prior_weight) / (count + prior_weight)
