"""The date dimension, built from seed data or generated for a date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.functions.dates import date_key, date_literal, year_month
from sessionmart.sources.bronze import CALENDAR_TYPES
from sessionmart.sources.seeds import literal_table, with_declared_types

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 12, 31)


def dim_date(raw_calendar: DataFrame) -> DataFrame:
    """Cast the calendar seed to its declared types without recomputing any values."""
    return with_declared_types(raw_calendar, CALENDAR_TYPES)


def generate_calendar(
    spark: SparkSession, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Generate one `dim_date` row per day in the range, for warehouses that have no calendar seed yet."""
    return _generate_date_range(
        literal_table(spark, [(first_day, last_day)], "first_day date, last_day date")
    )


def generate_missing_days(
    calendar: DataFrame, fact: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Generate the rows missing from `calendar` for the given range, extended to cover all recording start dates."""
    bounds = fact.agg(
        F.least(F.min("started_at").cast("date"), date_literal(first_day)).alias(
            "first_day"
        ),
        F.greatest(F.max("started_at").cast("date"), date_literal(last_day)).alias(
            "last_day"
        ),
    )
    return _generate_date_range(bounds).join(calendar, "date_key", "left_anti")


def _generate_date_range(bounds: DataFrame) -> DataFrame:
    """Generate `dim_date` rows in parallel by year, since a bad timestamp can extend the range by thousands of years."""
    days = (
        bounds.filter("first_day <= last_day")
        .selectExpr("*", "explode(sequence(year(first_day), year(last_day))) AS year")
        .repartition(bounds.sparkSession.sparkContext.defaultParallelism, "year")
        .selectExpr(
            "explode(sequence(greatest(first_day, make_date(year, 1, 1)), least(last_day, make_date(year, 12, 31))))"
        )
        .toDF("date_value")
    )
    return days.select(
        date_key("date_value").alias("date_key"),
        "date_value",
        F.year("date_value").alias("year"),
        F.quarter("date_value").alias("quarter_num"),
        F.month("date_value").alias("month_num"),
        F.weekofyear("date_value").alias("week_num"),
        F.expr("weekday(date_value) + 1 AS day_of_week"),
        F.expr("weekday(date_value) >= 5 AS is_weekend"),
        F.expr(
            "date_format(make_date(2000, month(date_value), 15), 'MMMM') AS month_name"
        ),
        year_month("date_value").alias("year_month"),
    )
