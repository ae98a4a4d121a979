"""Date dimension: business days with calendar parts, holiday flag and name, fiscal periods.

Calendar parts are copied from the day feed, not computed.  The holiday flag is
``coalesce(abs(weekday_flag - 1), holiday_flag)``: a weekend day is always a holiday and the
holiday calendar only decides days whose weekday flag is unknown, so a weekday holiday keeps
its name but flag 0.  Fiscal periods 1-3, 4-6, 7-9 and 10-12 are quarters 1 to 4 and
``fiscal_all`` packs ``year * 10000 + period * 100 + week`` with missing parts as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import date_key
from martkit.operators.ranking import first_per_key
from martkit.plans.marts import DATE_DIMENSION, merge_into
from martkit.sources import conform

# Fiscal periods of each fiscal quarter.
FISCAL_QUARTERS = {1: (1, 2, 3), 2: (4, 5, 6), 3: (7, 8, 9), 4: (10, 11, 12)}


def fiscal_calendar(days: DataFrame, holidays: DataFrame, fiscal: DataFrame) -> DataFrame:
    """Adds holiday flag and name, fiscal year, quarter, period, week and packed code.

    The holiday and fiscal feeds are reduced to one row per date first, so a repeated date
    never multiplies days.
    """
    hol = first_per_key(holidays, ["holiday_date"], ["holiday_flag", "holiday_name"])
    fis = first_per_key(fiscal, ["date_"], ["period_year", "period", "week_number"])
    joined = days.join(hol, days["business_day_date"] == hol["holiday_date"], "left").join(
        fis, days["business_day_date"] == fis["date_"], "left"
    )
    period = F.col("period").cast("long")
    quarter = None
    for q, periods in FISCAL_QUARTERS.items():
        cond = period.isin(list(periods))
        quarter = F.when(cond, F.lit(q)) if quarter is None else quarter.when(cond, F.lit(q))
    return joined.select(
        "business_day_date",
        "calendar_year",
        "calendar_quarter",
        "calendar_month",
        "calendar_week",
        "calendar_week_day",
        F.coalesce(F.abs(F.col("weekday_flag") - 1), F.col("holiday_flag")).alias("calendar_holiday_flag"),
        F.col("holiday_name").alias("calendar_holiday"),
        F.col("period_year").alias("fiscal_year"),
        quarter.cast("long").alias("fiscal_quarter"),
        period.alias("fiscal_period"),
        F.col("week_number").alias("fiscal_week"),
        (
            F.coalesce(F.col("period_year"), F.lit(0)) * 10000
            + F.coalesce(period, F.lit(0)) * 100
            + F.coalesce(F.col("week_number"), F.lit(0))
        ).cast("long").alias("fiscal_all"),
    )


def stage_date_dimension(days: DataFrame, holidays: DataFrame, fiscal: DataFrame) -> DataFrame:
    """The calendar with its key, year * 10000 + month * 100 + day, which facts carry too."""
    days = fiscal_calendar(days, holidays, fiscal).withColumn("date_key", date_key("business_day_date"))
    return conform(days, DATE_DIMENSION.schema)


def date_dimension(days: DataFrame, holidays: DataFrame, fiscal: DataFrame, mart: DataFrame) -> DataFrame:
    """Merges the staged days into the date dimension by ``business_day_date``."""
    return merge_into(DATE_DIMENSION, mart, stage_date_dimension(days, holidays, fiscal))
