"""Erasing former members from the feeds while sales and points totals stay."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martkit.functions import valid_numeric_id
from martkit.operators.skew import spread_lookup
from martkit.sources import read_table, reload_table


@dataclass(frozen=True)
class PersonalFeed:
    """Where a feed names its person, and whether its rows stay without the person."""

    person: str
    stays: bool = False
    account: str | None = None


PERSONAL_FEEDS = {
    "recipients": PersonalFeed("recipient_id"),
    "emailaddresses": PersonalFeed("fk_recipient_id"),
    "emailoptdown": PersonalFeed("irecipientid"),
    "phonenumber": PersonalFeed("irecipientid"),
    "surveydata": PersonalFeed("irecipientid"),
    "preference": PersonalFeed("irecipientid"),
    "creditcardcustomer": PersonalFeed("irecipientid"),
    "saledetail": PersonalFeed("recipient_id", stays=True),
    "pointsheader": PersonalFeed("fk_recipient_id", stays=True, account="customer_id"),
    "creditcardpointsheader": PersonalFeed("irecipientid", stays=True, account="icustomerid"),
    "salonsaledetail": PersonalFeed("customer_id", stays=True),
}


class NotErasedError(RuntimeError):
    """An erased person is still named in a cleaned feed."""


def former_members(recipients: DataFrame, current: DataFrame) -> DataFrame:
    """The member ids (``recipient_id``) of ``recipients`` that the list ``current`` lacks."""
    ids = recipients.where(valid_numeric_id("recipient_id")).select("recipient_id").distinct()
    return ids.join(current.select("recipient_id"), "recipient_id", "left_anti")


def erase_members(feeds: Mapping[str, DataFrame], former: DataFrame, warehouse: str) -> DataFrame:
    """Writes every feed without the persons of ``former`` (recipient_id) as a table of ``warehouse``.

    Rows about a person go.  Sales, points and salon rows stay, their person set to 0 and their
    loyalty account to NULL.  Each table is read back; a person still named there raises.
    Returns per feed rows_before, rows_removed and rows_unlinked, counted as the table is written.
    """
    spark, report = former.sparkSession, []
    marks = former.select(F.col("recipient_id").alias("__former")).distinct()
    for name, feed in feeds.items():
        rule, seen = PERSONAL_FEEDS[name], Observation()
        gone = F.col("__former").isNotNull()
        rows = spread_lookup(feed, marks, rule.person, "__former")
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(gone).alias("gone"))
        if rule.stays:
            rows = rows.withColumn(rule.person, F.when(gone, 0).otherwise(F.col(rule.person)).cast(feed.schema[rule.person].dataType))
            if rule.account:
                rows = rows.withColumn(rule.account, F.when(~gone, F.col(rule.account)))
        else:
            rows = rows.where(~gone)
        reload_table(rows.select(feed.columns), warehouse, name)
        cleaned = read_table(spark, warehouse, name).select(F.col(rule.person).alias("__former"))
        if not cleaned.join(marks, "__former", "left_semi").isEmpty():
            raise NotErasedError(f"{name} still names a former member")
        found = seen.get
        report.append((name, found["rows"], 0 if rule.stays else found["gone"], found["gone"] if rule.stays else 0))
    return spark.createDataFrame(report, "feed string, rows_before bigint, rows_removed bigint, rows_unlinked bigint")
