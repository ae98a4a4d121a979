"""How loyalty offers did while they ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.plans.dimensions import LOYALTY_OFFER_DIMENSION_LOAD_SQL, stage_loyalty_offer_dimension
from martkit.plans.points import POINTS_HEADER_FACT_LOAD_SQL, stage_points_header_fact
from martkit.sources import read_feed


def offer_spans(offers: DataFrame) -> DataFrame:
    """The days each offer ran per program, as spans that do not overlap.

    An offer without an end still runs; one that ends before it starts, or has no start or no
    program, never ran.
    """
    last = F.coalesce("offer_end", F.make_date(F.lit(9999), F.lit(12), F.lit(31)))
    rows = offers.where("offer_master_id != ''").select("offer_id", "offer_master_id", "offer_start", last.alias("last")).where("offer_start <= last")
    order = Window.partitionBy("offer_id", "offer_master_id").orderBy("offer_start", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("offer_start") > before, F.lit(True)).cast("int")
    spans = rows.withColumn("begins", begins).withColumn("span", F.sum("begins").over(order))
    return spans.groupBy("offer_id", "offer_master_id", "span").agg(F.min("offer_start").alias("first"), F.max("last").alias("last")).drop("span")


def report_offers(offers: DataFrame, headers: DataFrame) -> DataFrame:
    """Transactions, members and points of every offer, from the offer dimension and points header fact.

    A transaction belongs to the offers of its program that ran on its UTC day, once to each.
    Transactions are summed per program, day and member first.
    """
    zero = F.lit(0).cast("decimal(38,9)")
    awarded = F.coalesce("receipt_base", zero).cast("double") + F.coalesce("receipt_bonus", zero).cast("double")
    daily = headers.groupBy("program_master_id", F.to_date("transaction_datetime").alias("day"), "individual_id").agg(
        F.count("*").alias("transactions"), F.sum(awarded).alias("awarded"), F.sum(F.coalesce("receipt_redeem", zero).cast("double")).alias("redeemed")
    )
    spans = offer_spans(offers)
    drawn = daily.join(spans, (F.col("program_master_id") == F.col("offer_master_id")) & F.col("day").between(F.col("first"), F.col("last")))
    members = drawn.groupBy("offer_id", "individual_id").agg(*[F.sum(c).alias(c) for c in ("transactions", "awarded", "redeemed")])
    totals = members.groupBy("offer_id").agg(
        F.sum("transactions").alias("transactions"), F.count_if(F.col("individual_id") != "0").alias("members"),
        F.sum("awarded").alias("points_awarded"), F.sum("redeemed").alias("points_redeemed"),
    )
    return offers.select("offer_id").distinct().join(totals, "offer_id", "left").fillna(0)


def offer_performance_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    offers = stage_loyalty_offer_dimension(read_feed(spark, feed_dir, "loyaltycampaigndata"))
    return report_offers(offers, stage_points_header_fact(read_feed(spark, feed_dir, "pointsheader")))


# Reference SQL (DuckDB, over views named after the feeds) that tests compare the query with.
OFFER_PERFORMANCE_REPORT_SQL = f"""
WITH o AS ({LOYALTY_OFFER_DIMENSION_LOAD_SQL}), h AS ({POINTS_HEADER_FACT_LOAD_SQL}),
m AS (SELECT DISTINCT o.offer_id, h.* FROM o JOIN h ON o.offer_master_id = h.program_master_id AND o.offer_master_id <> ''
  AND CAST(h.transaction_datetime AS DATE) >= o.offer_start AND (o.offer_end IS NULL OR CAST(h.transaction_datetime AS DATE) <= o.offer_end))
SELECT i.offer_id, COUNT(m.offer_id) AS transactions, COUNT(DISTINCT NULLIF(individual_id, '0')) AS members,
  COALESCE(SUM(CAST(COALESCE(receipt_base, 0) AS DOUBLE) + CAST(COALESCE(receipt_bonus, 0) AS DOUBLE)), 0) AS points_awarded,
  COALESCE(SUM(CAST(receipt_redeem AS DOUBLE)), 0) AS points_redeemed
FROM (SELECT DISTINCT offer_id FROM o) i LEFT JOIN m ON m.offer_id = i.offer_id GROUP BY i.offer_id
"""
