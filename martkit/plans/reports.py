"""Reports over the loaded facts: sales by fiscal period and division, and member activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import fiscal_period, fiscal_year, valid_numeric_id
from martkit.plans.items import ITEM_HIERARCHY_FLATTEN_SQL, TREE_COLUMNS, item_divisions
from martkit.plans.points import NEWEST_POINTS_HEADERS_SQL, newest_points_headers
from martkit.plans.sales import SALES_RETURN_FACT_LOAD_SQL, stage_sales_return_fact
from martkit.plans.sqltext import date10, ts19
from martkit.sources import read_feed

SALES_TOTALS = ["sales_lines", "units", "net_sales_amount", "gross_margin_amount"]


def sales_by_division(saledetail: DataFrame, divisions: DataFrame) -> DataFrame:
    """Lines, units, net sales and margin per fiscal year, fiscal period and division.

    Lines without a valid date or a known division stay, with NULL in their place.  Sales are
    summed per SKU before they meet the items, so a best seller crosses the join as a few rows.
    """
    day = F.to_date("transaction_datetime")
    per_sku = (
        stage_sales_return_fact(saledetail.withColumn("transaction_date", F.substring("transaction_date", 1, 10)))
        .groupBy(fiscal_year(day).alias("fiscal_year"), fiscal_period(day).alias("fiscal_period"), "sku_number")
        .agg(
            F.count("*").alias("sales_lines"),
            F.sum("sales_quantity").alias("units"),
            F.sum("net_sales_amount").alias("net_sales_amount"),
            F.sum("gross_margin_amount").alias("gross_margin_amount"),
        )
    )
    placed = per_sku.join(divisions, per_sku["sku_number"] == divisions["item_id"], "left")
    return placed.groupBy("fiscal_year", "fiscal_period", "division_id", "division_name").agg(
        *[F.sum(c).alias(c) for c in SALES_TOTALS]
    )


def fiscal_division_sales_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales per fiscal year, fiscal period and merchandise division."""
    sales = read_feed(spark, feed_dir, "saledetail")
    divisions = item_divisions(
        read_feed(spark, feed_dir, "sku"),
        sales,
        read_feed(spark, feed_dir, "pointsdetail"),
        read_feed(spark, feed_dir, "merchhierarchy"),
    )
    return sales_by_division(sales, divisions)


def summarise_members(
    recipients: DataFrame, saledetail: DataFrame, pointsheader: DataFrame, salon_lines: DataFrame
) -> DataFrame:
    """Each member's sales, net amount, last sale day, points earned and salon tickets.

    Each feed is reduced to one row per member before the joins, and rows without a member id
    are left out first.
    """
    lines = saledetail.where(valid_numeric_id("recipient_id")).withColumns(
        {
            "individual_id": F.col("recipient_id").cast("string"),
            "transaction_date": F.substring("transaction_date", 1, 10),
        }
    )
    bought = (
        stage_sales_return_fact(lines)
        .groupBy("individual_id", "transaction_id")
        .agg(F.sum("net_sales_amount").alias("net"), F.max(F.to_date("transaction_datetime")).alias("day"))
        .groupBy("individual_id")
        .agg(
            F.count("transaction_id").alias("sales"),
            F.sum("net").alias("net_sales_amount"),
            F.max("day").alias("last_sale_date"),
        )
    )
    earned = F.coalesce("receipt_base", F.lit(0.0)) + F.coalesce("receipt_bonus", F.lit(0.0))
    points = (
        newest_points_headers(pointsheader)
        .where(valid_numeric_id("fk_recipient_id"))
        .groupBy(F.col("fk_recipient_id").cast("string").alias("individual_id"))
        .agg(F.sum(earned).alias("points_earned"))
    )
    salon = (
        salon_lines.where(valid_numeric_id("customer_id"))
        .select(F.col("customer_id").cast("string").alias("individual_id"), "salon_tran_num", "salon_store_num")
        .distinct()
        .groupBy("individual_id")
        .agg(F.count("*").alias("salon_tickets"))
    )
    members = (
        recipients.where(valid_numeric_id("recipient_id"))
        .select(F.col("recipient_id").cast("string").alias("individual_id"))
        .distinct()
    )
    joined = members.join(bought, "individual_id", "left").join(points, "individual_id", "left")
    return joined.join(salon, "individual_id", "left").select(
        "individual_id",
        F.coalesce("sales", F.lit(0)).alias("sales"),
        "net_sales_amount",
        "last_sale_date",
        F.coalesce("points_earned", F.lit(0.0)).alias("points_earned"),
        F.coalesce("salon_tickets", F.lit(0)).alias("salon_tickets"),
    )


def member_activity_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Purchases, loyalty points and salon visits of every member."""
    return summarise_members(
        read_feed(spark, feed_dir, "recipients"),
        read_feed(spark, feed_dir, "saledetail"),
        read_feed(spark, feed_dir, "pointsheader"),
        read_feed(spark, feed_dir, "salonsaledetail"),
    )


# Reference SQL (DuckDB, over views named after the feeds) that tests compare the queries with.
FISCAL_DIVISION_SALES_REPORT_SQL = f"""
WITH item AS (
  SELECT item_number, COALESCE(sub_class_of_merch_hierarchy,
    (SELECT MIN(subclass_of_article) FROM saledetail d WHERE d.item_number_sku = item_number),
    (SELECT MIN(merch_hierarchy_sub_class) FROM pointsdetail p WHERE p.item_number_sku = item_number)) AS subclass
  FROM sku QUALIFY ROW_NUMBER() OVER (PARTITION BY item_number ORDER BY {ts19('last_modified')} DESC NULLS LAST,
    last_modified DESC NULLS LAST, sub_class_of_merch_hierarchy DESC NULLS LAST) = 1),
path AS (
  SELECT * FROM ({ITEM_HIERARCHY_FLATTEN_SQL}) QUALIFY ROW_NUMBER() OVER (
    PARTITION BY subclass_id ORDER BY {', '.join(f'{c} NULLS FIRST' for c in TREE_COLUMNS)}) = 1),
line AS (
  SELECT f.*, {date10('d.transaction_date')} AS day FROM (SELECT *, ROW_NUMBER() OVER () AS n FROM ({SALES_RETURN_FACT_LOAD_SQL})) f
  POSITIONAL JOIN saledetail d)
SELECT YEAR(day) - CASE WHEN MONTH(day) = 1 THEN 1 ELSE 0 END AS fiscal_year, (MONTH(day) + 10) % 12 + 1 AS fiscal_period,
  division_id, division_name, COUNT(*) AS sales_lines, SUM(sales_quantity) AS units,
  SUM(net_sales_amount) AS net_sales_amount, SUM(gross_margin_amount) AS gross_margin_amount
FROM line LEFT JOIN item ON item_number = sku_number LEFT JOIN path ON subclass_id = subclass
GROUP BY ALL
"""

MEMBER_ACTIVITY_SUMMARY_SQL = f"""
SELECT CAST(r.recipient_id AS VARCHAR) AS individual_id, COALESCE(sales, 0) AS sales, net_sales_amount, last_sale_date,
  COALESCE(points_earned, 0) AS points_earned, COALESCE(salon_tickets, 0) AS salon_tickets
FROM (SELECT DISTINCT recipient_id FROM recipients WHERE recipient_id <> 0) r
LEFT JOIN (SELECT recipient_id, COUNT(DISTINCT sale_id) AS sales, MAX({date10('transaction_date')}) AS last_sale_date,
  SUM(marketing_discount + merchandising_discount - web_discounts + item_sold_price_before_discounts + web_shipping
    + web_miscellaneous_charges + COALESCE(creditcard_discount, 0) + COALESCE(employee_discount, 0)) AS net_sales_amount
  FROM saledetail GROUP BY recipient_id) s USING (recipient_id)
LEFT JOIN (SELECT fk_recipient_id, SUM(COALESCE(receipt_base, 0) + COALESCE(receipt_bonus, 0)) AS points_earned
  FROM ({NEWEST_POINTS_HEADERS_SQL}) GROUP BY fk_recipient_id) p ON fk_recipient_id = recipient_id
LEFT JOIN (SELECT customer_id, COUNT(*) AS salon_tickets
  FROM (SELECT DISTINCT customer_id, salon_tran_num, salon_store_num FROM salonsaledetail)
  GROUP BY customer_id) t ON customer_id = recipient_id
"""
