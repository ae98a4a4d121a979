"""What sale lines tell together: comparable store sales, traced returns, items bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import clean_timestamp, fiscal_year, safe_ratio, valid_numeric_id
from martkit.plans.sales import SALES_RETURN_FACT_LOAD_SQL, stage_sales_return_fact
from martkit.plans.sqltext import ts19
from martkit.sources import read_feed


def compare_store_sales(fact: DataFrame) -> DataFrame:
    """Net sales per fiscal week and of the same week a year before, over stores with lines in both.

    ``fact`` has store_id, transaction_datetime and net_sales_amount.  Fiscal years start on
    February 1 and weeks are counted from there.  Each week's total per store is counted in its
    own year and, as the earlier one, in the next, so one aggregate brings both together.
    """
    day = F.to_date("transaction_datetime")
    year = fiscal_year(day)
    week = F.floor(F.datediff(day, F.make_date(year.cast("int"), F.lit(2), F.lit(1))) / 7) + 1
    totals = fact.where("store_id != '' and transaction_datetime is not null").groupBy(
        "store_id", year.alias("fiscal_year"), week.cast("long").alias("fiscal_week")
    )
    totals = totals.agg(F.sum("net_sales_amount").alias("net"))
    both = totals.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
    both = both.withColumn("fiscal_year", F.col("fiscal_year") + F.col("later")).groupBy("store_id", "fiscal_year", "fiscal_week")
    stores = both.agg(
        F.sum(F.when(F.col("later") == 0, F.col("net"))).alias("net"), F.sum(F.when(F.col("later") == 1, F.col("net"))).alias("prior"),
        F.count("*").alias("years"),
    ).where("years = 2")
    weeks = stores.groupBy("fiscal_year", "fiscal_week").agg(
        F.count("*").alias("comparable_stores"), F.sum("net").alias("net_sales_amount"), F.sum("prior").alias("prior_net_sales_amount")
    )
    return weeks.withColumn("growth", safe_ratio("net_sales_amount", "prior_net_sales_amount") - 1)


def comparable_store_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    return compare_store_sales(stage_sales_return_fact(read_feed(spark, feed_dir, "saledetail")))


def trace_returns(saledetail: DataFrame) -> DataFrame:
    """Every returned line with the buyer's latest earlier purchase of the same item in another sale.

    Purchases and returns of a buyer and item are put in order of time once, and each return
    takes the latest purchase before it.  Only where that is of the return's own sale are the
    buyer's purchases of the item looked through again.  Returns without a buyer, item or time
    skip all this.
    """
    who = ["recipient_id", "item_number_sku"]
    lines = saledetail.select("sale_id", *who, "item_qty", clean_timestamp("transaction_date").alias("at"))
    known = F.coalesce(valid_numeric_id("recipient_id") & (F.col("item_number_sku") != "") & F.col("at").isNotNull(), F.lit(False))
    bought = lines.where(known & (F.col("item_qty") > 0)).select(*who, "at", F.struct("at", "sale_id").alias("purchase")).distinct()
    returned = lines.where("item_qty < 0").drop("item_qty")
    earlier = Window.partitionBy(*who).orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    ordered = returned.where(known).unionByName(bought, allowMissingColumns=True).withColumn("last", F.max("purchase").over(earlier))
    ordered = ordered.where("purchase is null").drop("purchase")

    own = F.coalesce(F.col("last.sale_id") == F.col("sale_id"), F.lit(False))
    clash = ordered.where(own).drop("last")
    other = clash.distinct().join(bought.drop("at"), who).where("purchase.at < at and purchase.sale_id != sale_id")
    other = other.groupBy("sale_id", *who, "at").agg(F.max("purchase").alias("last"))
    mended = clash.join(other, ["sale_id", *who, "at"], "left")
    found = ordered.where(~own).unionByName(mended).unionByName(returned.where(~known), allowMissingColumns=True)
    return found.select(
        "sale_id", *who, F.col("at").alias("return_datetime"), F.col("last.sale_id").alias("purchase_sale_id"),
        F.col("last.at").alias("purchase_datetime"), F.datediff("at", "last.at").cast("long").alias("days_to_return"),
    )


def return_purchase_match(spark: SparkSession, feed_dir: str) -> DataFrame:
    return trace_returns(read_feed(spark, feed_dir, "saledetail"))


def pair_items(saledetail: DataFrame) -> DataFrame:
    """Pairs of items bought together, and how much more often (``lift``) than by chance.

    A basket is a sale's distinct items of positive quantity.  Only items of one basket meet.
    """
    lines = saledetail.where("item_qty > 0 and item_number_sku != ''").select("sale_id", F.col("item_number_sku").alias("item")).distinct()
    pairs = lines.withColumnRenamed("item", "item_a").join(lines.withColumnRenamed("item", "item_b"), "sale_id").where("item_a < item_b")
    found = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets_together"))
    holding = lines.groupBy("item").agg(F.count("*").alias("baskets"))
    for side in ("a", "b"):
        found = found.join(holding.withColumnsRenamed({"item": f"item_{side}", "baskets": f"baskets_{side}"}), f"item_{side}")
    baskets = lines.agg(F.count_distinct("sale_id")).first()[0]
    lift = F.col("baskets_together") * F.lit(float(baskets)) / (F.col("baskets_a") * F.col("baskets_b"))
    return found.select("item_a", "item_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift"))


def item_pair_affinity(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pair_items(read_feed(spark, feed_dir, "saledetail"))


# Reference SQL (DuckDB, over views named after the feeds) that tests compare the queries with.
COMPARABLE_STORE_SALES_SQL = f"""
WITH l AS (SELECT *, CAST(transaction_datetime AS DATE) AS d FROM ({SALES_RETURN_FACT_LOAD_SQL}) WHERE store_id <> ''),
y AS (SELECT *, YEAR(d) - CASE WHEN MONTH(d) = 1 THEN 1 ELSE 0 END AS fy FROM l WHERE d IS NOT NULL),
w AS (SELECT store_id, fy, (d - make_date(fy, 2, 1)) // 7 + 1 AS fw, SUM(net_sales_amount) AS net FROM y GROUP BY ALL)
SELECT c.fy AS fiscal_year, c.fw AS fiscal_week, COUNT(*) AS comparable_stores, SUM(c.net) AS net_sales_amount,
  SUM(p.net) AS prior_net_sales_amount, SUM(c.net) / NULLIF(SUM(p.net), 0) - 1 AS growth
FROM w c JOIN w p ON p.store_id = c.store_id AND p.fw = c.fw AND p.fy = c.fy - 1 GROUP BY c.fy, c.fw
"""

RETURN_PURCHASE_MATCH_SQL = f"""
WITH l AS (SELECT ROW_NUMBER() OVER () AS n, sale_id, recipient_id, item_number_sku, item_qty, {ts19('transaction_date')} AS t FROM saledetail)
SELECT r.sale_id, r.recipient_id, r.item_number_sku, r.t AS return_datetime, p.sale_id AS purchase_sale_id, p.t AS purchase_datetime,
  CAST(r.t AS DATE) - CAST(p.t AS DATE) AS days_to_return
FROM l r LEFT JOIN l p ON p.item_qty > 0 AND p.recipient_id = r.recipient_id AND r.recipient_id <> 0 AND r.item_number_sku <> ''
  AND p.item_number_sku = r.item_number_sku AND p.sale_id <> r.sale_id AND p.t < r.t
WHERE r.item_qty < 0 QUALIFY ROW_NUMBER() OVER (PARTITION BY r.n ORDER BY p.t DESC NULLS LAST, p.sale_id DESC) = 1
"""

ITEM_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT sale_id AS s, item_number_sku AS i FROM saledetail WHERE item_qty > 0 AND item_number_sku <> ''),
n AS (SELECT i, COUNT(*) AS c FROM b GROUP BY i)
SELECT x.i AS item_a, y.i AS item_b, COUNT(*) AS baskets_together, ANY_VALUE(p.c) AS baskets_a, ANY_VALUE(q.c) AS baskets_b,
  COUNT(*) * (SELECT COUNT(DISTINCT s) FROM b) / (ANY_VALUE(p.c) * ANY_VALUE(q.c)) AS lift
FROM b x JOIN b y ON x.s = y.s AND x.i < y.i JOIN n p ON p.i = x.i JOIN n q ON q.i = y.i GROUP BY x.i, y.i
"""
