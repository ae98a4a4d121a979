"""Sales and returns fact: staging, measures, quarantine, member flag and key resolution.

One fact row per landed sale line (re-sent lines included).  The line's item key is its
SKU read as an integer; dates are cleaned from loose text; price, discount and margin
measures are computed in one projection.  Later batches replace fact rows by
``(transaction_id, item_key)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import (
    clean_date,
    clean_timestamp,
    date_key,
    derive_flag,
    digits_to_long,
    is_all_digits,
    is_valid_date_text,
    safe_ratio,
    valid_numeric_id,
)
from martkit.operators.keys import lookup_valid_only, resolve_key
from martkit.plans.loads import publish_load, replace_side_table
from martkit.plans.marts import SALES_RETURN_FACT, merge_into
from martkit.plans.sqltext import date10 as _d10
from martkit.plans.sqltext import ts19 as _t19
from martkit.plans.sqltext import valid_text as _valid
from martkit.sources import conform, read_feed

# SKU of the gift card item.
GIFT_CARD_SKU = "9992002"

SALES_LOAD_COLUMNS = [
    "transaction_id", "item_key", "sku_number", "store_id", "transaction_datetime", "order_date",
    "sales_quantity", "gross_sales_amount", "item_price_modification_amount", "net_sales_amount",
    "unit_price_amount", "transaction_price_modification_amount", "cost_of_goods_sold_amount",
    "gross_margin_amount", "extended_discount_amount", "creditcard_discount", "employee_discount",
    "gift_card_flag",
]


def sales_measures(
    price: Column,
    quantity: Column,
    marketing: Column,
    merchandising: Column,
    card: Column,
    employee: Column,
    web: Column,
    shipping: Column,
    misc: Column,
    billback: Column,
    cond_cost: Column,
    cost: Column,
) -> dict[str, Column]:
    """Price modification, net sales, unit price, margin and discount of a sale line.

    Only the card and employee discounts read as 0 when NULL; any other NULL input makes
    the measure NULL.  Net sales adds the card and employee discounts while the price
    modification and margin subtract them, as the business rule states.
    """
    cc = F.coalesce(card, F.lit(0.0))
    em = F.coalesce(employee, F.lit(0.0))
    item_mod = marketing + merchandising - cc - em - web
    return {
        "gross_sales_amount": price,
        "item_price_modification_amount": item_mod,
        "net_sales_amount": marketing + merchandising - web + price + shipping + misc + cc + em,
        "unit_price_amount": safe_ratio(price, quantity),
        "transaction_price_modification_amount": misc + shipping,
        "cost_of_goods_sold_amount": cost,
        "gross_margin_amount": (
            marketing + merchandising - web + price + misc + shipping + billback - cond_cost - cost - cc - em
        ),
        "extended_discount_amount": item_mod * F.lit(-1),
    }


# Fact columns a refresh may resolve on the sale lines before staging; NULL otherwise.
RESOLVED_KEY_COLUMNS = [
    "transaction_date_key", "individual_key", "individual_id", "member_flag", "offering_item_key", "subclass_key", "store_key",
]


def stage_sales_return_fact(saledetail: DataFrame) -> DataFrame:
    """Maps sale lines to the columns of the fact.

    ``item_key`` is the SKU as a number and only serves to replace rows; the key of the item
    dimension is ``offering_item_key``.

    Keys listed in ``RESOLVED_KEY_COLUMNS`` are taken from the lines when a refresh has
    resolved them there; otherwise they, like the other dimension keys, stay NULL.
    """
    c = F.col
    measures = sales_measures(
        price=c("item_sold_price_before_discounts"),
        quantity=c("item_qty"),
        marketing=c("marketing_discount"),
        merchandising=c("merchandising_discount"),
        card=c("creditcard_discount"),
        employee=c("employee_discount"),
        web=c("web_discounts"),
        shipping=c("web_shipping"),
        misc=c("web_miscellaneous_charges"),
        billback=c("vendorbillback"),
        cond_cost=c("itemcondcost"),
        cost=c("itemcost"),
    )
    staged = saledetail.select(
        c("sale_id").cast("string").alias("transaction_id"),
        digits_to_long(c("item_number_sku")).alias("item_key"),
        c("store_number").alias("store_id"),
        clean_timestamp("transaction_date").alias("transaction_datetime"),
        c("item_qty").alias("sales_quantity"),
        *[expr.alias(name) for name, expr in measures.items()],
        c("marketing_discount"),
        c("merchandising_discount"),
        c("web_miscellaneous_charges").alias("miscellaneous_charges"),
        c("web_discounts"),
        c("web_shipping"),
        c("vendorbillback").alias("vendor_billback"),
        c("itemcondcost").alias("unit_cond_cost"),
        c("item_number_sku").alias("sku_number"),
        c("transaction_number"),
        c("register_id"),
        clean_date("order_date").alias("order_date"),
        c("creditcard_discount"),
        c("employee_discount"),
        c("web_order_num").alias("order_num"),
        derive_flag(c("item_number_sku") == F.lit(GIFT_CARD_SKU), 1, 0).alias("gift_card_flag"),
        *[c(k) for k in RESOLVED_KEY_COLUMNS if k in saledetail.columns],
    )
    return conform(staged, SALES_RETURN_FACT.schema)


def sales_return_fact(saledetail: DataFrame, mart: DataFrame) -> DataFrame:
    """Loads a batch of sale lines into the fact, replacing rows by transaction and item key."""
    return merge_into(SALES_RETURN_FACT, mart, stage_sales_return_fact(saledetail))


def sales_return_fact_load(
    spark: SparkSession, feed_dir: str, warehouse: str | None = None, run: str | None = None
) -> DataFrame:
    """Loads all sale and return lines into the sales fact."""
    lines = read_feed(spark, feed_dir, "saledetail")
    fact = publish_load(spark, SALES_RETURN_FACT, lambda mart: sales_return_fact(lines, mart), warehouse, run)
    return fact.select(*SALES_LOAD_COLUMNS)


# Reasons a sale line is set aside, in reporting order.
QUARANTINE_REASONS = [
    "missing_transaction_date",
    "bad_transaction_date",
    "bad_sku",
    "missing_quantity",
    "missing_price",
]


def quarantine_sale_lines(saledetail: DataFrame) -> DataFrame:
    """Sale lines with at least one problem, each with the list of its reasons.

    This is a side output: the fact load still takes every line.
    """
    td = F.col("transaction_date")
    missing_date = td.isNull() | (td == "")
    checks = {
        "missing_transaction_date": missing_date,
        "bad_transaction_date": ~missing_date & ~F.coalesce(is_valid_date_text(td), F.lit(False)),
        "bad_sku": ~is_all_digits("item_number_sku"),
        "missing_quantity": F.col("item_qty").isNull(),
        "missing_price": F.col("item_sold_price_before_discounts").isNull(),
    }
    reasons = F.array_compact(
        F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS])
    )
    return (
        saledetail.select("sale_id", "item_number_sku", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def sale_line_quarantine(spark: SparkSession, feed_dir: str, warehouse: str | None = None) -> DataFrame:
    """Writes the sale lines that have problems to a table beside the sales fact."""
    rows = quarantine_sale_lines(read_feed(spark, feed_dir, "saledetail"))
    return replace_side_table(rows, "sale_line_quarantine", warehouse)


def member_flags(saledetail: DataFrame, recipients: DataFrame) -> DataFrame:
    """1 when the buyer holds a card (neither NULL nor ``''``) and signed up on or before the
    sale date, else 0.

    Members are first reduced to their earliest sign-up date among rows with a card, one
    row per member, so the lookup never multiplies sale lines.
    """
    members = (
        recipients.where(F.col("card_number").isNotNull() & (F.col("card_number") != ""))
        .select("recipient_id", clean_date("sign_up_date").alias("signed_up"))
        .where(F.col("signed_up").isNotNull())
        .groupBy("recipient_id")
        .agg(F.min("signed_up").alias("__signed_up"))
        .withColumnRenamed("recipient_id", "__member_id")
    )
    lines = saledetail.select(
        F.col("sale_id").cast("string").alias("transaction_id"),
        F.col("item_number_sku").alias("sku_number"),
        "recipient_id",
        clean_date("transaction_date").alias("__sale_date"),
    )
    joined = lookup_valid_only(
        lines, members, F.col("recipient_id").isNotNull(), "recipient_id", "__member_id"
    )
    flag = derive_flag(F.col("__signed_up") <= F.col("__sale_date"), 1, 0).cast("long")
    return joined.select("transaction_id", "sku_number", "recipient_id", flag.alias("member_flag"))


def sales_member_flag(spark: SparkSession, feed_dir: str) -> DataFrame:
    return member_flags(read_feed(spark, feed_dir, "saledetail"), read_feed(spark, feed_dir, "recipients"))


def resolve_sales_keys(saledetail: DataFrame, individuals: DataFrame) -> DataFrame:
    """Person and date keys of sale lines against loaded dimensions.

    ``individuals`` holds ``recipient_id`` and ``individual_key``.  Unknown, NULL or 0
    buyers and missing or invalid dates take key 0, the unknown member.
    """
    lines = saledetail.select(
        F.col("sale_id").cast("string").alias("transaction_id"),
        F.col("item_number_sku").alias("sku_number"),
        F.when(valid_numeric_id("recipient_id"), F.col("recipient_id")).alias("__buyer"),
        date_key(clean_date("transaction_date"), default=0).alias("transaction_date_key"),
    )
    resolved = resolve_key(lines, individuals, "__buyer", "recipient_id", "individual_key", "individual_key")
    return resolved.select("transaction_id", "sku_number", "individual_key", "transaction_date_key")


# Reference SQL (DuckDB, over views named after the feeds) that tests compare the queries with.
SALES_RETURN_FACT_LOAD_SQL = f"""
SELECT CAST(sale_id AS VARCHAR) AS transaction_id,
  CASE WHEN regexp_full_match(item_number_sku, '[0-9]+') THEN TRY_CAST(item_number_sku AS BIGINT) END AS item_key,
  item_number_sku AS sku_number, store_number AS store_id,
  {_t19('transaction_date')} AS transaction_datetime,
  {_d10('order_date')} AS order_date,
  item_qty AS sales_quantity,
  item_sold_price_before_discounts AS gross_sales_amount,
  marketing_discount + merchandising_discount - COALESCE(creditcard_discount, 0)
    - COALESCE(employee_discount, 0) - web_discounts AS item_price_modification_amount,
  marketing_discount + merchandising_discount - web_discounts + item_sold_price_before_discounts
    + web_shipping + web_miscellaneous_charges + COALESCE(creditcard_discount, 0)
    + COALESCE(employee_discount, 0) AS net_sales_amount,
  item_sold_price_before_discounts / NULLIF(item_qty, 0) AS unit_price_amount,
  web_miscellaneous_charges + web_shipping AS transaction_price_modification_amount,
  itemcost AS cost_of_goods_sold_amount,
  marketing_discount + merchandising_discount - web_discounts + item_sold_price_before_discounts
    + web_miscellaneous_charges + web_shipping + vendorbillback - itemcondcost - itemcost
    - COALESCE(creditcard_discount, 0) - COALESCE(employee_discount, 0) AS gross_margin_amount,
  (marketing_discount + merchandising_discount - COALESCE(creditcard_discount, 0)
    - COALESCE(employee_discount, 0) - web_discounts) * -1 AS extended_discount_amount,
  creditcard_discount, employee_discount,
  CASE WHEN item_number_sku = '9992002' THEN 1 ELSE 0 END AS gift_card_flag
FROM saledetail
"""

SALE_LINE_QUARANTINE_SQL = f"""
SELECT sale_id, item_number_sku, reasons FROM (
  SELECT sale_id, item_number_sku, list_filter([
    CASE WHEN transaction_date IS NULL OR transaction_date = '' THEN 'missing_transaction_date' END,
    CASE WHEN transaction_date <> '' AND NOT COALESCE({_valid('transaction_date')}, FALSE)
         THEN 'bad_transaction_date' END,
    CASE WHEN item_number_sku IS NULL OR NOT regexp_full_match(item_number_sku, '[0-9]+') THEN 'bad_sku' END,
    CASE WHEN item_qty IS NULL THEN 'missing_quantity' END,
    CASE WHEN item_sold_price_before_discounts IS NULL THEN 'missing_price' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM saledetail)
WHERE len(reasons) > 0
"""

SALES_MEMBER_FLAG_SQL = f"""
SELECT CAST(s.sale_id AS VARCHAR) AS transaction_id, s.item_number_sku AS sku_number, s.recipient_id,
  CASE WHEN EXISTS (
    SELECT 1 FROM recipients r
    WHERE r.recipient_id = s.recipient_id AND r.card_number IS NOT NULL AND r.card_number <> ''
      AND {_d10('r.sign_up_date')} <= {_d10('s.transaction_date')}
  ) THEN 1 ELSE 0 END AS member_flag
FROM saledetail s
"""
