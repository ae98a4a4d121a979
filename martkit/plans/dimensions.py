"""Offer, e-mail address and item attribute dimensions, and the salon sales header fact.

Each load maps its feed into the table's declared columns and merges the batch into the
mart: offers, e-mail addresses and salon tickets upsert by id and keep their surrogate keys;
item attributes replace rows by ``(meta_product_id, meta_name)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import clean_date, clean_timestamp, date_key, decode_codes, utc_date, valid_numeric_id
from martkit.operators.keys import resolve_key
from martkit.plans.loads import publish_load
from martkit.plans.marts import (
    EMAIL_ADDRESS_DIMENSION,
    ITEM_META_DIMENSION,
    LOYALTY_OFFER_DIMENSION,
    SALON_SALES_HEADER_FACT,
    merge_into,
)
from martkit.plans.sqltext import date10 as _d10
from martkit.plans.sqltext import ts19 as _t19
from martkit.plans.sqltext import utc_date as _utc_date
from martkit.sources import conform, read_feed

# E-mail type codes and their labels; any other code, NULL included, is ''.
EMAIL_TYPES = {1: "Primary", 0: "Other"}


def stage_loyalty_offer_dimension(campaigns: DataFrame) -> DataFrame:
    """Cuts dates to days, derives the multi-use flag, then collapses identical rows.

    ``is_multi_use`` is false only for the text ``'0'``; NULL, ``''`` and all else give true.
    """
    mapped = campaigns.select(
        "offer_id",
        "offer_master_id",
        clean_date("offer_start_date").alias("offer_start"),
        clean_date("offer_end_date").alias("offer_end"),
        F.when(F.col("is_multi_use") == "0", F.lit(False)).otherwise(F.lit(True)).alias("is_multi_use"),
        "offer_classification",
    ).distinct()
    return conform(mapped, LOYALTY_OFFER_DIMENSION.schema)


def loyalty_offer_dimension(campaigns: DataFrame, mart: DataFrame) -> DataFrame:
    return merge_into(LOYALTY_OFFER_DIMENSION, mart, stage_loyalty_offer_dimension(campaigns))


def loyalty_offer_dimension_load(
    spark: SparkSession, feed_dir: str, warehouse: str | None = None, run: str | None = None
) -> DataFrame:
    """Loads the offers into the dimension."""
    loyaltycampaigndata = read_feed(spark, feed_dir, "loyaltycampaigndata")
    return publish_load(spark, LOYALTY_OFFER_DIMENSION, lambda mart: loyalty_offer_dimension(loyaltycampaigndata, mart), warehouse, run)


def stage_email_address_dimension(emails: DataFrame) -> DataFrame:
    """Rows with an e-mail id, the type decoded and every date cleaned from text."""
    mapped = emails.where(F.col("email_id").isNotNull()).select(
        F.col("email_id").try_cast("long").alias("email_address_id"),
        decode_codes("itype", EMAIL_TYPES, "").alias("type"),
        F.col("email_address").alias("email"),
        clean_date("acquisition_date").alias("acquisition_date"),
        "source",
        clean_timestamp("last_open").alias("last_open_date"),
        clean_timestamp("last_click").alias("last_click_date"),
        clean_timestamp("recency_date").alias("recency_date"),
        clean_timestamp("event_email_date").alias("event_email_date"),
        "event_email_source",
        F.col("email_opt_in").alias("opt_in"),
        F.col("promotions_opt_in").alias("promotion_opt_in"),
    )
    return conform(mapped, EMAIL_ADDRESS_DIMENSION.schema)


def email_address_dimension(emails: DataFrame, mart: DataFrame) -> DataFrame:
    """Upserts by ``email_address_id`` after dropping NULL ids from batch and dimension."""
    return merge_into(EMAIL_ADDRESS_DIMENSION, mart, stage_email_address_dimension(emails))


def email_address_dimension_load(
    spark: SparkSession, feed_dir: str, warehouse: str | None = None, run: str | None = None
) -> DataFrame:
    """Loads the e-mail addresses that have an id into the dimension."""
    emailaddresses = read_feed(spark, feed_dir, "emailaddresses")
    return publish_load(spark, EMAIL_ADDRESS_DIMENSION, lambda mart: email_address_dimension(emailaddresses, mart), warehouse, run)


def stage_item_meta_dimension(productmeta: DataFrame) -> DataFrame:
    mapped = productmeta.select(
        F.col("sproductid").alias("meta_product_id"),
        F.col("sname").alias("meta_name"),
        F.col("svalue").alias("meta_value"),
        utc_date("tscreated").alias("created_date"),
        utc_date("tslastmodified").alias("modified_date"),
    )
    return conform(mapped, ITEM_META_DIMENSION.schema)


def item_meta_dimension(productmeta: DataFrame, mart: DataFrame) -> DataFrame:
    """Replaces attribute rows by ``(meta_product_id, meta_name)``; a NULL part never matches."""
    return merge_into(ITEM_META_DIMENSION, mart, stage_item_meta_dimension(productmeta))


def item_meta_dimension_load(
    spark: SparkSession, feed_dir: str, warehouse: str | None = None, run: str | None = None
) -> DataFrame:
    """Loads the item attributes into the dimension."""
    productmeta = read_feed(spark, feed_dir, "productmeta")
    return publish_load(spark, ITEM_META_DIMENSION, lambda mart: item_meta_dimension(productmeta, mart), warehouse, run)


# Salon ticket keys that may be resolved on the tickets before staging; NULL otherwise.
SALON_KEY_COLUMNS = ["salon_persona_key", "salon_transaction_date_key"]


def salon_tickets(salon_lines: DataFrame) -> DataFrame:
    """Service lines collapsed to distinct (ticket, store, customer, date text) tuples."""
    return salon_lines.select("salon_tran_num", "salon_store_num", "customer_id", "salon_tran_date").distinct()


def resolve_salon_keys(tickets: DataFrame, individuals: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Adds the member and date keys of salon tickets, 0 when unknown.

    ``individuals`` holds ``recipient_id`` and ``individual_key``.  ``days`` is the calendar
    (``day``); dates outside it take key 0.  Without a calendar every valid date has its key.
    """
    customer = F.when(valid_numeric_id("customer_id"), F.col("customer_id"))
    keyed = resolve_key(
        tickets.withColumn("__customer", customer),
        individuals, "__customer", "recipient_id", "individual_key", "salon_persona_key",
    ).drop("__customer")
    own = date_key(clean_date("salon_tran_date"), default=0)
    if days is None:
        return keyed.withColumn("salon_transaction_date_key", own)
    known = days.select(date_key("day").alias("__date_key"))
    keyed = keyed.withColumn("__date", own)
    return resolve_key(keyed, known, "__date", "__date_key", "__date_key", "salon_transaction_date_key").drop("__date")


def stage_salon_sales_header_fact(salon_lines: DataFrame) -> DataFrame:
    """One fact row per distinct ticket tuple; see :func:`stage_salon_tickets`."""
    return stage_salon_tickets(salon_tickets(salon_lines))


def stage_salon_tickets(tickets: DataFrame) -> DataFrame:
    """Maps ticket tuples to the fact.  The customer is dropped, so tuples that now look alike
    stay as separate rows.  Keys listed in ``SALON_KEY_COLUMNS`` are kept where resolved."""
    mapped = tickets.select(
        *[c for c in SALON_KEY_COLUMNS if c in tickets.columns],
        F.col("salon_tran_num").alias("salon_transaction_id"),
        clean_timestamp("salon_tran_date").alias("salon_transaction_date"),
        F.col("salon_store_num").alias("salon_store_id"),
    )
    return conform(mapped, SALON_SALES_HEADER_FACT.schema)


def salon_sales_header_fact(salon_lines: DataFrame, mart: DataFrame) -> DataFrame:
    return merge_into(SALON_SALES_HEADER_FACT, mart, stage_salon_sales_header_fact(salon_lines))


def salon_sales_header_fact_load(
    spark: SparkSession, feed_dir: str, warehouse: str | None = None, run: str | None = None
) -> DataFrame:
    """Loads the salon tickets into the fact."""
    salonsaledetail = read_feed(spark, feed_dir, "salonsaledetail")
    return publish_load(spark, SALON_SALES_HEADER_FACT, lambda mart: salon_sales_header_fact(salonsaledetail, mart), warehouse, run)


# Reference SQL (DuckDB, over views named after the feeds) that tests compare the queries with.
LOYALTY_OFFER_DIMENSION_LOAD_SQL = f"""
SELECT DISTINCT CAST(NULL AS BIGINT) AS loyalty_offer_key, offer_id, offer_master_id,
  {_d10('offer_start_date')} AS offer_start, {_d10('offer_end_date')} AS offer_end,
  CASE WHEN is_multi_use = '0' THEN FALSE ELSE TRUE END AS is_multi_use, offer_classification
FROM loyaltycampaigndata
"""

EMAIL_ADDRESS_DIMENSION_LOAD_SQL = f"""
SELECT CAST(NULL AS BIGINT) AS email_touchpoint_key, TRY_CAST(email_id AS BIGINT) AS email_address_id,
  CASE WHEN itype = 1 THEN 'Primary' WHEN itype = 0 THEN 'Other' ELSE '' END AS type,
  email_address AS email, {_d10('acquisition_date')} AS acquisition_date, source,
  {_t19('last_open')} AS last_open_date, {_t19('last_click')} AS last_click_date,
  {_t19('recency_date')} AS recency_date, {_t19('event_email_date')} AS event_email_date,
  event_email_source, email_opt_in AS opt_in, promotions_opt_in AS promotion_opt_in,
  CAST(NULL AS BIGINT) AS individual_key
FROM emailaddresses WHERE email_id IS NOT NULL
"""

ITEM_META_DIMENSION_LOAD_SQL = f"""
SELECT CAST(NULL AS BIGINT) AS item_meta_key, sproductid AS meta_product_id, sname AS meta_name,
  svalue AS meta_value, {_utc_date('tscreated')} AS created_date, {_utc_date('tslastmodified')} AS modified_date
FROM productmeta
"""

SALON_SALES_HEADER_FACT_LOAD_SQL = f"""
SELECT CAST(NULL AS BIGINT) AS salon_sales_header_key, CAST(NULL AS BIGINT) AS salon_persona_key,
  salon_tran_num AS salon_transaction_id, CAST(NULL AS BIGINT) AS salon_transaction_date_key,
  {_t19('salon_tran_date')} AS salon_transaction_date, CAST(NULL AS BIGINT) AS salon_store_key,
  salon_store_num AS salon_store_id
FROM (SELECT DISTINCT salon_tran_num, salon_store_num, customer_id, salon_tran_date FROM salonsaledetail)
"""
