"""Loyalty points: header, line and store-card facts, plus rollups and key helpers.

Points headers arrive in several versions per transaction; the newest by raw
``last_modified`` text wins, ties broken on the remaining columns in table order.  That choice
is a map-side-combined aggregate (see :mod:`martkit.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import (
    clean_date,
    clean_timestamp,
    derive_flag,
    natural_key,
    null_if_invalid_id,
    parse_timestamp,
    round9,
    to_numeric,
    utc_date,
    valid_numeric_id,
    valid_text_id,
)
from martkit.operators.joins import join_latest
from martkit.operators.ranking import latest_per_key
from martkit.plans.loads import publish_load
from martkit.plans.marts import (
    CREDIT_CARD_POINTS_HEADER_FACT,
    POINTS_DETAIL_FACT,
    POINTS_HEADER_FACT,
    merge_into,
)
from martkit.plans.sqltext import date10 as _d10
from martkit.plans.sqltext import full_ts as _full
from martkit.plans.sqltext import round9 as _r9
from martkit.plans.sqltext import ts19 as _t19
from martkit.plans.sqltext import utc as _utc
from martkit.plans.sqltext import utc_date as _utc_date
from martkit.sources import conform, read_feed

POINTS_AMOUNTS = [
    "receipt_available",
    "receipt_balance",
    "receipt_base",
    "receipt_bonus",
    "receipt_deduction",
    "receipt_redeem",
    "redeem_value",
]


def newest_points_headers(pointsheader: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the greatest raw ``last_modified`` text, NULL lowest;
    ties go to the greatest remaining columns in table order; exact copies count once."""
    return latest_per_key(pointsheader, ["transaction_id"], ["last_modified"])


def map_points_header(newest: DataFrame) -> DataFrame:
    """Maps newest header versions to fact columns: amounts as NUMERIC, the whole
    transaction date text read as a timestamp, the member id as text."""
    staged = newest.select(
        F.col("transaction_id").alias("points_transaction_id"),
        *[to_numeric(a).alias(a) for a in POINTS_AMOUNTS],
        "transaction_number",
        "transaction_status",
        "program_master_id",
        "tier_name",
        parse_timestamp("transaction_date").alias("transaction_datetime"),
        F.col("fk_recipient_id").cast("string").alias("individual_id"),
    )
    return conform(staged, POINTS_HEADER_FACT.schema)


def stage_points_header_fact(pointsheader: DataFrame) -> DataFrame:
    return map_points_header(newest_points_headers(pointsheader))


def resolve_member_key(facts: DataFrame, individuals: DataFrame) -> DataFrame:
    """Sets ``individual_key`` from the fact's text ``individual_id``: the member dimension's
    key, or 0 for a missing, placeholder 0 or unknown member."""
    from martkit.operators.keys import resolve_key

    member = F.when(valid_text_id("individual_id"), F.col("individual_id").try_cast("long"))
    keyed = resolve_key(
        facts.drop("individual_key").withColumn("__member", member),
        individuals, "__member", "recipient_id", "individual_key", "individual_key",
    )
    return keyed.drop("__member")


def resolve_points_header_keys(facts: DataFrame, individuals: DataFrame) -> DataFrame:
    """Member and date keys of points header facts against loaded dimensions.

    ``individuals`` holds ``recipient_id`` and ``individual_key``.  The member is the
    header's ``individual_id`` read as an id; a missing, placeholder 0 or unknown member
    takes key 0, and so does a missing transaction date.
    """
    from martkit.functions import date_key

    keyed = resolve_member_key(facts.drop("transaction_date_key"), individuals)
    return keyed.withColumn("transaction_date_key", date_key(F.to_date("transaction_datetime"), default=0))


def points_header_fact(pointsheader: DataFrame, mart: DataFrame) -> DataFrame:
    """Upserts the newest header versions by ``points_transaction_id``, keeping keys."""
    return merge_into(POINTS_HEADER_FACT, mart, stage_points_header_fact(pointsheader))


def points_header_fact_load(
    spark: SparkSession, feed_dir: str, warehouse: str | None = None, run: str | None = None
) -> DataFrame:
    """Loads the newest version of every points header into the fact."""
    pointsheader = read_feed(spark, feed_dir, "pointsheader")
    return publish_load(spark, POINTS_HEADER_FACT, lambda mart: points_header_fact(pointsheader, mart), warehouse, run)


# Points line keys a refresh may resolve on the lines before staging; NULL otherwise.
POINTS_LINE_KEY_COLUMNS = ["points_header_key", "offering_item_key"]


def resolve_points_line_keys(pointsdetail: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Adds the header and item keys of points lines, 0 when unknown.

    ``headers`` holds ``points_transaction_id`` and ``points_header_key`` (the points header
    fact); ``items`` holds ``item_id`` and ``item_key`` (the item dimension).  The line's SKU
    is matched to the item id as exact text.  Each side is reduced to one key per id first.
    """
    from martkit.operators.keys import resolve_key

    keyed = resolve_key(
        pointsdetail, headers, "transaction_id", "points_transaction_id", "points_header_key", "points_header_key"
    )
    return resolve_key(keyed, items, "item_number_sku", "item_id", "item_key", "offering_item_key")


def stage_points_detail_fact(pointsdetail: DataFrame, pointsheader: DataFrame) -> DataFrame:
    """One fact row per points line (not deduplicated), linked to the sale id of the
    newest version of its header.  Keys listed in ``POINTS_LINE_KEY_COLUMNS`` are taken
    from the lines when they were resolved there."""
    lines = join_latest(
        pointsdetail, pointsheader, "transaction_id", "transaction_id", ["last_modified"], ["fk_saleid"]
    ).withColumnRenamed("fk_saleid", "sales_header_key")
    resolved = [c for c in POINTS_LINE_KEY_COLUMNS if c in pointsdetail.columns]
    staged = lines.select(
        *resolved,
        F.col("transaction_id").alias("points_transaction_id"),
        "line_number",
        "return_flag",
        round9("base_point_amount").alias("base_point_amount"),
        round9("bonus_point_amount").alias("bonus_point_amount"),
        clean_timestamp("last_modified").alias("last_modified_date"),
        "sales_header_key",
    )
    return conform(staged, POINTS_DETAIL_FACT.schema)


def points_detail_fact(pointsdetail: DataFrame, pointsheader: DataFrame, mart: DataFrame) -> DataFrame:
    return merge_into(POINTS_DETAIL_FACT, mart, stage_points_detail_fact(pointsdetail, pointsheader))


def points_detail_fact_load(
    spark: SparkSession, feed_dir: str, warehouse: str | None = None, run: str | None = None
) -> DataFrame:
    """Loads the points lines into the fact."""
    pointsdetail = read_feed(spark, feed_dir, "pointsdetail")
    pointsheader = read_feed(spark, feed_dir, "pointsheader")
    return publish_load(spark, POINTS_DETAIL_FACT, lambda mart: points_detail_fact(pointsdetail, pointsheader, mart), warehouse, run)


# Store-card feed column -> fact column, bound by name.
CARD_POINTS_COLUMNS = {
    "icreditcardtransactionid": "credit_card_transaction_id",
    "dreceiptbase": "receipt_base",
    "dreceiptbonus": "receipt_bonus",
    "dreceiptdeduction": "receipt_deduction",
    "dreceiptgross": "receipt_gross",
    "dreceiptnet": "receipt_net",
    "dsettlementamount": "settlement_amount",
    "iregid": "register_id",
    "itrannum": "transaction_number",
    "itransactionid": "transaction_id",
    "screditcardtype": "credit_card_type",
    "smerchantname": "merchant_name",
    "sordernum": "web_order_number",
    "sprogrammasterid": "program_master_id",
    "stiername": "tier_name",
    "stransactionstatus": "transaction_status",
    "tscreated": "created_timestamp",
    "tslastmodified": "last_modified_timestamp",
    "smerchantnumber": "merchant_number",
    "smerchantcategory": "merchant_category",
    "sdescriptioncode": "description_code",
    "sstorenum": "store_id",
}


def stage_credit_card_points_header_fact(cardpoints: DataFrame) -> DataFrame:
    """Drops rows whose card transaction id is NULL or 0 and maps columns by name."""
    staged = cardpoints.where(valid_numeric_id("icreditcardtransactionid")).select(
        *[F.col(src).alias(dst) for src, dst in CARD_POINTS_COLUMNS.items()],
        utc_date("tstrandate").alias("transaction_date"),
        F.col("irecipientid").cast("string").alias("individual_id"),
    )
    return conform(staged, CREDIT_CARD_POINTS_HEADER_FACT.schema)


def credit_card_points_header_fact(cardpoints: DataFrame, mart: DataFrame) -> DataFrame:
    return merge_into(
        CREDIT_CARD_POINTS_HEADER_FACT, mart, stage_credit_card_points_header_fact(cardpoints)
    )


def credit_card_points_header_fact_load(
    spark: SparkSession, feed_dir: str, warehouse: str | None = None, run: str | None = None
) -> DataFrame:
    """Loads the points of store-card transactions into the fact."""
    creditcardpointsheader = read_feed(spark, feed_dir, "creditcardpointsheader")
    return publish_load(spark, CREDIT_CARD_POINTS_HEADER_FACT, lambda mart: credit_card_points_header_fact(creditcardpointsheader, mart), warehouse, run)


ROLLUP_KEYS = [
    "fk_saleid",
    "customer_id",
    "transaction_number",
    "transaction_status",
    "program_master_id",
    "tier_name",
]


def rollup_points(pointsheader: DataFrame) -> DataFrame:
    """Sums the newest headers per sale, account, receipt, status, program and tier.

    NULL is a group value of its own and text compares exactly.  Sums ignore NULLs and are
    NULL only when every input is NULL.
    """
    newest = newest_points_headers(pointsheader)
    return newest.groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("transactions"), *[F.sum(a).alias(a) for a in POINTS_AMOUNTS]
    )


def points_rollup(spark: SparkSession, feed_dir: str) -> DataFrame:
    return rollup_points(read_feed(spark, feed_dir, "pointsheader"))


def match_header_lines(pointsheader: DataFrame, pointsdetail: DataFrame) -> DataFrame:
    """Per distinct header transaction: whether valid points lines exist, and how many.

    Lines are counted per transaction first (map-side combined), then joined to the
    distinct header ids, so neither side multiplies.
    """
    counts = (
        pointsdetail.where(valid_numeric_id("transaction_id"))
        .groupBy(F.col("transaction_id").alias("__tid"))
        .agg(F.count(F.lit(1)).alias("__lines"))
    )
    headers = pointsheader.select("transaction_id").distinct()
    joined = headers.join(counts, headers["transaction_id"] == counts["__tid"], "left")
    lines = F.coalesce(F.col("__lines"), F.lit(0)).cast("long")
    return joined.select(
        "transaction_id", derive_flag(lines > 0).alias("has_lines"), lines.alias("line_count")
    )


def points_header_line_match(spark: SparkSession, feed_dir: str) -> DataFrame:
    return match_header_lines(read_feed(spark, feed_dir, "pointsheader"), read_feed(spark, feed_dir, "pointsdetail"))


# Prefixes of the text natural keys.
SALES_HEADER_NK_PREFIX = "SALES INTERACTIONS-SALES HEADER-"
LOYALTY_ACCOUNT_NK_PREFIX = "CUSTOMER-LOYALTY-ACCOUNT-"
CALENDAR_DATE_NK_PREFIX = "CALENDAR-DATE-"


def points_header_natural_keys(pointsheader: DataFrame) -> DataFrame:
    newest = newest_points_headers(pointsheader)
    day = F.date_format(clean_date("transaction_date"), "yyyy-MM-dd")
    return newest.select(
        "transaction_id",
        natural_key(SALES_HEADER_NK_PREFIX, "fk_saleid").alias("sales_header_nk"),
        natural_key(LOYALTY_ACCOUNT_NK_PREFIX, "customer_id").alias("loyalty_persona_nk"),
        natural_key(CALENDAR_DATE_NK_PREFIX, day, null_gives_prefix=False).alias("transaction_date_nk"),
    )


def points_natural_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    return points_header_natural_keys(read_feed(spark, feed_dir, "pointsheader"))


def clean_points_individual_ids(pointsheader: DataFrame) -> DataFrame:
    newest = newest_points_headers(pointsheader)
    return newest.select("transaction_id", null_if_invalid_id("fk_recipient_id").alias("individual_id"))


def points_individual_id_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    return clean_points_individual_ids(read_feed(spark, feed_dir, "pointsheader"))


# Reference SQL (DuckDB, over views named after the feeds) that tests compare the queries with.
_HEADER_TIES = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "transaction_number", "transaction_status", "fk_saleid", "fk_recipient_id", "customer_id",
        "receipt_available", "receipt_balance", "receipt_base", "receipt_bonus", "receipt_deduction",
        "receipt_redeem", "redeem_value", "program_master_id", "tier_name", "transaction_date",
    ]
)
NEWEST_POINTS_HEADERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id ORDER BY last_modified DESC NULLS LAST, {_HEADER_TIES}) AS rn
  FROM pointsheader) WHERE rn = 1
"""

POINTS_HEADER_FACT_LOAD_SQL = f"""
SELECT CAST(NULL AS BIGINT) AS points_header_key, CAST(NULL AS BIGINT) AS sales_header_key,
  transaction_id AS points_transaction_id, CAST(NULL AS BIGINT) AS loyalty_persona_key,
  CAST(receipt_available AS DECIMAL(38,9)) AS receipt_available,
  CAST(receipt_balance AS DECIMAL(38,9)) AS receipt_balance,
  CAST(receipt_base AS DECIMAL(38,9)) AS receipt_base,
  CAST(receipt_bonus AS DECIMAL(38,9)) AS receipt_bonus,
  CAST(receipt_deduction AS DECIMAL(38,9)) AS receipt_deduction,
  CAST(receipt_redeem AS DECIMAL(38,9)) AS receipt_redeem,
  CAST(redeem_value AS DECIMAL(38,9)) AS redeem_value,
  CAST(NULL AS BIGINT) AS transaction_date_key, transaction_number, transaction_status,
  program_master_id, tier_name, {_full('transaction_date')} AS transaction_datetime,
  CAST(NULL AS BIGINT) AS individual_key, CAST(fk_recipient_id AS VARCHAR) AS individual_id
FROM ({NEWEST_POINTS_HEADERS_SQL})
"""

POINTS_DETAIL_FACT_LOAD_SQL = f"""
SELECT CAST(NULL AS BIGINT) AS points_header_key, CAST(NULL AS BIGINT) AS points_detail_key,
  d.transaction_id AS points_transaction_id, d.line_number, d.return_flag,
  CAST(NULL AS BIGINT) AS offering_item_key,
  {_r9('d.base_point_amount')} AS base_point_amount, {_r9('d.bonus_point_amount')} AS bonus_point_amount,
  CAST(NULL AS BIGINT) AS subclass_key, {_t19('d.last_modified')} AS last_modified_date,
  CAST(NULL AS TIMESTAMP) AS transaction_datetime, h.fk_saleid AS sales_header_key
FROM pointsdetail d LEFT JOIN ({NEWEST_POINTS_HEADERS_SQL}) h ON d.transaction_id = h.transaction_id
"""

CREDIT_CARD_POINTS_HEADER_FACT_LOAD_SQL = f"""
SELECT CAST(NULL AS BIGINT) AS credit_card_points_header_key, dreceiptbase AS receipt_base,
  dreceiptbonus AS receipt_bonus, dreceiptdeduction AS receipt_deduction, dreceiptgross AS receipt_gross,
  dreceiptnet AS receipt_net, dsettlementamount AS settlement_amount,
  CAST(NULL AS BIGINT) AS loyalty_account_key, CAST(NULL AS BIGINT) AS individual_key,
  iregid AS register_id, CAST(NULL AS BIGINT) AS sales_header_key, itrannum AS transaction_number,
  itransactionid AS transaction_id, screditcardtype AS credit_card_type, smerchantname AS merchant_name,
  sordernum AS web_order_number, sprogrammasterid AS program_master_id, CAST(NULL AS BIGINT) AS store_key,
  stiername AS tier_name, stransactionstatus AS transaction_status,
  {_utc('tscreated')} AS created_timestamp, {_utc('tslastmodified')} AS last_modified_timestamp,
  {_utc_date('tstrandate')} AS transaction_date, CAST(irecipientid AS VARCHAR) AS individual_id,
  smerchantnumber AS merchant_number, smerchantcategory AS merchant_category,
  sdescriptioncode AS description_code, sstorenum AS store_id,
  icreditcardtransactionid AS credit_card_transaction_id
FROM creditcardpointsheader
WHERE icreditcardtransactionid IS NOT NULL AND icreditcardtransactionid <> 0
"""

POINTS_ROLLUP_SQL = f"""
SELECT fk_saleid, customer_id, transaction_number, transaction_status, program_master_id, tier_name,
  COUNT(*) AS transactions, SUM(receipt_available) AS receipt_available,
  SUM(receipt_balance) AS receipt_balance, SUM(receipt_base) AS receipt_base,
  SUM(receipt_bonus) AS receipt_bonus, SUM(receipt_deduction) AS receipt_deduction,
  SUM(receipt_redeem) AS receipt_redeem, SUM(redeem_value) AS redeem_value
FROM ({NEWEST_POINTS_HEADERS_SQL})
GROUP BY fk_saleid, customer_id, transaction_number, transaction_status, program_master_id, tier_name
"""

POINTS_HEADER_LINE_MATCH_SQL = """
SELECT h.transaction_id,
  EXISTS (SELECT 1 FROM pointsdetail d WHERE d.transaction_id = h.transaction_id AND d.transaction_id <> 0)
    AS has_lines,
  (SELECT COUNT(*) FROM pointsdetail d WHERE d.transaction_id = h.transaction_id AND d.transaction_id <> 0)
    AS line_count
FROM (SELECT DISTINCT transaction_id FROM pointsheader) h
"""

POINTS_NATURAL_KEYS_SQL = f"""
SELECT transaction_id,
  'SALES INTERACTIONS-SALES HEADER-' || COALESCE(CAST(fk_saleid AS VARCHAR), '') AS sales_header_nk,
  'CUSTOMER-LOYALTY-ACCOUNT-' || COALESCE(CAST(customer_id AS VARCHAR), '') AS loyalty_persona_nk,
  'CALENDAR-DATE-' || strftime({_d10('transaction_date')}, '%Y-%m-%d') AS transaction_date_nk
FROM ({NEWEST_POINTS_HEADERS_SQL})
"""

POINTS_INDIVIDUAL_ID_CLEAN_SQL = f"""
SELECT transaction_id,
  CASE WHEN COALESCE(CAST(fk_recipient_id AS VARCHAR), '') IN ('', '0') THEN NULL
       ELSE CAST(fk_recipient_id AS VARCHAR) END AS individual_id
FROM ({NEWEST_POINTS_HEADERS_SQL})
"""
