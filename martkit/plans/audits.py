"""Feed audits run before a refresh: referential integrity, duplicate keys, date quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.audit import date_text_profile, duplicate_key_profile, orphan_counts
from martkit.plans.sqltext import valid_text as _valid
from martkit.sources import read_feed

# (feed, column, referenced feed, referenced column) of every checked foreign id.
FOREIGN_IDS = [
    ("saledetail", "recipient_id", "recipients", "recipient_id"),
    ("pointsheader", "fk_recipient_id", "recipients", "recipient_id"),
    ("emailaddresses", "fk_recipient_id", "recipients", "recipient_id"),
    ("emailoptdown", "irecipientid", "recipients", "recipient_id"),
    ("salonsaledetail", "customer_id", "recipients", "recipient_id"),
    ("creditcardpointsheader", "irecipientid", "recipients", "recipient_id"),
    ("saledetail", "item_number_sku", "sku", "item_number"),
    ("pointsdetail", "item_number_sku", "sku", "item_number"),
    ("productmeta", "ssku", "sku", "item_number"),
    ("pointsdetail", "transaction_id", "pointsheader", "transaction_id"),
    ("pointsheader", "fk_saleid", "saledetail", "sale_id"),
]

# Business key of each feed, checked before upserting.
FEED_KEYS = [
    ("saledetail", ["sale_id", "item_number_sku"]),
    ("pointsheader", ["transaction_id"]),
    ("pointsdetail", ["transaction_id", "line_number"]),
    ("loyaltycampaigndata", ["offer_id"]),
    ("emailaddresses", ["email_id"]),
    ("creditcardpointsheader", ["icreditcardtransactionid"]),
    ("salonsaledetail", ["salon_tran_num"]),
    ("productmeta", ["sproductid", "sname"]),
    ("sku", ["item_number"]),
    ("recipients", ["recipient_id"]),
]

# Text date columns of each feed.
DATE_TEXT_COLUMNS = [
    ("saledetail", ["transaction_date", "order_date"]),
    ("pointsheader", ["transaction_date", "last_modified"]),
    ("pointsdetail", ["last_modified"]),
    ("salonsaledetail", ["salon_tran_date"]),
    ("recipients", ["birth_date", "last_purchase_date", "sign_up_date"]),
    ("emailaddresses", ["acquisition_date", "last_open", "last_click", "recency_date", "event_email_date"]),
    ("sku", ["last_modified"]),
    ("loyaltycampaigndata", ["offer_start_date", "offer_end_date"]),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def referential_integrity_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows and distinct ids of each foreign id column that match nothing they refer to."""
    feeds: dict[str, DataFrame] = {}

    def feed(name: str) -> DataFrame:
        if name not in feeds:
            feeds[name] = read_feed(spark, feed_dir, name)
        return feeds[name]

    return _union(
        [
            orphan_counts(feed(t), c, feed(rt), rc, f"{t}.{c}", f"{rt}.{rc}")
            for t, c, rt, rc in FOREIGN_IDS
        ]
    )


def duplicate_key_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per feed: how many business keys repeat with identical rows and with conflicting rows."""
    return _union(
        [duplicate_key_profile(read_feed(spark, feed_dir, t), keys, t) for t, keys in FEED_KEYS]
    )


def feed_date_quality_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """NULL, blank, valid, invalid and offset-carrying values of every text date column."""
    return _union(
        [date_text_profile(read_feed(spark, feed_dir, t), cols, t) for t, cols in DATE_TEXT_COLUMNS]
    )


# Reference SQL (DuckDB, over views named after the feeds) that tests compare the queries with.
def _orphan_sql(t: str, c: str, rt: str, rc: str, text: bool) -> str:
    missing = f"({c} IS NULL OR {c} = '')" if text else f"({c} IS NULL OR {c} = 0)"
    return f"""
SELECT '{t}.{c}' AS "column", '{rt}.{rc}' AS refers_to, COUNT(*) AS rows_checked,
  COUNT(*) FILTER (WHERE {missing}) AS missing_rows,
  COUNT(*) FILTER (WHERE NOT {missing} AND {c} NOT IN (SELECT {rc} FROM {rt} WHERE {rc} IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT {c}) FILTER (WHERE NOT {missing} AND {c} NOT IN (SELECT {rc} FROM {rt} WHERE {rc} IS NOT NULL)) AS orphan_ids
FROM {t}"""


_TEXT_IDS = {("saledetail", "item_number_sku"), ("pointsdetail", "item_number_sku"), ("productmeta", "ssku")}
REFERENTIAL_INTEGRITY_AUDIT_SQL = " UNION ALL ".join(
    _orphan_sql(t, c, rt, rc, (t, c) in _TEXT_IDS) for t, c, rt, rc in FOREIGN_IDS
)


def _duplicate_sql(t: str, keys: list[str]) -> str:
    null = " OR ".join(f"{k} IS NULL" for k in keys)
    k = ", ".join(keys)
    return f"""
SELECT '{t}' AS feed, '{','.join(keys)}' AS key_columns,
  (SELECT COUNT(*) FROM {t}) AS rows_total,
  (SELECT COUNT(*) FROM {t} WHERE {null}) AS null_key_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT {k} FROM {t} WHERE NOT ({null}))) AS keys,
  (SELECT COUNT(*) FROM (SELECT {k} FROM {t} WHERE NOT ({null}) GROUP BY {k}
     HAVING COUNT(*) >= 2 AND COUNT(DISTINCT {t}) = 1)) AS repeated_identical,
  (SELECT COUNT(*) FROM (SELECT {k} FROM {t} WHERE NOT ({null}) GROUP BY {k}
     HAVING COUNT(*) >= 2 AND COUNT(DISTINCT {t}) > 1)) AS repeated_conflicting"""


DUPLICATE_KEY_AUDIT_SQL = " UNION ALL ".join(_duplicate_sql(t, keys) for t, keys in FEED_KEYS)


def _date_sql(t: str, c: str) -> str:
    valid = f"COALESCE({_valid(c)}, FALSE)"
    return f"""
SELECT '{t}.{c}' AS "column",
  COUNT(*) FILTER (WHERE {c} IS NULL) AS null_values,
  COUNT(*) FILTER (WHERE {c} = '') AS blank_values,
  COUNT(*) FILTER (WHERE {valid}) AS valid_values,
  COUNT(*) FILTER (WHERE {c} <> '' AND NOT {valid}) AS invalid_values,
  COUNT(*) FILTER (WHERE {valid} AND regexp_matches({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')) AS offset_values
FROM {t}"""


FEED_DATE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _date_sql(t, c) for t, cols in DATE_TEXT_COLUMNS for c in cols
)
