"""Each query against its reference SQL at the 0.01 scale."""

from __future__ import annotations

import os

import pytest

from martkit.plans import audits, dimensions, households, individuals, items, offers, points, reports, sales, shopping
from martkit.streaming import jobs as streams
from tests.oracle import assert_same_rows, duck

CASES = [
    ("sales_return_fact_load", sales.sales_return_fact_load, sales.SALES_RETURN_FACT_LOAD_SQL),
    ("sale_line_quarantine", sales.sale_line_quarantine, sales.SALE_LINE_QUARANTINE_SQL),
    ("sales_member_flag", sales.sales_member_flag, sales.SALES_MEMBER_FLAG_SQL),
    ("points_header_fact_load", points.points_header_fact_load, points.POINTS_HEADER_FACT_LOAD_SQL),
    ("points_detail_fact_load", points.points_detail_fact_load, points.POINTS_DETAIL_FACT_LOAD_SQL),
    (
        "credit_card_points_header_fact_load",
        points.credit_card_points_header_fact_load,
        points.CREDIT_CARD_POINTS_HEADER_FACT_LOAD_SQL,
    ),
    ("points_rollup", points.points_rollup, points.POINTS_ROLLUP_SQL),
    ("points_header_line_match", points.points_header_line_match, points.POINTS_HEADER_LINE_MATCH_SQL),
    ("points_natural_keys", points.points_natural_keys, points.POINTS_NATURAL_KEYS_SQL),
    ("points_individual_id_clean", points.points_individual_id_clean, points.POINTS_INDIVIDUAL_ID_CLEAN_SQL),
    (
        "loyalty_offer_dimension_load",
        dimensions.loyalty_offer_dimension_load,
        dimensions.LOYALTY_OFFER_DIMENSION_LOAD_SQL,
    ),
    (
        "email_address_dimension_load",
        dimensions.email_address_dimension_load,
        dimensions.EMAIL_ADDRESS_DIMENSION_LOAD_SQL,
    ),
    ("item_meta_dimension_load", dimensions.item_meta_dimension_load, dimensions.ITEM_META_DIMENSION_LOAD_SQL),
    (
        "salon_sales_header_fact_load",
        dimensions.salon_sales_header_fact_load,
        dimensions.SALON_SALES_HEADER_FACT_LOAD_SQL,
    ),
    ("item_hierarchy_flatten", items.item_hierarchy_flatten, items.ITEM_HIERARCHY_FLATTEN_SQL),
    ("item_subclass_backfill", items.item_subclass_backfill, items.ITEM_SUBCLASS_BACKFILL_SQL),
    ("item_color_attribute", items.item_color_attribute, items.ITEM_COLOR_ATTRIBUTE_SQL),
    ("item_hierarchy_enrichment", items.item_hierarchy_enrichment, items.ITEM_HIERARCHY_ENRICHMENT_SQL),
    (
        "salon_service_name_preferred",
        items.salon_service_name_preferred,
        items.SALON_SERVICE_NAME_PREFERRED_SQL,
    ),
    ("hierarchy_integrity_check", items.hierarchy_integrity_check, items.HIERARCHY_INTEGRITY_CHECK_SQL),
    (
        "latest_consent_per_type",
        individuals.latest_consent_per_type,
        individuals.LATEST_CONSENT_PER_TYPE_SQL,
    ),
    ("consent_pivot_latest", individuals.consent_pivot_latest, individuals.CONSENT_PIVOT_LATEST_SQL),
    ("recipient_profile_clean", individuals.recipient_profile_clean, individuals.RECIPIENT_PROFILE_CLEAN_SQL),
    (
        "referential_integrity_audit",
        audits.referential_integrity_audit,
        audits.REFERENTIAL_INTEGRITY_AUDIT_SQL,
    ),
    ("duplicate_key_audit", audits.duplicate_key_audit, audits.DUPLICATE_KEY_AUDIT_SQL),
    ("feed_date_quality_report", audits.feed_date_quality_report, audits.FEED_DATE_QUALITY_REPORT_SQL),
    (
        "recipient_phone_survivorship",
        individuals.recipient_phone_survivorship,
        individuals.RECIPIENT_PHONE_SURVIVORSHIP_SQL,
    ),
    (
        "fiscal_division_sales_report",
        reports.fiscal_division_sales_report,
        reports.FISCAL_DIVISION_SALES_REPORT_SQL,
    ),
    ("member_activity_summary", reports.member_activity_summary, reports.MEMBER_ACTIVITY_SUMMARY_SQL),
    ("comparable_store_sales", shopping.comparable_store_sales, shopping.COMPARABLE_STORE_SALES_SQL),
    ("return_purchase_match", shopping.return_purchase_match, shopping.RETURN_PURCHASE_MATCH_SQL),
    ("item_pair_affinity", shopping.item_pair_affinity, shopping.ITEM_PAIR_AFFINITY_SQL),
    ("offer_performance_report", offers.offer_performance_report, offers.OFFER_PERFORMANCE_REPORT_SQL),
    ("household_clusters", households.household_clusters, households.HOUSEHOLD_CLUSTERS_SQL),
    ("points_header_stream_latest", streams.points_header_stream_latest, streams.POINTS_HEADER_STREAM_LATEST_SQL),
    ("consent_stream_latest", streams.consent_stream_latest, individuals.LATEST_CONSENT_PER_TYPE_SQL),
    ("recipient_orphan_stream", streams.recipient_orphan_stream, streams.RECIPIENT_ORPHAN_STREAM_SQL),
    ("points_rollup_stream", streams.points_rollup_stream, streams.POINTS_ROLLUP_STREAM_SQL),
    ("sales_return_fact_stream", streams.sales_return_fact_stream, sales.SALES_RETURN_FACT_LOAD_SQL),
]


@pytest.fixture(scope="module")
def con(sf_mid):
    return duck(sf_mid)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, sf_mid, con, name, query, sql):
    assert_same_rows(query(spark, sf_mid), con, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name, query, sql):
    """The same check on the small tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables beside the scale folders")
    assert_same_rows(query(spark, odd), duck(odd), sql)


ORPHAN_CASES = [
    ("item_orphan_log", items.item_orphan_log, items.ITEM_ORPHAN_IDS_SQL, "item_id"),
    ("recipient_orphan_log", individuals.recipient_orphan_log, individuals.RECIPIENT_ORPHAN_IDS_SQL, "recipient_id"),
]


@pytest.mark.parametrize("name,query,sql,id_col", ORPHAN_CASES, ids=[c[0] for c in ORPHAN_CASES])
def test_orphan_logs_match_reference_ids_and_share_one_load_time(spark, sf_mid, con, name, query, sql, id_col):
    result = query(spark, sf_mid)
    assert_same_rows(result.select(id_col), con, sql, [id_col])
    stamps = {r[0] for r in result.select("load_date").distinct().collect()}
    assert len(stamps) == 1 and None not in stamps
