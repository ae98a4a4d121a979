"""The whole warehouse refresh, in dependency order.

1. Feed audits (referential integrity, duplicate keys, date quality) are written as tables.
2. Dimensions load (each upserted batch holds one row per business key, the newest): offers, e-mail addresses, item attributes, items (the previous item
   dimension is the prior for tree fallbacks), members (e-mail touchpoint keys from the
   fresh e-mail dimension, deletion flags from the current member list), subclasses, stores
   (inferred from the facts that name them) and, when their feeds are given, dates and
   store-card accounts.  New rows get surrogate keys from a stored highest key per table.
3. Facts load and resolve the keys of the dimensions and facts loaded before them: sales
   lines take item, subclass, store, member, date and member-flag keys and set aside a
   quarantine of problem lines; points headers take member and date keys, store-card points
   member and store keys, salon tickets member, date and store keys, and points lines header
   and item keys.
4. Orphan logs: the item log keeps one entry per run and item, the member log is replaced.
5. A key coverage audit counts, per fact key, rows resolved, on the unknown member, missing.

Every mart rewrite goes through :func:`martkit.sources.publish_with_backup` with the run's
suffix, so a stopped refresh is rerun with the same suffix and reuses completed backups.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import clean_date, date_key, null_if_invalid_id
from martkit.functions import valid_numeric_id
from martkit.operators.audit import key_coverage
from martkit.operators.guards import check_dates, watch_dates
from martkit.operators.keys import lookup_valid_only, resolve_key
from martkit.plans import audits, calendar, card_accounts, dimensions, individuals, items, points, sales, stores
from martkit.plans.marts import (
    CREDIT_CARD_ACCOUNT_DIMENSION,
    CREDIT_CARD_POINTS_HEADER_FACT,
    DATE_DIMENSION,
    EMAIL_ADDRESS_DIMENSION,
    INDIVIDUAL_DIMENSION,
    ITEM_DIMENSION,
    ITEM_META_DIMENSION,
    LOYALTY_OFFER_DIMENSION,
    POINTS_DETAIL_FACT,
    POINTS_HEADER_FACT,
    SALES_RETURN_FACT,
    SALON_SALES_HEADER_FACT,
    STORE_DIMENSION,
    SUBCLASS_DIMENSION,
    MartSpec,
    collapse_stage,
    merge_into,
    null_key,
)
from martkit.sources import (
    Buckets,
    buckets_of,
    log_run,
    new_run_suffix,
    publish_with_backup,
    read_feed,
    read_optional_feed,
    read_table,
    reload_table,
    snapshot_table,
)
from martkit.session import checkpoint_dir
from martkit.sources.feeds import feed_path, path_exists
from martkit.sources.key_register import KeyRange, number_new_rows
from martkit.sources.tables import table_path


def publish_keyed(
    spark: SparkSession,
    warehouse: str,
    spec: MartSpec,
    build: Callable[[DataFrame], DataFrame],
    run: str,
    buckets: Buckets | None = None,
) -> tuple[DataFrame, KeyRange]:
    """Publishes the mart that ``build`` makes of its backup, and gives rows without a key the next keys.

    Only new rows are numbered, from the table's stored highest key.  Repeating the run leaves
    the same keys and the same register.  Returns the mart and the keys that the run took.
    """
    taken: list[KeyRange] = []

    def keyed(base: DataFrame) -> DataFrame:
        def largest() -> int | None:
            return base.agg(F.max(spec.surrogate)).first()[0]

        mart, found = number_new_rows(build(base), warehouse, spec.name, spec.surrogate, list(spec.keys), run, largest, buckets)
        taken.append(found)
        return mart

    return publish_with_backup(spark, warehouse, spec.name, keyed, run, spec.schema, buckets), taken[0]


# Two stores can share a ticket number, so the refresh tells salon tickets apart by store too.
SALON_TICKETS = replace(SALON_SALES_HEADER_FACT, keys=("salon_transaction_id", "salon_store_id"))

# What tells rows without a full business key apart; other marts use the key's own columns.
OWN_COLUMNS = {SALES_RETURN_FACT.name: ("transaction_id", "sku_number")}


def merge_again(spec: MartSpec, base: DataFrame, stage: DataFrame) -> DataFrame:
    """Merges a batch into a mart so that bringing the same batch again adds nothing.

    A merge never matches rows without a full key, so those that the batch brings again are
    dropped from the mart; here NULL equals NULL.  They are handled apart from the others, which
    stay in the buckets that they were read from.
    """
    merged = merge_into(spec, base.where(~null_key(spec)), stage)
    if spec.merge == "upsert_drop_null_keys":
        return merged
    own = OWN_COLUMNS.get(spec.name, spec.keys)
    again = stage.where(null_key(spec)).select(*[F.col(c).alias(f"__again_{c}") for c in own]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__again_{c}")) for c in own])
    return merged.unionByName(base.where(null_key(spec)).join(again, same, "left_anti"))


def _publish(
    spark,
    warehouse,
    spec: MartSpec,
    stage_for,
    suffix,
    finish: Callable[[DataFrame], DataFrame] = lambda mart: mart,
    check: Callable[[], object] = lambda: None,
    bucket_count: int | None = None,
) -> DataFrame:
    """Publishes one mart: merge the staged batch into the backed-up mart, finish and key it.

    A mart that does not exist yet is backed up as an empty table of its declared schema.
    A merge reads its staged batch several times (matched rows, the anti-join, new rows to
    number), so the batch is kept for the publish; lost cached blocks are recomputed from the
    same deterministic plan.  ``check`` runs once the batch is there and before the mart changes.

    A mart that is bucketed stays so; another becomes so with ``bucket_count``.  Only the batch is
    then dealt to the buckets, and the mart is merged where it lies.
    """
    checkpoint_dir(spark)
    buckets = buckets_of(spark, snapshot_table(spark, warehouse, spec.name, suffix, spec.schema))
    if buckets is None and bucket_count:
        buckets = Buckets(spec.keys, bucket_count)
    kept: list[DataFrame] = []

    def build(base: DataFrame) -> DataFrame:
        stage = collapse_stage(spec, stage_for(base))
        stage = (buckets.deal(stage) if buckets else stage).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(stage)
        stage.count()
        check()
        return finish(merge_again(spec, base, stage))

    try:
        if spec.surrogate:
            return publish_keyed(spark, warehouse, spec, build, suffix, buckets)[0]
        return publish_with_backup(spark, warehouse, spec.name, build, suffix, spec.schema, buckets)
    finally:
        for stage in kept:
            stage.unpersist()


def refresh_star_schema(
    spark: SparkSession,
    feed_dir: str,
    warehouse: str,
    suffix: str | None = None,
    run_ts=None,
    calendar_feeds: tuple[DataFrame, DataFrame, DataFrame] | None = None,
    card_account_feed: DataFrame | None = None,
    current_member_ids: DataFrame | None = None,
    most_lost_dates: float | None = None,
    bucket_count: int | None = None,
) -> DataFrame:
    """Refreshes every warehouse table from the feeds and returns each table's row count.

    ``calendar_feeds`` is ``(days, holidays, fiscal_weeks)``; ``card_account_feed`` the
    store-card account feed; ``current_member_ids`` the list whose absentees are flagged
    deleted.  Each defaults to the like-named feed in ``feed_dir`` when it is on file.

    Date texts that are no dates become NULL.  With ``most_lost_dates`` a load of offers, e-mail
    addresses, points headers or salon tickets stops before it publishes when that happens to
    more than this share of one column's texts.

    ``bucket_count`` buckets the marts by their business keys, each into that many files; marts that
    are bucketed already stay as they are.  A later refresh then shuffles its batches and not the
    marts.  Choose it so that a file of the largest mart holds some hundred megabytes.
    """
    suffix = suffix or new_run_suffix()
    publish = partial(_publish, bucket_count=bucket_count)

    def feed(name: str) -> DataFrame:
        return read_feed(spark, feed_dir, name)

    def watched(name: str) -> tuple[DataFrame, Callable[[], object]]:
        """A feed, and the check of the dates it lost."""
        if most_lost_dates is None:
            return feed(name), lambda: None
        seen, watch = watch_dates(feed(name), dict(audits.DATE_TEXT_COLUMNS)[name])
        return seen, lambda: check_dates(watch, most_lost_dates)

    # 1. Audits.
    reload_table(audits.referential_integrity_audit(spark, feed_dir), warehouse, "referential_integrity_audit")
    reload_table(audits.duplicate_key_audit(spark, feed_dir), warehouse, "duplicate_key_audit")
    reload_table(audits.feed_date_quality_report(spark, feed_dir), warehouse, "feed_date_quality_report")

    # 2. Dimensions.
    offers, check = watched("loyaltycampaigndata")
    publish(spark, warehouse, LOYALTY_OFFER_DIMENSION,
             lambda base: dimensions.stage_loyalty_offer_dimension(offers), suffix, check=check)
    emails, check = watched("emailaddresses")
    email_dim = publish(spark, warehouse, EMAIL_ADDRESS_DIMENSION,
                         lambda base: dimensions.stage_email_address_dimension(emails), suffix, check=check)
    publish(spark, warehouse, ITEM_META_DIMENSION,
             lambda base: dimensions.stage_item_meta_dimension(feed("productmeta")), suffix)
    publish(
        spark, warehouse, ITEM_DIMENSION,
        lambda base: items.stage_item_dimension(
            feed("sku"), feed("saledetail"), feed("pointsdetail"), feed("salonsaledetail"),
            feed("productmeta"), feed("merchhierarchy"), prior=base,
            salonservice=read_optional_feed(spark, feed_dir, "salonservice"),
            brandmapping=read_optional_feed(spark, feed_dir, "brandmapping"),
            service_categories=read_optional_feed(spark, feed_dir, "salon_service_category_dimension"),
        ),
        suffix,
    )
    if current_member_ids is None and path_exists(spark, feed_path(feed_dir, "recipients_del")):
        current_member_ids = feed("recipients_del")
    individual_dim = publish(
        spark, warehouse, INDIVIDUAL_DIMENSION,
        lambda base: individuals.stage_individual_dimension(
            feed("recipients"), feed("emailoptdown"),
            individuals.phone_sources(spark, feed_dir), individuals.gender_sources(spark, feed_dir),
            email_dimension=email_dim, emails=feed("emailaddresses"),
        ),
        suffix,
        # Members who left the list are flagged whether or not the batch brings them again.
        finish=lambda mart: mart
        if current_member_ids is None
        else individuals.flag_absent_members(mart, current_member_ids),
    )
    if calendar_feeds is None and all(
        path_exists(spark, feed_path(feed_dir, n)) for n in ("dw_date", "holiday_calendar", "fiscalweek")
    ):
        calendar_feeds = (feed("dw_date"), feed("holiday_calendar"), feed("fiscalweek"))
    if calendar_feeds is not None:
        publish(spark, warehouse, DATE_DIMENSION,
                 lambda base: calendar.stage_date_dimension(*calendar_feeds), suffix)
    if card_account_feed is None and path_exists(spark, feed_path(feed_dir, "creditcardcustomer")):
        card_account_feed = feed("creditcardcustomer")
    if card_account_feed is not None:
        publish(spark, warehouse, CREDIT_CARD_ACCOUNT_DIMENSION,
                 lambda base: card_accounts.stage_credit_card_account_dimension(card_account_feed), suffix)

    subclass_dim = publish(spark, warehouse, SUBCLASS_DIMENSION,
                            lambda base: stores.stage_subclass_dimension(feed("merchhierarchy")), suffix)
    store_dim = publish(
        spark, warehouse, STORE_DIMENSION,
        lambda base: stores.stage_store_dimension(
            feed("saledetail"), feed("creditcardpointsheader"), feed("salonsaledetail")), suffix)

    # 3. Facts, resolving the dimensions loaded above.
    lines = feed("saledetail")
    members = individual_dim.select(
        F.col("individual_id").try_cast("long").alias("recipient_id"), "individual_key"
    )
    items_by_id = stores.item_keys(read_table(spark, warehouse, ITEM_DIMENSION.name), subclass_dim)
    keyed = stores.resolve_item_store_keys(lines, items_by_id, store_dim)
    keyed = _resolve_sale_line_keys(keyed, members, feed("recipients"))
    publish(
        spark, warehouse, SALES_RETURN_FACT,
        lambda base: sales.stage_sales_return_fact(keyed).withColumn("order_date_key", date_key("order_date")), suffix)
    reload_table(sales.quarantine_sale_lines(lines), warehouse, "sale_line_quarantine")
    headers, check = watched("pointsheader")
    publish(
        spark, warehouse, POINTS_HEADER_FACT,
        lambda base: points.resolve_points_header_keys(points.stage_points_header_fact(headers), members),
        suffix, check=check,
    )
    header_keys = read_table(spark, warehouse, POINTS_HEADER_FACT.name).select(
        "points_transaction_id", "points_header_key"
    )
    item_keys = read_table(spark, warehouse, ITEM_DIMENSION.name).select("item_id", "item_key")
    keyed_lines = points.resolve_points_line_keys(feed("pointsdetail"), header_keys, item_keys)
    publish(spark, warehouse, POINTS_DETAIL_FACT,
             lambda base: points.stage_points_detail_fact(keyed_lines, feed("pointsheader")), suffix)
    publish(
        spark, warehouse, CREDIT_CARD_POINTS_HEADER_FACT,
        lambda base: resolve_key(
            points.resolve_member_key(
                points.stage_credit_card_points_header_fact(feed("creditcardpointsheader")), members
            ).drop("store_key"),
            store_dim, "store_id", "store_id", "store_key", "store_key",
        ),
        suffix,
    )
    salon_lines, check = watched("salonsaledetail")
    publish(spark, warehouse, SALON_TICKETS,
             lambda base: resolve_key(
                 dimensions.stage_salon_tickets(
                     dimensions.resolve_salon_keys(dimensions.salon_tickets(salon_lines), members)
                 ).drop("salon_store_key"),
                 store_dim, "salon_store_id", "store_id", "store_key", "salon_store_key"), suffix, check=check)

    # 4. Orphan logs.
    log_run(
        items.item_orphans(feed("saledetail"), feed("pointsdetail"), feed("salonsaledetail"),
                           feed("productmeta"), feed("sku"), run_ts),
        warehouse, "item_orphan_log", suffix,
    )
    reload_table(
        individuals.recipient_orphans(feed("saledetail"), feed("pointsheader"), feed("creditcardpointsheader"),
                                      feed("emailoptdown"), feed("emailaddresses"), feed("recipients"), run_ts),
        warehouse, "recipient_orphan_log",
    )
    # 5. How joinable the facts are: resolved, unknown-member and missing keys.
    reload_table(fact_key_coverage(spark, warehouse), warehouse, "fact_key_coverage")
    return table_counts(spark, warehouse, current_tables(calendar_feeds is not None, card_account_feed is not None))


# (fact, key column, table the key points to, that table's key) of every key the refresh resolves.
RESOLVED_FACT_KEYS = [
    (SALES_RETURN_FACT.name, "individual_key", INDIVIDUAL_DIMENSION.name, "individual_key"),
    (SALES_RETURN_FACT.name, "offering_item_key", ITEM_DIMENSION.name, "item_key"),
    (SALES_RETURN_FACT.name, "subclass_key", SUBCLASS_DIMENSION.name, "subclass_key"),
    (SALES_RETURN_FACT.name, "store_key", STORE_DIMENSION.name, "store_key"),
    (SALES_RETURN_FACT.name, "transaction_date_key", DATE_DIMENSION.name, "date_key"),
    (SALES_RETURN_FACT.name, "order_date_key", DATE_DIMENSION.name, "date_key"),
    (POINTS_HEADER_FACT.name, "individual_key", INDIVIDUAL_DIMENSION.name, "individual_key"),
    (POINTS_HEADER_FACT.name, "transaction_date_key", DATE_DIMENSION.name, "date_key"),
    (POINTS_DETAIL_FACT.name, "points_header_key", POINTS_HEADER_FACT.name, "points_header_key"),
    (POINTS_DETAIL_FACT.name, "offering_item_key", ITEM_DIMENSION.name, "item_key"),
    (CREDIT_CARD_POINTS_HEADER_FACT.name, "individual_key", INDIVIDUAL_DIMENSION.name, "individual_key"),
    (CREDIT_CARD_POINTS_HEADER_FACT.name, "store_key", STORE_DIMENSION.name, "store_key"),
    (SALON_SALES_HEADER_FACT.name, "salon_store_key", STORE_DIMENSION.name, "store_key"),
    (SALON_SALES_HEADER_FACT.name, "salon_persona_key", INDIVIDUAL_DIMENSION.name, "individual_key"),
    (SALON_SALES_HEADER_FACT.name, "salon_transaction_date_key", DATE_DIMENSION.name, "date_key"),
]


def fact_key_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per fact and resolved key column: rows whose key is in its dimension, and the others.

    Keys of a dimension that was never loaded count as having none.
    """
    def dimension(name: str, key: str) -> DataFrame | None:
        return read_table(spark, warehouse, name).select(key) if path_exists(spark, table_path(warehouse, name)) else None

    return reduce(
        DataFrame.unionByName,
        [
            key_coverage(read_table(spark, warehouse, fact), fact, column, F.col(column), dimension(name, key))
            for fact, column, name, key in RESOLVED_FACT_KEYS
        ],
    )


def _resolve_sale_line_keys(lines: DataFrame, members: DataFrame, recipients: DataFrame) -> DataFrame:
    """Adds member key (0 when unknown), date key (0 when missing), member id text and the
    member flag to sale lines before they are staged."""
    lookup = members.where(F.col("recipient_id").isNotNull()).groupBy(
        F.col("recipient_id").alias("__mid")
    ).agg(F.min("individual_key").alias("__mkey"))
    card_holders = (
        recipients.where(F.col("card_number").isNotNull() & (F.col("card_number") != ""))
        .select(F.col("recipient_id").alias("__cid"), clean_date("sign_up_date").alias("__signed"))
        .where(F.col("__signed").isNotNull())
        .groupBy("__cid")
        .agg(F.min("__signed").alias("__signed"))
    )
    lookup = lookup.join(card_holders, lookup["__mid"] == card_holders["__cid"], "full_outer").select(
        F.coalesce("__mid", "__cid").alias("__mid"), "__mkey", "__signed"
    )
    out = lookup_valid_only(lines, lookup, F.col("recipient_id").isNotNull(), "recipient_id", "__mid")
    known = valid_numeric_id("recipient_id")
    return out.withColumns(
        {
            "individual_key": F.when(known, F.coalesce(F.col("__mkey"), F.lit(0))).otherwise(0).cast("long"),
            "transaction_date_key": date_key(clean_date("transaction_date"), default=0),
            "individual_id": null_if_invalid_id("recipient_id"),
            "member_flag": F.when(F.col("__signed") <= clean_date("transaction_date"), 1).otherwise(0).cast("long"),
        }
    ).drop("__mid", "__mkey", "__signed")


def current_tables(with_calendar: bool, with_accounts: bool) -> list[str]:
    names = [
        "referential_integrity_audit", "duplicate_key_audit", "feed_date_quality_report",
        LOYALTY_OFFER_DIMENSION.name, EMAIL_ADDRESS_DIMENSION.name, ITEM_META_DIMENSION.name,
        ITEM_DIMENSION.name, INDIVIDUAL_DIMENSION.name, SUBCLASS_DIMENSION.name, STORE_DIMENSION.name,
        SALES_RETURN_FACT.name, "sale_line_quarantine", POINTS_HEADER_FACT.name, POINTS_DETAIL_FACT.name,
        CREDIT_CARD_POINTS_HEADER_FACT.name, SALON_SALES_HEADER_FACT.name,
        "item_orphan_log", "recipient_orphan_log", "fact_key_coverage",
    ]
    if with_calendar:
        names.append(DATE_DIMENSION.name)
    if with_accounts:
        names.append(CREDIT_CARD_ACCOUNT_DIMENSION.name)
    return names


def table_counts(spark: SparkSession, warehouse: str, tables: list[str]) -> DataFrame:
    """One row per warehouse table: its name and row count (one job for all tables)."""
    parts = [
        read_table(spark, warehouse, t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table"), "rows"
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def star_schema_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Refreshes a fresh warehouse folder under the session's work folder from the feeds."""
    from martkit.session import work_dir

    return refresh_star_schema(spark, feed_dir, work_dir(spark, "warehouse"))
