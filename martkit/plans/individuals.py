"""Individual (member) dimension: profile, consents, phones, gender, deletions, orphans.

Member records are staged as text-keyed rows with cleaned dates; each member's newest
consent per type is widened into value/date pairs; phone and gender survive from ranked
sources; members absent from the current member list are flagged deleted before the
dimension is written.  Every per-member reduction is an aggregate that combines map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import (
    clean_date,
    normalize_text,
    utc_date,
    valid_numeric_id,
)
from martkit.operators.enrich import Branch, Source, orphan_keys, pivot_latest, resolve_with_source, survive_value
from martkit.operators.keys import assign_surrogate_keys
from martkit.operators.merge import soft_delete
from martkit.operators.ranking import first_per_key, latest_per_key
from martkit.plans.dimensions import stage_email_address_dimension
from martkit.plans.loads import replace_side_table
from martkit.plans.marts import EMAIL_ADDRESS_DIMENSION, INDIVIDUAL_DIMENSION, collapse_stage, merge_into
from martkit.plans.sqltext import date10 as _d10
from martkit.plans.sqltext import utc as _utc
from martkit.sources import conform, read_feed, read_optional_feed
from martkit.sources.feeds import feed_path, path_exists

# Consent type codes widened into column pairs, and the label of each.
CONSENT_TYPES = {12: "promo", 13: "rewards", 14: "salon", 15: "surveys"}


def latest_consents(optdown: DataFrame) -> DataFrame:
    """Each member's newest consent change per type (a NULL type forms its own group).

    Rows with person NULL or 0 are ignored.  Newest is the greatest ``tslastmodified``,
    NULL lowest; ties go to ``ioptin`` true, then false, then NULL.
    """
    valid = optdown.where(valid_numeric_id("irecipientid"))
    return latest_per_key(valid, ["irecipientid", "ioptintypeid"], ["tslastmodified", "ioptin"])


def latest_consent_per_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    return latest_consents(read_feed(spark, feed_dir, "emailoptdown"))


def consent_columns(optdown: DataFrame, types: Mapping[int, str] = CONSENT_TYPES) -> DataFrame:
    """One row per member with ``email_optdown_<label>`` (the newest ``ioptin``, copied as
    is) and ``email_optdown_<label>_date`` (its UTC day) for each listed consent type."""
    valid = optdown.where(valid_numeric_id("irecipientid"))
    wide = pivot_latest(
        valid, "irecipientid", "ioptintypeid", types, "ioptin", "tslastmodified", "email_optdown", date_of_ts=utc_date
    )
    return wide.withColumnRenamed("irecipientid", "__consent_id")


def pivot_consents(recipients: DataFrame, optdown: DataFrame) -> DataFrame:
    """Every member row (re-sent rows included) with its consent value/date pairs."""
    wide = consent_columns(optdown)
    joined = recipients.select("recipient_id").join(
        wide, F.col("recipient_id") == wide["__consent_id"], "left"
    )
    out = ["recipient_id"]
    for label in CONSENT_TYPES.values():
        out += [f"email_optdown_{label}", f"email_optdown_{label}_date"]
    return joined.select(*out)


def consent_pivot_latest(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pivot_consents(read_feed(spark, feed_dir, "recipients"), read_feed(spark, feed_dir, "emailoptdown"))


def clean_recipient_profiles(recipients: DataFrame) -> DataFrame:
    """Member rows staged for the dimension: text id, cleaned dates, copied attributes,
    and a cleared deleted flag (the deletion step sets it again)."""
    return recipients.select(
        F.col("recipient_id").cast("string").alias("individual_id"),
        "first_name",
        "last_name",
        F.col("title").alias("salutation"),
        clean_date("birth_date").alias("birth_date"),
        "deceased",
        F.lit(False).alias("deleted_flag"),
        "do_not_mail",
        "gender",
        "last_name_secondary",
        clean_date("last_purchase_date").alias("last_purchase_date"),
        "mail_opt_in",
        clean_date("sign_up_date").alias("sign_up_date"),
        "card_number",
        "primary_international_address",
        "secondary_international_address",
        "email_acquisition_opt_out",
    )


def recipient_profile_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    return clean_recipient_profiles(read_feed(spark, feed_dir, "recipients"))


@dataclass(frozen=True)
class PhoneSources:
    """Ranked phone sources; any may be an empty frame."""

    phones: DataFrame  # iphoneid, irecipientid, sphone: the lowest id is the first phone on file
    surveys: DataFrame  # isurveydataid, irecipientid, sphonenumber: the highest id wins
    card_accounts: DataFrame  # irecipientid, tslastmodified, home/mobile/employee numbers


def survive_phones(base: DataFrame, key: str, sources: PhoneSources) -> DataFrame:
    """Primary and mobile phone per member from the first of five ranked sources with one.

    Each source first picks one row per person (lowest phone id, highest survey id, newest
    card account); a NULL in that chosen row moves on to the next source, not to the
    source's older rows.  Rows that tie give their greatest number.  Primary and mobile use the
    same order.
    """
    person_ok = valid_numeric_id("irecipientid")
    account_phones = ["shomephonenumber", "smobilephonenumber", "semployeephonenumber"]
    phones = sources.phones.where(person_ok).select("irecipientid", "iphoneid", "sphone")
    surveys = sources.surveys.where(person_ok).select("irecipientid", "isurveydataid", "sphonenumber")
    accounts = sources.card_accounts.where(person_ok).select("irecipientid", "tslastmodified", *account_phones)
    ranked = [
        Source(phones, "irecipientid", "sphone", [-F.col("iphoneid"), "sphone"]),
        Source(surveys, "irecipientid", "sphonenumber", ["isurveydataid", "sphonenumber"]),
        *[Source(accounts, "irecipientid", phone, ["tslastmodified", *account_phones]) for phone in account_phones],
    ]
    best = survive_value(ranked, "__phone_id", "__phone").withColumn("__phone_id", F.col("__phone_id").cast("string"))
    joined = base.join(best, base[key].cast("string") == best["__phone_id"], "left").drop("__phone_id")
    return joined.withColumn("primary_complete_phone_number", F.col("__phone")).withColumn(
        "mobile_complete_phone_number", F.col("__phone")
    ).drop("__phone")


def phone_sources(spark: SparkSession, feed_dir: str) -> PhoneSources:
    return PhoneSources(
        phones=read_optional_feed(spark, feed_dir, "phonenumber"),
        surveys=read_optional_feed(spark, feed_dir, "surveydata"),
        card_accounts=read_optional_feed(spark, feed_dir, "creditcardcustomer"),
    )


def recipient_phone_survivorship(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Primary and mobile phone of every member, one row each."""
    base = read_feed(spark, feed_dir, "recipients").select("recipient_id").distinct()
    out = survive_phones(base, "recipient_id", phone_sources(spark, feed_dir))
    return out.select(
        F.col("recipient_id").cast("string").alias("individual_id"),
        "primary_complete_phone_number",
        "mobile_complete_phone_number",
    )


# Labels naming where a member's gender came from, in the order the sources are tried.
GENDER_SOURCE_LABELS = {
    "survey": "Surv",
    "preference": "Pref",
    "first_name": "Name",
    "demographics": "Demo",
    "record": "LPS",
}
# Survey gender codes.
SURVEY_GENDER_CODES = {"1": "M", "2": "F"}


@dataclass(frozen=True)
class GenderSources:
    surveys: DataFrame  # isurveydataid, irecipientid, igender
    preferences: DataFrame  # ipreferenceid, irecipientid, spreferencename, spreferencevalue
    name_scores: DataFrame  # first_name, association_score
    demographics: DataFrame  # individual_id, gender_code_person_1_dsc
    demographics_key: str = "recipient_id"  # the member column that individual_id matches


def _male_female(text: Column) -> Column:
    norm = normalize_text(text)
    return F.when(norm == "MALE", F.lit("M")).when(norm == "FEMALE", F.lit("F"))


def resolve_gender(
    base: DataFrame,
    sources: GenderSources,
    labels: Mapping[str, str] = GENDER_SOURCE_LABELS,
) -> DataFrame:
    """Adds ``gender_source`` and ``final_gender`` to member rows (``recipient_id``,
    ``first_name``, ``gender``) by two independent first-match chains over five sources.

    The label is taken from the first source that has a usable signal, the value from the
    first source whose signal decodes to a gender, so the two may come from different
    sources, as the business rule allows.
    """
    person_ok = valid_numeric_id("irecipientid")
    survey = latest_per_key(sources.surveys.where(person_ok), ["irecipientid"], ["isurveydataid", "igender"]).select(
        F.col("irecipientid").alias("__s_id"), F.col("igender").cast("string").alias("__s_code")
    )
    pref = latest_per_key(
        sources.preferences.where(person_ok & (F.col("spreferencename") == "gender")),
        ["irecipientid"],
        ["ipreferenceid", "spreferencevalue"],
    ).select(F.col("irecipientid").alias("__p_id"), F.col("spreferencevalue").alias("__p_value"))
    scores = sources.name_scores.groupBy(normalize_text("first_name").alias("__n_name")).agg(
        F.max("association_score").alias("__n_score")
    )
    demo = first_per_key(
        sources.demographics.where(F.col("gender_code_person_1_dsc").isNotNull()),
        ["individual_id"],
        ["gender_code_person_1_dsc"],
    ).select(F.col("individual_id").alias("__d_id"), F.col("gender_code_person_1_dsc").alias("__d_value"))
    rid = F.col("recipient_id")
    joined = (
        base.join(survey, rid == survey["__s_id"], "left")
        .join(pref, rid == pref["__p_id"], "left")
        .join(scores, normalize_text("first_name") == scores["__n_name"], "left")
        .join(demo, F.col(sources.demographics_key) == demo["__d_id"], "left")
    )
    code, pvalue, score, dvalue, own = (
        F.col("__s_code"),
        F.col("__p_value"),
        F.col("__n_score"),
        F.col("__d_value"),
        F.col("gender"),
    )
    survey_value = F.when(code == "1", F.lit(SURVEY_GENDER_CODES["1"])).when(
        code == "2", F.lit(SURVEY_GENDER_CODES["2"])
    )
    label, value = resolve_with_source(
        [
            (code.isin(list(SURVEY_GENDER_CODES)), labels["survey"]),
            (pvalue.isNotNull(), labels["preference"]),
            ((score > 0) | (score < 0), labels["first_name"]),
            (dvalue.isNotNull(), labels["demographics"]),
            (own.isNotNull(), labels["record"]),
        ],
        [
            survey_value,
            _male_female(pvalue),
            F.when(score > 0, F.lit("M")).when(score < 0, F.lit("F")),
            _male_female(dvalue),
            own,
        ],
    )
    return joined.select(*base.columns, label.alias("gender_source"), value.alias("final_gender"))


def gender_sources(spark: SparkSession, feed_dir: str) -> GenderSources:
    return GenderSources(
        surveys=read_optional_feed(spark, feed_dir, "surveydata"),
        preferences=read_optional_feed(spark, feed_dir, "preference"),
        name_scores=read_optional_feed(spark, feed_dir, "name_gender_scores"),
        demographics=read_optional_feed(spark, feed_dir, "demographics"),
    )


def flag_deleted_members(
    members: DataFrame, current_ids: DataFrame, id_col: str = "recipient_id", key: str = "recipient_id"
) -> DataFrame:
    """Members absent from the current member list get ``deleted_flag`` true.

    Staged rows start false, so a flag set by an earlier run is cleared for people loaded
    again; an empty list flags everyone.
    """
    return soft_delete(members, current_ids, key, "deleted_flag", id_col=id_col, when="absent")


def recipient_orphans(
    saledetail: DataFrame,
    pointsheader: DataFrame,
    cardpoints: DataFrame,
    optdown: DataFrame,
    emails: DataFrame,
    recipients: DataFrame,
    run_ts=None,
) -> DataFrame:
    """Person ids used by the feeds but missing from the member records, as text.

    Consent ids count when not 0; points, sale and e-mail owners when neither NULL nor 0;
    card rows log their account id when the card's person id is valid (the account id may
    be NULL, and a NULL candidate gives one row).  Ids compare by text form.
    """
    branches = [
        Branch(optdown, "irecipientid", F.col("irecipientid") != 0),
        Branch(pointsheader, "fk_recipient_id", valid_numeric_id("fk_recipient_id")),
        Branch(saledetail, "recipient_id", valid_numeric_id("recipient_id")),
        Branch(emails, "fk_recipient_id", valid_numeric_id("fk_recipient_id")),
        Branch(cardpoints, "icustomerid", valid_numeric_id("irecipientid")),
    ]
    return orphan_keys(branches, recipients, "recipient_id", "recipient_id", run_ts)


def recipient_orphan_log(spark: SparkSession, feed_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replaces the log of member ids that no member record has."""
    rows = recipient_orphans(
        read_feed(spark, feed_dir, "saledetail"),
        read_feed(spark, feed_dir, "pointsheader"),
        read_feed(spark, feed_dir, "creditcardpointsheader"),
        read_feed(spark, feed_dir, "emailoptdown"),
        read_feed(spark, feed_dir, "emailaddresses"),
        read_feed(spark, feed_dir, "recipients"),
    )
    return replace_side_table(rows, "recipient_orphan_log", warehouse)


def stage_individual_dimension(
    recipients: DataFrame,
    optdown: DataFrame,
    phones: PhoneSources,
    genders: GenderSources,
    email_dimension: DataFrame | None = None,
    emails: DataFrame | None = None,
    current_ids: DataFrame | None = None,
) -> DataFrame:
    """Staged member rows for the individual dimension.

    ``email_dimension`` (with its keys) and ``emails`` (the feed, for owners) resolve the
    member's primary e-mail touchpoint key: the smallest key among the member's primary
    addresses.  ``current_ids`` (``recipient_id``), when given, drives the deletion flag.
    """
    profiles = clean_recipient_profiles(recipients).withColumn(
        "recipient_id", F.col("individual_id").cast("long")
    )
    consents = consent_columns(optdown)
    staged = profiles.join(consents, profiles["recipient_id"] == consents["__consent_id"], "left").drop(
        "__consent_id"
    )
    staged = survive_phones(staged, "recipient_id", phones)
    staged = resolve_gender(staged, genders)
    if email_dimension is not None and emails is not None:
        owners = emails.where(valid_numeric_id("fk_recipient_id") & (F.col("itype") == 1)).select(
            F.col("email_id").try_cast("long").alias("__eid"), F.col("fk_recipient_id").alias("__owner")
        )
        keys = (
            email_dimension.join(owners, email_dimension["email_address_id"] == owners["__eid"])
            .groupBy("__owner")
            .agg(F.min("email_touchpoint_key").alias("primary_email_touchpoint_key"))
        )
        staged = staged.join(keys, staged["recipient_id"] == keys["__owner"], "left").drop("__owner")
    if current_ids is not None:
        staged = flag_deleted_members(staged, current_ids)
    return conform(staged, INDIVIDUAL_DIMENSION.schema)


def individual_dimension(mart: DataFrame, stage: DataFrame) -> DataFrame:
    return merge_into(INDIVIDUAL_DIMENSION, mart, stage)


def load_members(
    spark: SparkSession, feed_dir: str, recipients: DataFrame, genders: GenderSources | None = None
) -> DataFrame:
    """A batch of member rows staged against the feeds on file, one row per member.

    E-mail touchpoints are keyed as a first load of the e-mail dimension keys them.
    """
    emails = read_feed(spark, feed_dir, "emailaddresses")
    touchpoints = collapse_stage(EMAIL_ADDRESS_DIMENSION, stage_email_address_dimension(emails))
    keys = list(EMAIL_ADDRESS_DIMENSION.keys)
    touchpoints = assign_surrogate_keys(touchpoints.dropna(subset=keys), EMAIL_ADDRESS_DIMENSION.surrogate, keys, 0)
    stage = stage_individual_dimension(
        recipients,
        read_feed(spark, feed_dir, "emailoptdown"),
        phone_sources(spark, feed_dir),
        genders or gender_sources(spark, feed_dir),
        email_dimension=touchpoints,
        emails=emails,
    )
    return collapse_stage(INDIVIDUAL_DIMENSION, stage)


def individual_dimension_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First load of the individual dimension from the member feeds on file, one row per
    member (re-sent member rows collapse to one).

    When the current member list is on file, members it lacks are flagged deleted, all of them
    if it is empty.
    """
    mart = spark.createDataFrame([], INDIVIDUAL_DIMENSION.schema)
    members = individual_dimension(mart, load_members(spark, feed_dir, read_feed(spark, feed_dir, "recipients")))
    if not path_exists(spark, feed_path(feed_dir, "recipients_del")):
        return members
    return flag_absent_members(members, read_feed(spark, feed_dir, "recipients_del"))


def flag_absent_members(dimension: DataFrame, current_ids: DataFrame) -> DataFrame:
    """The dimension with every member flagged deleted whose ``recipient_id`` is not on the list."""
    current = current_ids.select(F.col("recipient_id").cast("string").alias("individual_id"))
    return soft_delete(dimension, current, "individual_id")


def member_ids(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-NULL ids over the given columns, as ``recipient_id``."""
    out = None
    for c in cols:
        part = df.select(F.col(c).alias("recipient_id")).where(F.col("recipient_id").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out.distinct()


# Reference SQL (DuckDB, over views named after the feeds) that tests compare the queries with.
LATEST_CONSENT_PER_TYPE_SQL = f"""
SELECT irecipientid, ioptintypeid, ioptin, {_utc('tslastmodified')} AS tslastmodified FROM (
  SELECT *, row_number() OVER (PARTITION BY irecipientid, ioptintypeid
    ORDER BY tslastmodified DESC NULLS LAST, ioptin DESC NULLS LAST) AS rn
  FROM emailoptdown WHERE irecipientid IS NOT NULL AND irecipientid <> 0) WHERE rn = 1
"""

_CONSENT_JOINS = "\n".join(
    f"LEFT JOIN (SELECT irecipientid, ioptin, tslastmodified FROM ({LATEST_CONSENT_PER_TYPE_SQL}) "
    f"WHERE ioptintypeid = {code}) c{code} ON c{code}.irecipientid = r.recipient_id"
    for code in CONSENT_TYPES
)
CONSENT_PIVOT_LATEST_SQL = (
    "SELECT r.recipient_id, "
    + ", ".join(
        f"c{code}.ioptin AS email_optdown_{label}, CAST(c{code}.tslastmodified AS DATE) AS email_optdown_{label}_date"
        for code, label in CONSENT_TYPES.items()
    )
    + f" FROM recipients r {_CONSENT_JOINS}"
)

RECIPIENT_PROFILE_CLEAN_SQL = f"""
SELECT CAST(recipient_id AS VARCHAR) AS individual_id, first_name, last_name, title AS salutation,
  {_d10('birth_date')} AS birth_date, deceased, FALSE AS deleted_flag, do_not_mail, gender,
  last_name_secondary, {_d10('last_purchase_date')} AS last_purchase_date, mail_opt_in,
  {_d10('sign_up_date')} AS sign_up_date, card_number, primary_international_address,
  secondary_international_address, email_acquisition_opt_out
FROM recipients
"""

RECIPIENT_ORPHAN_IDS_SQL = """
SELECT recipient_id FROM (
  SELECT CAST(irecipientid AS VARCHAR) AS recipient_id FROM emailoptdown WHERE irecipientid <> 0
  UNION SELECT CAST(fk_recipient_id AS VARCHAR) FROM pointsheader WHERE fk_recipient_id <> 0
  UNION SELECT CAST(recipient_id AS VARCHAR) FROM saledetail WHERE recipient_id <> 0
  UNION SELECT CAST(fk_recipient_id AS VARCHAR) FROM emailaddresses WHERE fk_recipient_id <> 0
  UNION SELECT CAST(icustomerid AS VARCHAR) FROM creditcardpointsheader WHERE irecipientid <> 0) c
WHERE NOT EXISTS (SELECT 1 FROM recipients r WHERE CAST(r.recipient_id AS VARCHAR) = c.recipient_id)
"""

RECIPIENT_PHONE_SURVIVORSHIP_SQL = """
WITH account AS (
  SELECT * FROM creditcardcustomer WHERE irecipientid <> 0 QUALIFY ROW_NUMBER() OVER (PARTITION BY irecipientid
    ORDER BY tslastmodified DESC NULLS LAST, shomephonenumber DESC NULLS LAST, smobilephonenumber DESC NULLS LAST,
      semployeephonenumber DESC NULLS LAST) = 1),
phone AS (
  SELECT * FROM phonenumber WHERE irecipientid <> 0 QUALIFY ROW_NUMBER() OVER (
    PARTITION BY irecipientid ORDER BY iphoneid, sphone DESC NULLS LAST) = 1),
survey AS (
  SELECT * FROM surveydata WHERE irecipientid <> 0 QUALIFY ROW_NUMBER() OVER (
    PARTITION BY irecipientid ORDER BY isurveydataid DESC, sphonenumber DESC NULLS LAST) = 1)
SELECT CAST(recipient_id AS VARCHAR) AS individual_id,
  COALESCE(sphone, sphonenumber, shomephonenumber, smobilephonenumber, semployeephonenumber) AS primary_complete_phone_number,
  primary_complete_phone_number AS mobile_complete_phone_number
FROM (SELECT DISTINCT recipient_id FROM recipients)
LEFT JOIN phone p ON p.irecipientid = recipient_id
LEFT JOIN survey s ON s.irecipientid = recipient_id
LEFT JOIN account a ON a.irecipientid = recipient_id
"""
