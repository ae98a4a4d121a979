"""Declared schemas of the warehouse tables (dimensions, facts and logs).

Column order is the table's declared order; every column is nullable.  Each spec also names
the business key, the surrogate key the merge keeps, and the merge kind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

from martkit.sources.schema import schema


@dataclass(frozen=True)
class MartSpec:
    name: str
    schema: StructType
    keys: tuple[str, ...]
    surrogate: str | None
    merge: str  # "replace", "upsert" or "upsert_drop_null_keys"
    newest_by: tuple[str, ...] = ()  # ordering that picks one staged row per key in a refresh


def _s(ddl: str) -> StructType:
    return schema(ddl)


SALES_RETURN_FACT = MartSpec(
    "sales_return_fact",
    _s(
        "transaction_id string, transaction_date_key bigint, item_key bigint, subclass_key bigint, "
        "store_key bigint, store_id string, transaction_datetime timestamp, individual_key bigint, "
        "individual_id string, postal_address_key bigint, inbound_channel_key bigint, "
        "sales_quantity bigint, gross_sales_amount double, item_price_modification_amount double, "
        "net_sales_amount double, sales_header_key bigint, marketing_discount double, "
        "merchandising_discount double, miscellaneous_charges double, web_discounts double, "
        "web_shipping double, vendor_billback double, unit_cond_cost double, tax_amount double, "
        "unit_price_amount double, transaction_price_modification_amount double, "
        "cost_of_goods_sold_amount double, gross_margin_amount double, "
        "extended_discount_amount double, sales_detail_key bigint, sku_number string, "
        "transaction_number bigint, register_id bigint, order_date date, order_date_key bigint, "
        "creditcard_discount double, employee_discount double, member_flag bigint, "
        "order_num string, gift_card_flag bigint, offering_item_key bigint"
    ),
    ("transaction_id", "item_key"),
    None,
    "replace",
)

DATE_DIMENSION = MartSpec(
    "date_dimension",
    _s(
        "date_key bigint, business_day_date date, calendar_year bigint, calendar_quarter bigint, "
        "calendar_month bigint, calendar_week bigint, calendar_week_day bigint, "
        "calendar_holiday_flag bigint, calendar_holiday string, fiscal_year bigint, "
        "fiscal_quarter bigint, fiscal_period bigint, fiscal_week bigint, fiscal_all bigint"
    ),
    ("business_day_date",),
    None,
    "upsert",
)

CREDIT_CARD_ACCOUNT_DIMENSION = MartSpec(
    "credit_card_account_dimension",
    _s(
        "credit_card_account_key bigint, acceptance_referral_code string, "
        "account_indicator_01 string, account_indicator_02 string, account_indicator_03 string, "
        "account_number bigint, activation_flag string, active_inactive_indicator string, "
        "address_change date, campaign_active_inactive_indicator string, "
        "amount_of_last_payment double, amount_of_last_purchase double, "
        "application_number string, application_source_code bigint, balance_all_plans double, "
        "birth_date date, card_expire_date date, card_issue_date date, card_number string, "
        "clerk_number string, closed_date date, cobrand_expiration_date date, "
        "created_date timestamp, credit_limit double, credit_term_number bigint, "
        "credit_term_number_card_type string, current_otb bigint, cycle_number bigint, "
        "cycle_update_date date, division_number bigint, do_not_direct_mail string, "
        "do_not_sell_name string, do_not_statement_insert string, do_not_telemarket string, "
        "email_change_date date, email_marketing_consent_indicator string, email_opt_date date, "
        "estatement_change_date date, estatement_indicator string, first_name string, "
        "foreign_map_code string, indicator string, last_4_digits_of_account_number string, "
        "last_modified timestamp, last_name string, last_payment_date date, "
        "last_purchase_date date, last_return_date date, logo bigint, logo_change_date date, "
        "marketing_promo_flag bigint, mgn_id string, middle_name string, "
        "mobile_push_consent_indicator string, new_account_clerk_number bigint, "
        "number_of_cards_issued bigint, open_date date, person_id string, prescreen_id bigint, "
        "previous_account_number bigint, previous_credit_term_number bigint, "
        "promotability_indicator string, recourse_indicator string, "
        "return_mail_indicator string, slanguageindicator string, "
        "sms_marketing_consent_indicator string, sms_service_consent_indicator string, "
        "spam_indicator string, statement_subscription_indicator string, sur_title string, "
        "transferred_from_account_number bigint, ytd_purchase_amount double, email string, "
        "complete_number string, complete_number_1 string, complete_number_2 string, "
        "individual_id string, address_line_1 string, city_name string, state string, "
        "postal_code string, postal_code_extension string, business_unit_id string, "
        "individual_key bigint"
    ),
    ("account_number",),
    "credit_card_account_key",
    "upsert",
    ("last_modified",),
)

ITEM_META_DIMENSION = MartSpec(
    "item_meta_dimension",
    _s(
        "item_meta_key bigint, meta_product_id string, meta_name string, meta_value string, "
        "created_date date, modified_date date"
    ),
    ("meta_product_id", "meta_name"),
    None,
    "replace",
)

LOYALTY_OFFER_DIMENSION = MartSpec(
    "loyalty_offer_dimension",
    _s(
        "loyalty_offer_key bigint, offer_id bigint, offer_master_id string, offer_start date, "
        "offer_end date, is_multi_use boolean, offer_classification string"
    ),
    ("offer_id",),
    "loyalty_offer_key",
    "upsert",
    ("offer_end", "offer_start"),
)

EMAIL_ADDRESS_DIMENSION = MartSpec(
    "email_address_dimension",
    _s(
        "email_touchpoint_key bigint, email_address_id bigint, type string, email string, "
        "acquisition_date date, source bigint, last_open_date timestamp, "
        "last_click_date timestamp, recency_date timestamp, event_email_date timestamp, "
        "event_email_source string, opt_in string, promotion_opt_in string, individual_key bigint"
    ),
    ("email_address_id",),
    "email_touchpoint_key",
    "upsert_drop_null_keys",
    ("last_open_date",),
)

POINTS_HEADER_FACT = MartSpec(
    "points_header_fact",
    _s(
        "points_header_key bigint, sales_header_key bigint, points_transaction_id bigint, "
        "loyalty_persona_key bigint, receipt_available decimal(38,9), "
        "receipt_balance decimal(38,9), receipt_base decimal(38,9), receipt_bonus decimal(38,9), "
        "receipt_deduction decimal(38,9), receipt_redeem decimal(38,9), "
        "redeem_value decimal(38,9), transaction_date_key bigint, transaction_number bigint, "
        "transaction_status bigint, program_master_id string, tier_name string, "
        "transaction_datetime timestamp, individual_key bigint, individual_id string"
    ),
    ("points_transaction_id",),
    "points_header_key",
    "upsert",
)

POINTS_DETAIL_FACT = MartSpec(
    "points_detail_fact",
    _s(
        "points_header_key bigint, points_detail_key bigint, points_transaction_id bigint, "
        "line_number bigint, return_flag string, offering_item_key bigint, "
        "base_point_amount double, bonus_point_amount double, subclass_key bigint, "
        "last_modified_date timestamp, transaction_datetime timestamp, sales_header_key bigint"
    ),
    ("points_transaction_id", "line_number"),
    "points_detail_key",
    "upsert",
    ("last_modified_date",),
)

CREDIT_CARD_POINTS_HEADER_FACT = MartSpec(
    "credit_card_points_header_fact",
    _s(
        "credit_card_points_header_key bigint, receipt_base double, receipt_bonus double, "
        "receipt_deduction double, receipt_gross double, receipt_net double, "
        "settlement_amount double, loyalty_account_key bigint, individual_key bigint, "
        "register_id bigint, sales_header_key bigint, transaction_number bigint, "
        "transaction_id bigint, credit_card_type string, merchant_name string, "
        "web_order_number string, program_master_id string, store_key bigint, tier_name string, "
        "transaction_status string, created_timestamp timestamp, "
        "last_modified_timestamp timestamp, transaction_date date, individual_id string, "
        "merchant_number string, merchant_category string, description_code string, "
        "store_id string, credit_card_transaction_id bigint"
    ),
    ("credit_card_transaction_id",),
    "credit_card_points_header_key",
    "upsert",
    ("last_modified_timestamp",),
)

SALON_SALES_HEADER_FACT = MartSpec(
    "salon_sales_header_fact",
    _s(
        "salon_sales_header_key bigint, salon_persona_key bigint, salon_transaction_id bigint, "
        "salon_transaction_date_key bigint, salon_transaction_date timestamp, "
        "salon_store_key bigint, salon_store_id string"
    ),
    ("salon_transaction_id",),
    "salon_sales_header_key",
    "upsert",
    ("salon_transaction_date",),
)

ITEM_DIMENSION = MartSpec(
    "item_dimension",
    _s(
        "item_key bigint, item_id string, item_description string, item_type_name string, "
        "size_code string, color_name string, color_description string, subclass_key bigint, "
        "subclass_id string, subclass_name string, category_id string, category_name string, "
        "department_id string, department_name string, division_id string, "
        "division_name string, root_id string, root_name string, dotcom string, "
        "key_benefit string, last_modified timestamp, uom string, material_type string, "
        "price_band_category string, product_target string, salon_designation string, "
        "skintype string, subbrands string, target_customer string, category string, "
        "service_category_key bigint, brand_id string, brand_name string, brand_key bigint"
    ),
    ("item_id",),
    "item_key",
    "upsert",
)

INDIVIDUAL_DIMENSION = MartSpec(
    "individual_dimension",
    _s(
        "individual_key bigint, individual_id string, first_name string, last_name string, "
        "salutation string, primary_postal_touchpoint_key bigint, "
        "primary_email_touchpoint_key bigint, primary_complete_phone_number string, "
        "mobile_complete_phone_number string, birth_date date, deceased string, "
        "deleted_flag boolean, do_not_mail string, gender string, last_name_secondary string, "
        "last_purchase_date date, mail_opt_in string, sign_up_date date, card_number string, "
        "primary_card_touchpoint_key bigint, email_optdown_surveys boolean, "
        "email_optdown_surveys_date date, email_optdown_promo boolean, "
        "email_optdown_promo_date date, email_optdown_salon boolean, "
        "email_optdown_salon_date date, email_optdown_rewards boolean, "
        "email_optdown_rewards_date date, gender_source string, final_gender string, "
        "primary_international_address string, secondary_international_address string, "
        "email_acquisition_opt_out string"
    ),
    ("individual_id",),
    "individual_key",
    "upsert",
)

STORE_DIMENSION = MartSpec(
    "store_dimension", _s("store_key bigint, store_id string, store_nk string"), ("store_id",), "store_key", "upsert"
)

SUBCLASS_DIMENSION = MartSpec(
    "subclass_dimension",
    _s("subclass_key bigint, subclass_id string, subclass_name string"),
    ("subclass_id",),
    "subclass_key",
    "upsert",
)

ITEM_ORPHAN_LOG = _s("item_id string, load_date timestamp")
RECIPIENT_ORPHAN_LOG = _s("recipient_id string, load_date timestamp")

MARTS: dict[str, MartSpec] = {
    spec.name: spec
    for spec in (
        SALES_RETURN_FACT,
        DATE_DIMENSION,
        CREDIT_CARD_ACCOUNT_DIMENSION,
        ITEM_META_DIMENSION,
        LOYALTY_OFFER_DIMENSION,
        EMAIL_ADDRESS_DIMENSION,
        POINTS_HEADER_FACT,
        POINTS_DETAIL_FACT,
        CREDIT_CARD_POINTS_HEADER_FACT,
        SALON_SALES_HEADER_FACT,
        ITEM_DIMENSION,
        INDIVIDUAL_DIMENSION,
        STORE_DIMENSION,
        SUBCLASS_DIMENSION,
    )
}


def merge_into(spec: MartSpec, mart, stage):
    """Applies the spec's merge kind to a mart and a staged batch."""
    from martkit.operators.merge import replace_by_key, upsert, upsert_drop_null_keys

    if spec.merge == "replace":
        return replace_by_key(mart, stage, spec.keys)
    preserve = [spec.surrogate] if spec.surrogate else []
    if spec.merge == "upsert":
        return upsert(mart, stage, spec.keys, preserve)
    if spec.merge == "upsert_drop_null_keys":
        return upsert_drop_null_keys(mart, stage, spec.keys, preserve)
    raise ValueError(f"unknown merge kind {spec.merge}")


def null_key(spec: MartSpec):
    """Whether a row lacks a part of its business key, so that a merge never matches it."""
    from pyspark.sql import functions as F

    return F.greatest(*[F.col(k).isNull() for k in spec.keys], F.lit(False))


def collapse_stage(spec: MartSpec, stage):
    """One staged row per non-NULL business key, for upserts that run again and again.

    An upsert multiplies a key's rows by its staged rows (``m x n``); a refresh that runs
    every day would grow such keys without bound.  The newest row by ``spec.newest_by``
    (then by the remaining columns) is kept; rows with a NULL key part pass through, as
    they never match.  Replace-by-key marts keep every staged row.
    """
    from martkit.operators.ranking import latest_per_key

    if spec.merge == "replace":
        return stage
    has_null = null_key(spec)
    keyed = latest_per_key(stage.where(~has_null), list(spec.keys), list(spec.newest_by))
    return keyed.select(*stage.columns).unionByName(stage.where(has_null))
