"""Store-card account dimension: 70 renamed feed columns plus 14 placeholders.

The account feed's columns are renamed and cast by name into the 84-column dimension; feed
timestamps that the dimension keeps as dates are cut to their UTC day.  Accounts upsert by
``account_number`` and keep their surrogate key.  Fourteen columns (contact and address
details, keys) are not in the feed and stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from martkit.operators.keys import assign_surrogate_keys
from martkit.plans.marts import CREDIT_CARD_ACCOUNT_DIMENSION, collapse_stage, merge_into
from martkit.sources import conform, read_feed

# Dimension column -> account feed column.
CARD_ACCOUNT_COLUMNS = {
    "acceptance_referral_code": "sacceptancereferralcode",
    "account_indicator_01": "saccountindicator01",
    "account_indicator_02": "saccountindicator02",
    "account_indicator_03": "saccountindicator03",
    "account_number": "biaccountnumber",
    "activation_flag": "sactivationflag",
    "active_inactive_indicator": "sactiveinactiveindicator",
    "address_change": "tsaddresschange",
    "campaign_active_inactive_indicator": "scampaignactiveinactiveindicator",
    "amount_of_last_payment": "damountoflastpayment",
    "amount_of_last_purchase": "damountoflastpurchase",
    "application_number": "sapplicationnumber",
    "application_source_code": "iapplicationsourcecode",
    "balance_all_plans": "dbalanceallplans",
    "birth_date": "tsbirth",
    "card_expire_date": "tscardexpire",
    "card_issue_date": "tscardissue",
    "clerk_number": "sclerknumber",
    "closed_date": "tsclosed",
    "cobrand_expiration_date": "tscobrandexpiration",
    "created_date": "tscreated",
    "credit_limit": "dcreditlimit",
    "credit_term_number": "icredittermnumber",
    "credit_term_number_card_type": "scredittermnumbercardtype",
    "current_otb": "icurrentotb",
    "cycle_number": "icyclenumber",
    "cycle_update_date": "tscycleupdate",
    "division_number": "bidivisionnumber",
    "do_not_direct_mail": "sdonotdirectmail",
    "do_not_sell_name": "sdonotsellname",
    "do_not_statement_insert": "sdonotstatementinsert",
    "do_not_telemarket": "sdonottelemarket",
    "email_change_date": "tsemailchange",
    "email_marketing_consent_indicator": "semailmarketingconsentindicator",
    "email_opt_date": "tsemailopt",
    "estatement_change_date": "tsestatementchange",
    "estatement_indicator": "sestatementindicator",
    "first_name": "sfirstname",
    "foreign_map_code": "sforeignmapcode",
    "indicator": "sindicator",
    "last_4_digits_of_account_number": "slast4digitsofaccountnumber",
    "last_modified": "tslastmodified",
    "last_name": "slastname",
    "last_payment_date": "tslastpayment",
    "last_purchase_date": "tslastpurchase",
    "last_return_date": "tslastreturn",
    "logo": "ilogo",
    "logo_change_date": "tslogochange",
    "marketing_promo_flag": "imarketingpromoflag",
    "mgn_id": "smgnid",
    "middle_name": "smiddleinitial",
    "mobile_push_consent_indicator": "smobilepushconsentindicator",
    "new_account_clerk_number": "inewaccountclerknumber",
    "number_of_cards_issued": "inumberofcardsissued",
    "open_date": "tsopen",
    "person_id": "spersonid",
    "prescreen_id": "biprescreenid",
    "previous_account_number": "ipreviousaccountnumber",
    "previous_credit_term_number": "ipreviouscredittermnumber",
    "promotability_indicator": "spromotabilityindicator",
    "recourse_indicator": "srecourseindicator",
    "return_mail_indicator": "sreturnmailindicator",
    "slanguageindicator": "slanguageindicator",
    "sms_marketing_consent_indicator": "ssmsmarketingconsentindicator",
    "sms_service_consent_indicator": "ssmsserviceconsentindicator",
    "spam_indicator": "sspamindicator",
    "statement_subscription_indicator": "sstatementsubscriptionindicator",
    "sur_title": "ssurtitle",
    "transferred_from_account_number": "itransferredfromaccountnumber",
    "ytd_purchase_amount": "dytdpurchaseamount",
}


def stage_credit_card_account_dimension(accounts: DataFrame) -> DataFrame:
    """Renames and casts the account feed's columns by name; dates take the UTC day."""
    target = CREDIT_CARD_ACCOUNT_DIMENSION.schema
    cols = []
    for dst, src in CARD_ACCOUNT_COLUMNS.items():
        c = F.col(src)
        if isinstance(target[dst].dataType, DateType):
            c = F.to_date(c)
        cols.append(c.alias(dst))
    return conform(accounts.select(*cols), target)


def credit_card_account_dimension(accounts: DataFrame, mart: DataFrame) -> DataFrame:
    return merge_into(CREDIT_CARD_ACCOUNT_DIMENSION, mart, stage_credit_card_account_dimension(accounts))


def credit_card_account_dimension_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First load of the account dimension: the newest version of every account, with new keys."""
    mart = spark.createDataFrame([], CREDIT_CARD_ACCOUNT_DIMENSION.schema)
    stage = stage_credit_card_account_dimension(read_feed(spark, feed_dir, "creditcardcustomer"))
    dimension = merge_into(CREDIT_CARD_ACCOUNT_DIMENSION, mart, collapse_stage(CREDIT_CARD_ACCOUNT_DIMENSION, stage))
    return assign_surrogate_keys(dimension, "credit_card_account_key", ["account_number"], 0)
