"""Declared schemas of the landing feeds and readers for them.

Feeds are read with an explicit schema rather than an inferred one, so a feed that drifts
(a column retyped, a column added upstream) fails loudly at the scan instead of silently
changing a load.  Each feed is one Parquet file or folder ``<feed_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.sources.schema import schema


def _schema(ddl: str) -> StructType:
    return schema(ddl)


FEED_SCHEMAS: dict[str, StructType] = {
    "saledetail": _schema(
        "sale_id bigint, item_qty bigint, transaction_number bigint, register_id bigint, "
        "recipient_id bigint, item_number_sku string, store_number string, web_order_num string, "
        "subclass_of_article string, transaction_date string, order_date string, "
        "item_sold_price_before_discounts double, marketing_discount double, "
        "merchandising_discount double, creditcard_discount double, employee_discount double, "
        "web_discounts double, web_shipping double, web_miscellaneous_charges double, "
        "vendorbillback double, itemcondcost double, itemcost double"
    ),
    "pointsheader": _schema(
        "transaction_id bigint, transaction_number bigint, transaction_status bigint, "
        "fk_saleid bigint, fk_recipient_id bigint, customer_id bigint, receipt_available double, "
        "receipt_balance double, receipt_base double, receipt_bonus double, "
        "receipt_deduction double, receipt_redeem double, redeem_value double, "
        "program_master_id string, tier_name string, transaction_date string, last_modified string"
    ),
    "pointsdetail": _schema(
        "transaction_id bigint, line_number bigint, base_point_amount double, "
        "bonus_point_amount double, return_flag string, last_modified string, "
        "item_number_sku string, merch_hierarchy_sub_class string"
    ),
    "creditcardpointsheader": _schema(
        "icreditcardtransactionid bigint, iregid bigint, itrannum bigint, itransactionid bigint, "
        "irecipientid bigint, icustomerid bigint, dreceiptbase double, dreceiptbonus double, "
        "dreceiptnet double, dreceiptdeduction double, dreceiptgross double, "
        "dsettlementamount double, screditcardtype string, smerchantname string, "
        "sordernum string, sprogrammasterid string, stiername string, stransactionstatus string, "
        "smerchantnumber string, smerchantcategory string, sdescriptioncode string, "
        "sstorenum string, tscreated timestamp, tslastmodified timestamp, tstrandate timestamp"
    ),
    "salonsaledetail": _schema(
        "salon_tran_num bigint, customer_id bigint, service_id bigint, salon_store_num string, "
        "salon_tran_date string, service_name string"
    ),
    "recipients": _schema(
        "recipient_id bigint, first_name string, last_name string, title string, "
        "birth_date string, deceased string, do_not_mail string, gender string, "
        "last_name_secondary string, last_purchase_date string, mail_opt_in string, "
        "sign_up_date string, card_number string, primary_international_address string, "
        "secondary_international_address string, email_acquisition_opt_out string"
    ),
    "emailaddresses": _schema(
        "email_id string, email_address string, acquisition_date string, last_open string, "
        "last_click string, recency_date string, event_email_date string, "
        "event_email_source string, email_opt_in string, promotions_opt_in string, "
        "itype bigint, source bigint, fk_recipient_id bigint"
    ),
    "emailoptdown": _schema(
        "irecipientid bigint, ioptintypeid bigint, ioptin boolean, tslastmodified timestamp"
    ),
    "sku": _schema(
        "item_number string, sub_class_of_merch_hierarchy string, article_description string, "
        "size string, dotcom string, key_benefit string, last_modified string, "
        "lower_level_of_packing_hierarchy string, material_type string, "
        "price_band_category string, product_target string, salon_designation string, "
        "skintype string, subbrands string, target_customer string, brand string"
    ),
    "productmeta": _schema(
        "sproductid string, ssku string, sname string, svalue string, tscreated timestamp, "
        "tslastmodified timestamp"
    ),
    "merchhierarchy": _schema(
        "class_number string, class_description string, class_number_of_parent string, "
        "level_of_a_hierarchy_node bigint"
    ),
    "loyaltycampaigndata": _schema(
        "offer_id bigint, offer_master_id string, offer_start_date string, "
        "offer_end_date string, is_multi_use string, offer_classification string"
    ),
    # Optional feeds: read when present in the feed folder, otherwise an empty input.
    "phonenumber": _schema("iphoneid bigint, irecipientid bigint, sphone string"),
    "surveydata": _schema(
        "isurveydataid bigint, irecipientid bigint, igender bigint, sphonenumber string, "
        "ssurveyid string"
    ),
    "preference": _schema(
        "ipreferenceid bigint, irecipientid bigint, spreferencename string, "
        "spreferencevalue string"
    ),
    "name_gender_scores": _schema("first_name string, association_score double"),
    "demographics": _schema("individual_id bigint, gender_code_person_1_dsc string"),
    "creditcardcustomer": _schema(
        "biaccountnumber bigint, irecipientid bigint, shomephonenumber string, "
        "smobilephonenumber string, semployeephonenumber string, sacceptancereferralcode string, "
        "saccountindicator01 string, saccountindicator02 string, saccountindicator03 string, "
        "sactivationflag string, sactiveinactiveindicator string, "
        "scampaignactiveinactiveindicator string, sapplicationnumber string, sclerknumber string, "
        "scredittermnumbercardtype string, sdonotdirectmail string, sdonotsellname string, "
        "sdonotstatementinsert string, sdonottelemarket string, "
        "semailmarketingconsentindicator string, sestatementindicator string, sfirstname string, "
        "sforeignmapcode string, sindicator string, slast4digitsofaccountnumber string, "
        "slastname string, smgnid string, smiddleinitial string, "
        "smobilepushconsentindicator string, spersonid string, spromotabilityindicator string, "
        "srecourseindicator string, sreturnmailindicator string, slanguageindicator string, "
        "ssmsmarketingconsentindicator string, ssmsserviceconsentindicator string, "
        "sspamindicator string, sstatementsubscriptionindicator string, ssurtitle string, "
        "iapplicationsourcecode bigint, icredittermnumber bigint, icurrentotb bigint, "
        "icyclenumber bigint, bidivisionnumber bigint, ilogo bigint, imarketingpromoflag bigint, "
        "inewaccountclerknumber bigint, inumberofcardsissued bigint, biprescreenid bigint, "
        "ipreviouscredittermnumber bigint, ipreviousaccountnumber bigint, "
        "itransferredfromaccountnumber bigint, damountoflastpayment double, "
        "damountoflastpurchase double, dbalanceallplans double, dcreditlimit double, "
        "dytdpurchaseamount double, tsbirth timestamp, tsaddresschange timestamp, "
        "tscardexpire timestamp, tscardissue timestamp, tsclosed timestamp, "
        "tscobrandexpiration timestamp, tscycleupdate timestamp, tsemailchange timestamp, "
        "tsemailopt timestamp, tsestatementchange timestamp, tslastpayment timestamp, "
        "tslastpurchase timestamp, tslastreturn timestamp, tslogochange timestamp, "
        "tsopen timestamp, tscreated timestamp, tslastmodified timestamp"
    ),
    "recipients_del": _schema("recipient_id bigint"),
    "salonservice": _schema("service_id bigint, salon_service_id bigint, category string"),
    "brandmapping": _schema("brand_id string, brand_name string"),
    "salon_service_category_dimension": _schema("service_id bigint, service_category_key bigint"),
    "dw_date": _schema(
        "business_day_date date, calendar_year bigint, calendar_quarter bigint, "
        "calendar_month bigint, calendar_week bigint, calendar_week_day bigint, "
        "weekday_flag bigint"
    ),
    "holiday_calendar": _schema("holiday_date date, holiday_flag bigint, holiday_name string"),
    "fiscalweek": _schema(
        "date_ date, period_year bigint, period bigint, week_number bigint"
    ),
}


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _pin_session(spark: SparkSession) -> None:
    """Feeds carry UTC times and every load reads and writes them as UTC, so reading a feed
    pins the session settings the loads rely on."""
    from martkit.session import configure

    configure(spark)


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Reads one feed with its declared schema."""
    _pin_session(spark)
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(feed_dir, name))


def read_optional_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Reads a feed when it is on file, else an empty DataFrame with the feed's schema."""
    _pin_session(spark)
    path = feed_path(feed_dir, name)
    if path_exists(spark, path):
        return spark.read.schema(FEED_SCHEMAS[name]).parquet(path)
    return spark.createDataFrame([], FEED_SCHEMAS[name])


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The file source lists a folder or a glob; a single Parquet file is turned into a
    glob that matches exactly that file.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def stream_feed(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reads a feed folder (or single file) as a stream with the feed's declared schema."""
    _pin_session(spark)
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))
