"""Shape checks for the item and individual dimension loads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from martkit.plans import card_accounts, individuals, items
from martkit.plans.marts import INDIVIDUAL_DIMENSION, ITEM_DIMENSION


def test_item_dimension_has_one_row_per_item_master_id(spark, sf_mid):
    dim = items.item_dimension_load(spark, sf_mid)
    assert dim.columns == ITEM_DIMENSION.schema.fieldNames()
    sku = spark.read.parquet(f"{sf_mid}/sku.parquet")
    assert dim.count() == dim.select("item_id").distinct().count() == sku.select("item_number").distinct().count()
    salon = dim.where(F.col("item_type_name") == "Salon Service")
    assert salon.where(F.col("subclass_id").try_cast("int") != 4010).count() == 0
    assert dim.where(F.col("service_category_key").isNull() | (F.col("color_description") != "")).count() == 0


def test_individual_dimension_has_one_row_per_member(spark, sf_mid):
    dim = individuals.individual_dimension_load(spark, sf_mid)
    assert dim.columns == INDIVIDUAL_DIMENSION.schema.fieldNames()
    members = spark.read.parquet(f"{sf_mid}/recipients.parquet")
    assert dim.count() == dim.select("individual_id").distinct().count() == members.select("recipient_id").distinct().count()
    assert dim.where(F.col("deleted_flag").isNull()).count() == 0
    assert dim.where(F.col("final_gender").isNull() & F.col("gender").isNotNull()).count() == 0


def test_card_accounts_keep_their_newest_version_and_get_keys(spark, sf_mid):
    accounts = spark.read.parquet(os.path.join(sf_mid, "creditcardcustomer.parquet")).toPandas()
    newest = accounts.groupby("biaccountnumber")["tslastmodified"].max()
    dimension = card_accounts.credit_card_account_dimension_load(spark, sf_mid).toPandas().set_index("account_number")
    assert sorted(dimension.index) == sorted(newest.index)
    assert (dimension["last_modified"].dropna().sort_index() == newest.dropna().dt.tz_localize(None).sort_index()).all()
    assert dimension.sort_index()["credit_card_account_key"].tolist() == list(range(1, len(newest) + 1))
