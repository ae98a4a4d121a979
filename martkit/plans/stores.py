"""The store and subclass dimensions, which have no feed of their own.

Stores are inferred from the facts that name them: every store id a sale, card or salon line
uses gets a row and keeps its key from then on.  Subclasses are the lowest level of the
merchandise tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import natural_key
from martkit.operators.keys import resolve_key


def inferred_ids(uses: Sequence[tuple[DataFrame, str]], out: str) -> DataFrame:
    """The distinct ids that any of the (feed, column) pairs names, as exact text, without NULL and ''."""
    named = [df.select(F.col(column).cast("string").alias(out)).where(F.col(out) != "") for df, column in uses]
    return reduce(DataFrame.unionByName, named).distinct()


def stage_store_dimension(saledetail: DataFrame, card_points: DataFrame, salon_lines: DataFrame) -> DataFrame:
    """One row per store that the facts name, without a key yet."""
    stores = inferred_ids([(saledetail, "store_number"), (card_points, "sstorenum"), (salon_lines, "salon_store_num")], "store_id")
    return stores.select(F.lit(None).cast("long").alias("store_key"), "store_id", natural_key("LOCATION-STORE-", "store_id").alias("store_nk"))


def stage_subclass_dimension(merchhierarchy: DataFrame) -> DataFrame:
    """One row per subclass of the merchandise tree, with its smallest name, without a key yet."""
    leaves = merchhierarchy.where("level_of_a_hierarchy_node = 5 and class_number is not null").groupBy("class_number")
    leaves = leaves.agg(F.min("class_description").alias("subclass_name"))
    return leaves.select(F.lit(None).cast("long").alias("subclass_key"), F.col("class_number").alias("subclass_id"), "subclass_name")


def item_keys(items: DataFrame, subclasses: DataFrame) -> DataFrame:
    """Per item_id of ``items`` (item_id, item_key, subclass_id) its key and its subclass's, 0 if unknown."""
    known = subclasses.groupBy("subclass_id").agg(F.min("subclass_key").alias("subclass_key"))
    keys = items.select("item_id", "item_key", "subclass_id").join(known, "subclass_id", "left")
    return keys.select("item_id", "item_key", F.coalesce("subclass_key", F.lit(0)).alias("subclass_key"))


def resolve_item_store_keys(lines: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Adds to sale lines the keys of their item, its subclass and their store, 0 when unknown.

    ``items`` comes from :func:`item_keys`; ``stores`` has store_id and store_key.  Ids are
    compared as exact text, so a zero-padded SKU is another item.
    """
    packed = items.select("item_id", F.struct("item_key", "subclass_key").alias("keys"))
    found = resolve_key(lines, packed, "item_number_sku", "item_id", "keys", "__item", default=None)
    found = found.withColumns(
        {name: F.coalesce(F.col(f"__item.{key}"), F.lit(0)) for name, key in (("offering_item_key", "item_key"), ("subclass_key", "subclass_key"))}
    )
    return resolve_key(found.drop("__item"), stores, "store_number", "store_id", "store_key", "store_key")
