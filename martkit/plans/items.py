"""Item dimension: subclass backfill, merchandise tree, colour, prior fallback, orphans.

An item's row in the item master may lack a subclass or description; these are backfilled
from sale lines, points lines and salon service names.  The item is then placed in the
flattened merchandise tree by its subclass; where the tree has no path, the previous item
dimension supplies the tree columns.  Transaction feeds are reduced **per SKU before** they
meet the item master, so a SKU that appears on a tenth of all sale lines costs one partial
row per map task, not a fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import clean_timestamp
from martkit.operators.hierarchy import flatten_hierarchy, walk_to_top
from martkit.operators.enrich import Branch, backfill_from_feeds, extract_attribute, orphan_keys
from martkit.operators.ranking import first_per_key, latest_per_key, preferred_value
from martkit.plans.loads import add_to_log
from martkit.plans.marts import ITEM_DIMENSION, merge_into
from martkit.sources import conform, read_feed, read_optional_feed

# Levels of the merchandise tree, from level 1 down to level 5.
TREE_LEVELS = ["root", "division", "department", "category", "subclass"]
# Subclass code of salon services, compared as an integer.
SALON_SUBCLASS = 4010
SALON_SERVICE_TYPE = "Salon Service"
OFFERING_ITEM_TYPE = "Offering Item"
# Attribute name that holds an item's colour, matched exactly.
COLOR_ATTRIBUTE = "color"

TREE_COLUMNS = [
    "subclass_name",
    "category_id",
    "category_name",
    "department_id",
    "department_name",
    "division_id",
    "division_name",
    "root_id",
    "root_name",
]


def flatten_merch_hierarchy(merchhierarchy: DataFrame) -> DataFrame:
    """One row per path from the root through division, department, category and subclass."""
    paths = flatten_hierarchy(
        merchhierarchy,
        "class_number",
        "class_number_of_parent",
        "level_of_a_hierarchy_node",
        "class_description",
        TREE_LEVELS,
    )
    return paths.select(*[f"{lvl}_{part}" for lvl in TREE_LEVELS for part in ("id", "name")])


def item_hierarchy_flatten(spark: SparkSession, feed_dir: str) -> DataFrame:
    return flatten_merch_hierarchy(read_feed(spark, feed_dir, "merchhierarchy"))


def backfill_subclass(sku: DataFrame, saledetail: DataFrame, pointsdetail: DataFrame) -> DataFrame:
    """Item master rows with ``subclass``: the master's, else the smallest non-NULL one of the
    SKU's sale lines, else of its points lines."""
    return backfill_from_feeds(
        sku,
        "item_number",
        [(saledetail, "item_number_sku", "subclass_of_article"), (pointsdetail, "item_number_sku", "merch_hierarchy_sub_class")],
        "subclass",
        first="sub_class_of_merch_hierarchy",
    )


def backfill_item_subclass(
    sku: DataFrame, saledetail: DataFrame, pointsdetail: DataFrame, salon_lines: DataFrame
) -> DataFrame:
    """Each item master row's subclass and description with fallbacks.

    Subclass: the master's, else the smallest non-NULL sale-line subclass of that SKU, else
    the smallest non-NULL points-line subclass.  Description: the master's, else the
    smallest non-NULL salon service name whose service id written as text equals the item.
    Matching is exact text; identical result rows collapse.
    """
    with_subclass = backfill_subclass(sku, saledetail, pointsdetail)
    services = salon_lines.select(F.col("service_id").cast("string").alias("service"), "service_name")
    with_description = backfill_from_feeds(
        with_subclass, "item_number", [(services, "service", "service_name")], "item_description",
        first="article_description",
    )
    return with_description.select(
        F.col("item_number").alias("item_id"), "subclass", "item_description"
    ).distinct()


def item_subclass_backfill(spark: SparkSession, feed_dir: str) -> DataFrame:
    return backfill_item_subclass(
        read_feed(spark, feed_dir, "sku"),
        read_feed(spark, feed_dir, "saledetail"),
        read_feed(spark, feed_dir, "pointsdetail"),
        read_feed(spark, feed_dir, "salonsaledetail"),
    )


def item_colors(sku: DataFrame, productmeta: DataFrame) -> DataFrame:
    """Each distinct item's newest value of the attribute named exactly ``'color'``."""
    items = sku.select("item_number").distinct()
    colored = extract_attribute(
        items, "item_number", productmeta, "ssku", "sname", COLOR_ATTRIBUTE, "svalue", ["tslastmodified"], "color_name"
    )
    return colored.select(F.col("item_number").alias("item_id"), "color_name", F.lit("").alias("color_description"))


def item_color_attribute(spark: SparkSession, feed_dir: str) -> DataFrame:
    return item_colors(read_feed(spark, feed_dir, "sku"), read_feed(spark, feed_dir, "productmeta"))


def item_type(subclass) -> F.Column:
    """``'Salon Service'`` when the subclass read as an integer is 4010, else ``'Offering Item'``."""
    return F.when(
        F.col(subclass).try_cast("int") == SALON_SUBCLASS, F.lit(SALON_SERVICE_TYPE)
    ).otherwise(F.lit(OFFERING_ITEM_TYPE))


def place_items_in_tree(items: DataFrame, paths: DataFrame) -> DataFrame:
    """Joins items to tree paths whose subclass equals the item's subclass exactly.

    An item whose subclass has no path (NULL, unknown, zero-padded or broken chain) keeps
    one row with NULL tree columns.
    """
    joined = items.join(paths, items["subclass"] == paths["subclass_id"], "left")
    return joined.select(
        "item_id",
        "item_description",
        item_type("subclass").alias("item_type_name"),
        F.col("subclass").alias("subclass_id"),
        *TREE_COLUMNS,
    )


def item_hierarchy_enrichment(spark: SparkSession, feed_dir: str) -> DataFrame:
    items = item_subclass_backfill(spark, feed_dir)
    return place_items_in_tree(items, item_hierarchy_flatten(spark, feed_dir))


def fallback_to_prior(current: DataFrame, prior: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Column by column, takes the prior dimension's value where the current one is NULL.

    The prior side is reduced to one row per key first (its smallest tuple of ``cols``
    among rows that have any of them), so the fallback never multiplies rows.
    """
    has_any = F.lit(False)
    for c in cols:
        has_any = has_any | F.col(c).isNotNull()
    reduced = first_per_key(prior.select(key, *cols).where(has_any), [key], cols)
    renamed = reduced.select(F.col(key).alias("__prior_key"), *[F.col(c).alias(f"__prior_{c}") for c in cols])
    joined = current.join(renamed, current[key] == renamed["__prior_key"], "left")
    return joined.select(
        *[
            F.coalesce(F.col(c), F.col(f"__prior_{c}")).alias(c) if c in cols else F.col(c)
            for c in current.columns
        ]
    )


def preferred_service_names(salon_lines: DataFrame) -> DataFrame:
    """Every salon line with its service's preferred name.

    Within a service id (NULL ids form one group), blank names rank last; the others rank by
    ticket number, greatest first, then a NULL name, then the greatest text.
    """
    name = F.col("service_name")
    order = [
        F.coalesce(name != "", F.lit(True)),
        F.col("salon_tran_num"),
        name.isNull(),
        name,
    ]
    ranked = preferred_value(
        salon_lines.select("salon_tran_num", "service_id", "service_name"),
        "service_id",
        "service_name",
        order,
        out="preferred_name",
    )
    return ranked.select("salon_tran_num", "service_id", "service_name", "preferred_name")


def salon_service_name_preferred(spark: SparkSession, feed_dir: str) -> DataFrame:
    return preferred_service_names(read_feed(spark, feed_dir, "salonsaledetail"))


def item_orphans(
    saledetail: DataFrame,
    pointsdetail: DataFrame,
    salon_lines: DataFrame,
    productmeta: DataFrame,
    sku: DataFrame,
    run_ts=None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Item ids used by the sale, points, salon or attribute feeds but missing from the item
    master (exact text), NULL included as one candidate, stamped with the run's time; per
    value of the columns ``by``, if any."""
    branches = [
        Branch(saledetail, "item_number_sku"),
        Branch(pointsdetail, "item_number_sku"),
        Branch(productmeta, "ssku"),
        Branch(salon_lines, "service_id"),
    ]
    return orphan_keys(branches, sku, "item_number", "item_id", run_ts, by)


def item_orphan_log(
    spark: SparkSession, feed_dir: str, warehouse: str | None = None, run: str | None = None
) -> DataFrame:
    """Adds this run's orphan item ids to their log."""
    rows = item_orphans(
        read_feed(spark, feed_dir, "saledetail"),
        read_feed(spark, feed_dir, "pointsdetail"),
        read_feed(spark, feed_dir, "salonsaledetail"),
        read_feed(spark, feed_dir, "productmeta"),
        read_feed(spark, feed_dir, "sku"),
    )
    return add_to_log(rows, "item_orphan_log", warehouse, run)


def check_hierarchy(merchhierarchy: DataFrame) -> DataFrame:
    """Where each node's parent chain ends, after how many hops, and why."""
    return walk_to_top(
        merchhierarchy, "class_number", "class_number_of_parent", "level_of_a_hierarchy_node"
    )


def hierarchy_integrity_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    return check_hierarchy(read_feed(spark, feed_dir, "merchhierarchy"))


def newest_items(sku: DataFrame) -> DataFrame:
    """The newest item master row of every item."""
    return latest_per_key(sku, ["item_number"], [clean_timestamp("last_modified"), "last_modified"])


def subclass_paths(merchhierarchy: DataFrame) -> DataFrame:
    """One tree path per subclass: the smallest."""
    paths = flatten_merch_hierarchy(merchhierarchy).where(F.col("subclass_id").isNotNull())
    return first_per_key(paths, ["subclass_id"], TREE_COLUMNS)


def item_divisions(
    sku: DataFrame, saledetail: DataFrame, pointsdetail: DataFrame, merchhierarchy: DataFrame
) -> DataFrame:
    """Every item's division (``item_id``, ``division_id``, ``division_name``), as the item dimension has it."""
    items = backfill_subclass(newest_items(sku), saledetail, pointsdetail)
    paths = subclass_paths(merchhierarchy)
    return items.join(paths, items["subclass"] == paths["subclass_id"], "left").select(
        F.col("item_number").alias("item_id"), "division_id", "division_name"
    )


def stage_item_dimension(
    sku: DataFrame,
    saledetail: DataFrame,
    pointsdetail: DataFrame,
    salon_lines: DataFrame,
    productmeta: DataFrame,
    merchhierarchy: DataFrame,
    prior: DataFrame | None = None,
    salonservice: DataFrame | None = None,
    brandmapping: DataFrame | None = None,
    service_categories: DataFrame | None = None,
) -> DataFrame:
    """One staged row per item of the item master.

    The item's newest master version is used; its subclass and description are backfilled,
    it is placed in the tree (one path per subclass: the smallest), tree columns missing in
    the current tree come from the same subclass in ``prior``, and the newest ``'color'`` attribute is attached.
    The salon category is the preferred category of the item's salon service.
    """
    newest = newest_items(sku)
    items = backfill_item_subclass(newest, saledetail, pointsdetail, salon_lines)
    placed = place_items_in_tree(items, subclass_paths(merchhierarchy))
    if prior is not None:
        placed = fallback_to_prior(
            placed, prior.select("subclass_id", *TREE_COLUMNS), "subclass_id", TREE_COLUMNS
        )
    colors = item_colors(newest, productmeta)
    attrs = newest.select(
        F.col("item_number").alias("__attr_item"),
        F.col("size").alias("size_code"),
        "dotcom",
        "key_benefit",
        clean_timestamp("last_modified").alias("last_modified"),
        F.col("lower_level_of_packing_hierarchy").alias("uom"),
        "material_type",
        "price_band_category",
        "product_target",
        "salon_designation",
        "skintype",
        "subbrands",
        "target_customer",
        F.col("brand").alias("brand_id"),
    )
    staged = placed.join(colors, "item_id", "left").join(
        attrs, placed["item_id"] == attrs["__attr_item"], "left"
    )
    if salonservice is not None:
        categories = preferred_value(
            salonservice.select("service_id", "salon_service_id", "category"),
            "service_id",
            "category",
            [F.coalesce(F.col("category") != "", F.lit(True)), F.col("salon_service_id")],
            out="__preferred_category",
        ).groupBy(F.col("service_id").cast("string").alias("__svc")).agg(
            F.max("__preferred_category").alias("category")
        )
        staged = staged.join(categories, staged["item_id"] == categories["__svc"], "left")
    if service_categories is not None:
        keys = service_categories.groupBy(F.col("service_id").cast("string").alias("__svc_key")).agg(
            F.min("service_category_key").alias("service_category_key")
        )
        staged = staged.join(keys, staged["item_id"] == keys["__svc_key"], "left")
    if brandmapping is not None:
        brands = brandmapping.groupBy(F.col("brand_id").alias("__brand")).agg(F.min("brand_name").alias("brand_name"))
        staged = staged.join(brands, staged["brand_id"] == brands["__brand"], "left")
    staged = staged.withColumn(
        "service_category_key",
        F.coalesce(F.col("service_category_key"), F.lit(0)) if "service_category_key" in staged.columns else F.lit(0),
    )
    # One row per item: distinct master rows may still disagree; keep the smallest tuple.
    conformed = conform(staged, ITEM_DIMENSION.schema)
    rest = [c for c in conformed.columns if c != "item_id"]
    return first_per_key(conformed, ["item_id"], rest).select(*conformed.columns)


def item_dimension(mart: DataFrame, stage: DataFrame) -> DataFrame:
    return merge_into(ITEM_DIMENSION, mart, stage)


def item_dimension_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First load of the item dimension from the item master and its fallback feeds."""
    mart = spark.createDataFrame([], ITEM_DIMENSION.schema)
    stage = stage_item_dimension(
        read_feed(spark, feed_dir, "sku"),
        read_feed(spark, feed_dir, "saledetail"),
        read_feed(spark, feed_dir, "pointsdetail"),
        read_feed(spark, feed_dir, "salonsaledetail"),
        read_feed(spark, feed_dir, "productmeta"),
        read_feed(spark, feed_dir, "merchhierarchy"),
        salonservice=read_optional_feed(spark, feed_dir, "salonservice"),
        brandmapping=read_optional_feed(spark, feed_dir, "brandmapping"),
        service_categories=read_optional_feed(spark, feed_dir, "salon_service_category_dimension"),
    )
    return item_dimension(mart, stage)


# Reference SQL (DuckDB, over views named after the feeds) that tests compare the queries with.
_LEVEL_SQL = "SELECT DISTINCT class_number, class_description, class_number_of_parent FROM merchhierarchy WHERE level_of_a_hierarchy_node = {k}"
ITEM_HIERARCHY_FLATTEN_SQL = f"""
SELECT l1.class_number AS root_id, l1.class_description AS root_name,
  l2.class_number AS division_id, l2.class_description AS division_name,
  l3.class_number AS department_id, l3.class_description AS department_name,
  l4.class_number AS category_id, l4.class_description AS category_name,
  l5.class_number AS subclass_id, l5.class_description AS subclass_name
FROM ({_LEVEL_SQL.format(k=1)}) l1
LEFT JOIN ({_LEVEL_SQL.format(k=2)}) l2 ON l2.class_number_of_parent = l1.class_number
LEFT JOIN ({_LEVEL_SQL.format(k=3)}) l3 ON l3.class_number_of_parent = l2.class_number
LEFT JOIN ({_LEVEL_SQL.format(k=4)}) l4 ON l4.class_number_of_parent = l3.class_number
LEFT JOIN ({_LEVEL_SQL.format(k=5)}) l5 ON l5.class_number_of_parent = l4.class_number
"""

ITEM_SUBCLASS_BACKFILL_SQL = """
SELECT DISTINCT s.item_number AS item_id,
  COALESCE(s.sub_class_of_merch_hierarchy,
    (SELECT MIN(d.subclass_of_article) FROM saledetail d WHERE d.item_number_sku = s.item_number),
    (SELECT MIN(p.merch_hierarchy_sub_class) FROM pointsdetail p WHERE p.item_number_sku = s.item_number)
  ) AS subclass,
  COALESCE(s.article_description,
    (SELECT MIN(v.service_name) FROM salonsaledetail v WHERE CAST(v.service_id AS VARCHAR) = s.item_number)
  ) AS item_description
FROM sku s
"""

ITEM_COLOR_ATTRIBUTE_SQL = """
SELECT i.item_number AS item_id,
  (SELECT m.svalue FROM productmeta m WHERE m.ssku = i.item_number AND m.sname = 'color'
   ORDER BY m.tslastmodified DESC NULLS LAST, m.svalue DESC NULLS LAST LIMIT 1) AS color_name,
  '' AS color_description
FROM (SELECT DISTINCT item_number FROM sku) i
"""

ITEM_HIERARCHY_ENRICHMENT_SQL = f"""
SELECT b.item_id, b.item_description,
  CASE WHEN TRY_CAST(b.subclass AS INTEGER) = 4010 THEN 'Salon Service' ELSE 'Offering Item' END AS item_type_name,
  b.subclass AS subclass_id, f.subclass_name, f.category_id, f.category_name, f.department_id,
  f.department_name, f.division_id, f.division_name, f.root_id, f.root_name
FROM ({ITEM_SUBCLASS_BACKFILL_SQL}) b LEFT JOIN ({ITEM_HIERARCHY_FLATTEN_SQL}) f ON f.subclass_id = b.subclass
"""

SALON_SERVICE_NAME_PREFERRED_SQL = """
SELECT salon_tran_num, service_id, service_name,
  FIRST_VALUE(service_name) OVER (
    PARTITION BY service_id
    ORDER BY CASE WHEN service_name = '' THEN 1 ELSE 0 END, salon_tran_num DESC, service_name DESC NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS preferred_name
FROM salonsaledetail
"""

ITEM_ORPHAN_IDS_SQL = """
SELECT item_id FROM (
  SELECT item_number_sku AS item_id FROM saledetail
  UNION SELECT item_number_sku FROM pointsdetail
  UNION SELECT ssku FROM productmeta
  UNION SELECT CAST(service_id AS VARCHAR) FROM salonsaledetail) c
WHERE NOT EXISTS (SELECT 1 FROM sku s WHERE s.item_number = c.item_id)
"""

HIERARCHY_INTEGRITY_CHECK_SQL = """
WITH RECURSIVE g AS (
  SELECT class_number AS node, MIN(class_number_of_parent) AS parent,
    BOOL_OR(COALESCE(level_of_a_hierarchy_node = 1, FALSE)) AS is_root
  FROM merchhierarchy GROUP BY class_number),
w(start, cur, hops, visited) AS (
  SELECT node, node, CAST(0 AS BIGINT), [node] FROM g
  UNION ALL
  SELECT w.start, g.parent, w.hops + 1, list_append(w.visited, g.parent)
  FROM w JOIN g ON w.cur = g.node
  WHERE g.parent IS NOT NULL AND g.parent <> '' AND g.parent IN (SELECT node FROM g)
    AND NOT list_contains(w.visited, g.parent)),
last AS (
  SELECT start, cur, hops, visited FROM (
    SELECT *, row_number() OVER (PARTITION BY start ORDER BY hops DESC) AS rn FROM w) WHERE rn = 1)
SELECT last.start AS class_number, last.cur AS top_id, last.hops,
  CASE WHEN g.parent IS NULL OR g.parent = '' THEN (CASE WHEN g.is_root THEN 'root' ELSE 'top' END)
       WHEN g.parent NOT IN (SELECT node FROM g) THEN 'broken'
       ELSE 'cycle' END AS status
FROM last JOIN g ON last.cur = g.node
"""
