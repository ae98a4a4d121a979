"""Households: members with one last name who share a phone number or an address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import normalize_text, valid_numeric_id
from martkit.operators.components import linked_groups
from martkit.operators.skew import spread_lookup
from martkit.sources import read_feed


def group_households(recipients: DataFrame, phonenumber: DataFrame) -> DataFrame:
    """Every member with the household's smallest member id and its number of members.

    Two members are linked by a last name and a phone number, or a last name and an address;
    all rows of a member count, in any combination.  Case and outer white space do not matter in
    names and addresses, and only digits do in phone numbers.  Missing values link nobody.
    """
    members = recipients.where(valid_numeric_id("recipient_id"))
    names = members.select("recipient_id", normalize_text("last_name").alias("name")).where("name != ''").distinct()
    phones = phonenumber.select(
        F.col("irecipientid").alias("recipient_id"), F.lit("phone").alias("kind"), F.regexp_replace("sphone", "[^0-9]", "").alias("value")
    )
    addresses = members.select("recipient_id", F.lit("address"), normalize_text("primary_international_address"))
    contacts = phones.union(addresses).where("value != ''").distinct()
    shared = names.join(contacts, "recipient_id").select("recipient_id", F.to_json(F.array("name", "kind", "value")).alias("tie"))
    first = shared.groupBy(F.col("tie").alias("__tie")).agg(F.min("recipient_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = spread_lookup(shared, first, "tie", "__tie").where("n > 1").select(F.col("recipient_id").alias("a"), "b")
    groups = linked_groups(links)
    ids = members.select("recipient_id").distinct()
    placed = ids.join(groups, ids["recipient_id"] == groups["id"], "left")
    placed = placed.select("recipient_id", F.coalesce("group", "recipient_id").alias("household_id"))
    sizes = placed.groupBy(F.col("household_id").alias("__household")).agg(F.count("*").alias("members"))
    return spread_lookup(placed, sizes, "household_id", "__household").drop("__household")


def household_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    return group_households(read_feed(spark, feed_dir, "recipients"), read_feed(spark, feed_dir, "phonenumber"))


# Reference SQL (DuckDB, over views named after the feeds) that tests compare the query with.
_TRIM = r"upper(regexp_replace({}, '^[\s\x{{00A0}}]+|[\s\x{{00A0}}]+$', '', 'g'))"
HOUSEHOLD_CLUSTERS_SQL = f"""
WITH RECURSIVE m AS (SELECT DISTINCT recipient_id AS id FROM recipients WHERE recipient_id <> 0),
n AS (SELECT DISTINCT recipient_id AS id, {_TRIM.format('last_name')} AS name FROM recipients WHERE recipient_id <> 0),
c AS (SELECT irecipientid AS id, 'p' || regexp_replace(sphone, '[^0-9]', '', 'g') AS v FROM phonenumber
  UNION SELECT recipient_id, 'a' || {_TRIM.format('primary_international_address')} FROM recipients),
t AS (SELECT id, name, v FROM n JOIN c USING (id) WHERE name <> '' AND length(v) > 1),
e AS MATERIALIZED (SELECT DISTINCT x.id AS a, y.id AS b FROM t x JOIN t y ON x.name = y.name AND x.v = y.v),
r AS (SELECT id AS a, id AS b FROM m UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
h AS (SELECT a AS recipient_id, MIN(b) AS household_id FROM r GROUP BY a)
SELECT recipient_id, household_id, COUNT(*) OVER (PARTITION BY household_id) AS members FROM h
"""
