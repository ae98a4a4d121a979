"""Mixing sources of documents to target weights, with DataFrame functions only.

Every document gets a hash-random key.  A distributed running sum of sizes in key order then
tells where a source's budget ends: the mix takes whole passes over a small source, and of the
last pass the documents before the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.storage import hash_key, materialize, running_sums

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and return.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def word_count(text: str) -> Column:
    """Number of words of a text column, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weight(rank: Column) -> Column:
    """Weights 1, 2, 3 in turn for the first, second, third source and so on."""
    return (rank - 1) % 3 + 1


def source_targets(sizes: DataFrame, weight=cycling_weight, most_repeats: int = 3) -> DataFrame:
    """Adds ``target``: what each source gives to a mix as large as all sources together.

    ``sizes`` has one row per source (source, source_size).  ``weight`` turns a source's rank
    by code point (from 1, NULL last) into its positive weight.  Targets share out the total by
    weight; none exceeds ``most_repeats`` times its source's size, and the excess is shared out
    again by weight until none is above.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    ranked = ranked.withColumns(
        {"weight": weight(F.col("rank")).cast("double"), "most": (F.col("source_size") * most_repeats).cast("double")}
    )
    # Sources reach their limit in the order of limit per weight.  The first one that does not
    # sets the level (words per weight) of itself and all after it.
    order = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    spent = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) - spent) / open_weight)
    free = F.col("most") > F.col("level") * F.col("weight")
    level = F.min(F.when(free, F.struct(F.col("most") / F.col("weight"), "rank", "level"))).over(everything)["level"]
    return levels.select(
        "source", "source_size", F.least("most", F.coalesce(level * F.col("weight"), "most")).alias("target")
    )


def mix_plan(docs: DataFrame, size: Column, weight=cycling_weight, seed: int = 0, most_repeats: int = 3) -> DataFrame:
    """Plans how often a mix takes each document, so that every source meets its target.

    Returns the rows of ``docs`` (which needs ``doc_id`` and ``source``) with ``size``,
    ``source_size``, ``target``, ``copies`` (whole copies taken) and ``head`` (words taken of
    one more copy, which the budget cuts short; else 0).  ``copies * size + head`` adds up to
    the source's target, rounded to a whole word.

    The choice depends on id, size and seed only, so reruns agree.  Documents of size 0 cost
    nothing: those before the cut are taken like others, and a source without any words is
    taken once.  NULL is a source of its own.  Rows with equal id and size are interchangeable.
    """
    keyed = docs.withColumns({"size": size, "_key": hash_key("doc_id", seed=seed)})
    narrow = materialize(keyed.select("source", "size", "_key"), "sizes")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weight, most_repeats), "targets")
    targets = targets.selectExpr(
        "source as _source",
        "source_size",
        "target",
        "if(source_size = 0, 1, cast(round(target) as long) div greatest(source_size, 1)) as _passes",
        "cast(round(target) as long) % greatest(source_size, 1) as _rest",
    )
    placed = running_sums(keyed, narrow, "source", "_key", "size", "_start")
    joined = placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    left = F.col("_rest") - F.col("_start")
    whole = (left > 0) & (left >= F.col("size"))
    return joined.withColumns(
        {
            "copies": (F.col("_passes") + whole.cast("int")).cast("long"),
            "head": F.when((left > 0) & ~whole, left).otherwise(0).cast("long"),
        }
    ).drop("_key", "_start", "_source", "_passes", "_rest")


def mixed_documents(docs: DataFrame, weight=cycling_weight, seed: int = 0, most_repeats: int = 3) -> DataFrame:
    """The mix itself: each document as often as the plan takes it, in the columns of ``docs``.

    Texts stay whole: the one document per source that the budget would cut short is taken or
    left, whichever comes nearer to the budget.  Other columns are carried along, whatever their names.
    """
    rows = docs.select("doc_id", "source", F.struct("*").alias("doc"))
    plan = mix_plan(rows, word_count("doc.text"), weight, seed, most_repeats)
    one_more = (F.col("head") > 0) & (2 * F.col("head") >= F.col("size"))
    times = (F.col("copies") + one_more.cast("int")).cast("int")
    return plan.where(times > 0).select("doc", F.explode(F.sequence(F.lit(1), times))).select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 in turn takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = materialize(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    taken = F.col("copies") * F.col("size") + F.col("head")
    return mix_plan(sized, F.col("size")).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
