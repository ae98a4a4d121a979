"""Checks that run inside a load and stop it before it publishes anything."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martkit.functions import blank_to_null, clean_date


class LostDatesError(ValueError):
    """More date texts than allowed were no dates and would become NULL."""


def watch_dates(feed: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, Observation]:
    """``feed`` with counts of its date texts, and of those that are no dates, taken as it is read."""
    counts = []
    for column in columns:
        given = blank_to_null(column).isNotNull()
        counts.append(F.count_if(given).alias(f"{column}.given"))
        counts.append(F.count_if(given & clean_date(column).isNull()).alias(f"{column}.lost"))
    watch = Observation()
    return feed.observe(watch, *counts), watch


def check_dates(watch: Observation, most: float) -> dict[str, int]:
    """The texts lost per column; raises when one column lost more than the share ``most`` of its texts.

    The watched feed must have been read by an action; until then this waits.
    """
    counts = watch.get
    lost = {name.removesuffix(".lost"): n for name, n in counts.items() if name.endswith(".lost")}
    above = {c: n for c, n in lost.items() if n > most * counts[f"{c}.given"]}
    if above:
        raise LostDatesError(f"texts that are no dates, by column: {above}")
    return lost


def one_row_per_key(stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``stage`` with equal rows of a key made one; a key with rows that differ stops the query.

    The check is part of the plan: one aggregate that combines before its shuffle.  Rows with a
    NULL in their key are left as they are, as they match nothing.
    """
    complete = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False)) == F.lit(False)
    row = F.struct(*stage.columns)
    ends = stage.where(complete).groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    named = F.concat_ws(", ", *[F.concat(F.lit(f"{k}="), F.col(f"__{k}").cast("string")) for k in keys])
    problem = F.raise_error(F.concat(F.lit("conflicting rows for "), named))
    kept = ends.select(F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(problem.cast(ends.schema["low"].dataType)).alias("row"))
    return kept.select("row.*").unionByName(stage.where(~complete))
