"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import hash_key, materialize


def sample_per_label(rows: DataFrame, label: str, most: int, key: str = "doc_id") -> tuple[DataFrame, dict]:
    """About ``most`` rows of each label at most, chosen by a hash of ``key``, and each label's share taken.

    Every row has the same chance within its label, and reruns choose the same rows.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    shares = {k: min(1.0, most / n) for k, n in counts.items()}
    if not shares:
        return materialize(rows, "labelled-sample"), shares
    limit = F.create_map(*[F.lit(x) for k, s in shares.items() for x in (k, int(s * (2**62)) * 2 - 1)])
    return materialize(rows.where(hash_key(key) <= limit[F.col(label)]), "labelled-sample"), shares
