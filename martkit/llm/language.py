"""Language identification in two steps: first the language family, then the language in it.

Both steps use linear support vector machines that each separate two classes (one-versus-one),
on the frequencies of hashed three-byte sequences of the whole text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.sampling import sample_per_label
from martkit.llm.storage import long_texts, materialize

UNKNOWN = "und"

#: Language families by ISO 639-1 code.  A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}

BUCKETS = 1024
_SLICE = 1 << 20
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13, *range(33, 65)]] = 32


def sequence_frequencies(texts: pa.Array) -> np.ndarray:
    """Per text the square roots of its hashed three-byte frequencies, as a unit vector."""
    out = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for i, text in enumerate(texts):
        data = np.frombuffer(b" " + (text.as_py() or "").encode() + b" ", dtype=np.uint8)
        for at in range(0, len(data) - 2, _SLICE):
            b = _LOWER[data[at : at + _SLICE + 2]]
            code = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D))
            code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(22)
            out[i] += np.bincount(code, minlength=BUCKETS)
    return np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1))


@dataclass
class PairwiseSvm:
    """One linear separator for every pair of classes; a class's score is its mean win chance."""

    classes: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, BUCKETS), np.float32))
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))

    def scores(self, features: np.ndarray) -> np.ndarray:
        if len(self.classes) == 1:
            return np.ones((len(features), 1))
        wins = 1 / (1 + np.exp(-3 * np.clip(features @ self.weights.T + self.offsets, -10, 10)))
        out = np.zeros((len(features), len(self.classes)))
        for k, (a, b) in enumerate(itertools.combinations(range(len(self.classes)), 2)):
            out[:, a] += wins[:, k]
            out[:, b] += 1 - wins[:, k]
        return out / (len(self.classes) - 1)


def _fit_pairs(examples: DataFrame, label: str, classes: list[str]) -> PairwiseSvm:
    """Fits a separator for every pair of classes; each sees the examples of its two classes only."""
    models = []
    for a, b in itertools.combinations(classes, 2):
        pair = examples.where(F.col(label).isin(a, b)).select("features", (F.col(label) == a).cast("double").alias("label"))
        models.append(LinearSVC(maxIter=25, regParam=1e-4, standardization=False).fit(pair))
    if not models:
        return PairwiseSvm(classes)
    weights = np.array([m.coefficients.toArray() for m in models], dtype=np.float32)
    return PairwiseSvm(classes, weights, np.array([m.intercept for m in models], dtype=np.float32))


@dataclass
class LanguageModel:
    """A separator of families, and for each family one of its languages."""

    families: PairwiseSvm
    languages: dict[str, PairwiseSvm]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best language of the best family, and the product of both scores."""
        by_family = self.families.scores(features)
        family, score = by_family.argmax(axis=1), by_family.max(axis=1)
        langs = np.empty(len(features), dtype=object)
        for k, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == k)
            if len(rows):
                inner = self.languages[name]
                within = inner.scores(features[rows])
                langs[rows] = np.array(inner.classes, dtype=object)[within.argmax(axis=1)]
                score[rows] *= within.max(axis=1)
        return langs, score


def _features(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        rows = sequence_frequencies(batch.column(1))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), BUCKETS).cast(pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["lang", "numbers"])


def fit_languages(labelled: DataFrame, most_per_language: int = 1000) -> LanguageModel | None:
    """Fits the model on a sample of ``labelled`` (doc_id, text, lang) of bounded size.

    At most about ``most_per_language`` texts of each language are used.  Rows without text or
    language teach nothing; without any example there is no model.
    """
    usable = labelled.where("lang is not null").where(has_letter("text")).select("doc_id", "text", "lang")
    sample, shares = sample_per_label(usable, "lang", most_per_language)
    if not shares:
        return None
    numbers = long_texts(sample).select("lang", "text").mapInArrow(_features, "lang string, numbers array<float>")
    family = F.coalesce(F.create_map(*[F.lit(x) for kv in FAMILY_OF.items() for x in kv])[F.col("lang")], "lang")
    examples = materialize(numbers.withColumn("family", family), "language-examples")
    examples = examples.select("lang", "family", array_to_vector("numbers").alias("features"))
    inside: dict[str, list[str]] = {}
    for lang in sorted(shares):
        inside.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    return LanguageModel(
        _fit_pairs(examples, "family", sorted(inside)),
        {name: _fit_pairs(examples, "lang", langs) for name, langs in inside.items()},
    )


def has_letter(text: str) -> Column:
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) from the whole text of every row.

    NULL texts, texts without a letter and all texts if there is no model are ``und`` with
    score 0.  Columns of ``docs`` that carry one of the new names are replaced.
    """

    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(texts):
        langs, scores = model.predict(sequence_frequencies(pa.array(texts, type=pa.string(), from_pandas=True)))
        return pd.DataFrame({"lang": langs, "score": scores})

    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    found = long_texts(docs).withColumn("_found", predict("text"))
    known = has_letter("text")
    return found.withColumns(
        {
            "lang_pred": F.when(known, F.col("_found.lang")).otherwise(UNKNOWN),
            "score": F.when(known, F.col("_found.score")).otherwise(0.0),
        }
    ).drop("_found")


def held_out(parts: int, part: int) -> Column:
    """A repeatable split by document: whether a hash of the id falls into one of ``parts`` parts."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out(3, 1)))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score"
    )
