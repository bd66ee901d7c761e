"""Language of a text, by family first and then among the family's languages.

A text is described by how often it holds each short run of bytes.  A logistic
regression picks the language family.  Within the family, a linear support vector
machine for each pair of languages votes for one of the two.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstream.llm.storage import for_python, own_name, small_table, stored

#: Languages that are easily confused; any other language is in the family "other".
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tr", "uz"], "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "east asian": ["ja", "ko", "zh"], "uralic": ["et", "fi", "hu"], "semitic": ["ar", "he", "mt"],
}
UNKNOWN = "und"
FEATURES = 2048
_BLOCK = 1 << 20
_LETTER = re.compile(r"[^\W\d_]")
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


@dataclass
class LanguageModel:
    families: list[str]
    family_weights: np.ndarray
    languages: dict[str, list[str]]
    pairs: dict[tuple[str, str], np.ndarray]


def text_features(text: str) -> np.ndarray:
    """Scaled counts of the text's hashed runs of two and three bytes, with a constant at the end."""
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, len(data), _BLOCK):
        block = data[start:start + _BLOCK + 2].astype(np.uint32)
        two = block[:-1] * np.uint32(256) + block[1:]
        three = two[:-1] * np.uint32(256) + block[2:]
        for runs in (two[:_BLOCK], three[:_BLOCK]):
            counts += np.bincount(runs * np.uint32(2654435761) >> np.uint32(21), minlength=FEATURES)
    counts = np.sqrt(counts)
    return np.append(counts / max(np.linalg.norm(counts), 1e-9), 1.0)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 800) -> LanguageModel:
    """Learn from labelled texts.

    About ``texts_per_language`` texts of each language are used, picked by a hash of the
    text.  Rows without a label or without letters teach nothing; with no others, the model
    knows no language and answers ``und``.
    """
    spark = for_python(docs).sparkSession
    labelled = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
                .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    family_of = {lang: family for family, langs in FAMILIES.items() for lang in langs}
    languages: dict[str, list[str]] = {}
    for lang in sorted(counts):
        languages.setdefault(family_of.get(lang, "other"), []).append(lang)
    families = sorted(languages)
    if not families:
        return LanguageModel([], np.zeros((0, FEATURES + 1)), {}, {})
    shares = small_table(spark, [
        {"lang": lang, "family": float(families.index(family)), "share": texts_per_language / counts[lang]}
        for family, langs in languages.items() for lang in langs], "lang string, family double, share double")
    sample = (labelled.join(F.broadcast(shares), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000))
    rows = stored(sample.mapInPandas(_describe, "lang string, family double, features array<float>"), "languages")
    rows = rows.select("lang", "family", array_to_vector("features").alias("features")).coalesce(4).persist()
    try:
        weights = np.zeros((1, FEATURES + 1))
        if len(families) > 1:
            fit = LogisticRegression(labelCol="family", family="multinomial", regParam=1e-4, maxIter=40, standardization=False).fit(rows)
            weights = np.column_stack([fit.coefficientMatrix.toArray(), fit.interceptVector.toArray()])
        pairs = {}
        for langs in languages.values():
            for a, b in combinations(langs, 2):
                two = rows.where(F.col("lang").isin(a, b)).withColumn("label", (F.col("lang") == b).cast("double"))
                fit = LinearSVC(regParam=1e-4, maxIter=40, standardization=False).fit(two)
                pairs[a, b] = np.append(fit.coefficients.toArray(), fit.intercept)
    finally:
        rows.unpersist()
    return LanguageModel(families, weights, languages, pairs)


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        features = [text_features(t)[:-1].astype(np.float32) for t in batch["text"]]
        yield pd.DataFrame({"lang": batch["lang"], "family": batch["family"],
                            "features": pd.Series(features, batch.index, object)})


def predict(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The language of one text and the confidence in it."""
    if not model.families or not text or not _LETTER.search(text):
        return UNKNOWN, 0.0
    features = text_features(text)
    odds = model.family_weights @ features
    chances = np.exp(odds - odds.max())
    family = int(np.argmax(chances))
    langs = model.languages[model.families[family]]
    votes = dict.fromkeys(langs, 0.0)
    for a, b in combinations(langs, 2):
        sure = 1 / (1 + np.exp(-2 * np.clip(model.pairs[a, b] @ features, -30, 30)))
        votes[a] += 1 - sure
        votes[b] += sure
    best = max(langs, key=lambda lang: votes[lang])
    return best, float(chances[family] / chances.sum() * (votes[best] / (len(langs) - 1) if len(langs) > 1 else 1))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    A text that is null or has no letter is ``und`` with score 0.  All rows and other
    columns stay; columns of these two names are replaced.
    """
    found = own_name(docs, "language_found")
    return (for_python(docs).withColumn(found, _predictor(model)(F.col(text_col)))
            .withColumns({name: F.col(found)[name] for name in ("lang_pred", "score")}).drop(found))


def _predictor(model: LanguageModel) -> Callable:
    @F.pandas_udf("lang_pred string, score double")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([predict(t, model) for t in texts], columns=["lang_pred", "score"])
    return found.asNondeterministic()  # else a filter on the result makes Spark predict twice
