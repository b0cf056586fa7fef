"""Language identification by the nearest centroid of TF-IDF n-gram vectors.

Every language is described by several centroids, found by clustering the vectors of its example texts, so
that prose, tables and capitals of one language need not share one average.  A text takes the language of
the centroid with the highest cosine, unless even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from zoneflow.llm.grams import CharGrams
from zoneflow.llm.sampling import in_sample

GRAMS = {"shortest": 1, "longest": 3, "buckets": 1 << 13}
#: Language of texts that are too far from every centroid or have no letters.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Inverse document frequencies, unit centroids and the language of each centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    def nearest(self, vector: np.ndarray) -> tuple[str, float]:
        """Language and cosine of the centroid nearest to a unit vector."""
        cosines = self.centroids @ vector
        best = int(cosines.argmax())
        return self.languages[best], float(np.clip(cosines[best], 0, 1))


def tf_idf(grams: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vector of a text's n-grams; repeats count by the square root, or one refrain would rule the text."""
    vector = np.sqrt(np.bincount(grams, minlength=len(idf))).astype(np.float32) * idf
    return vector / max(float(np.sqrt(vector @ vector)), 1e-9)


def cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of at most `count` clusters by cosine, started from vectors far from each other."""
    centroids = vectors.mean(0, keepdims=True)
    for _ in range(min(count, len(vectors)) - 1):
        farthest = (vectors @ unit(centroids).T).max(1).argmin()
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(rounds):
        nearest = (vectors @ unit(centroids).T).argmax(1)
        centroids = np.array([vectors[nearest == k].mean(0) for k in np.unique(nearest)])
    return unit(centroids)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def train(texts: list[str], languages: list[str], centroids: int = 6) -> LanguageModel:
    """Learn frequencies and up to `centroids` centroids of each language from example texts."""
    grams = CharGrams(**GRAMS)
    bags = [(grams.of(text), language) for text, language in zip(texts, languages, strict=True)]
    bags = [bag for bag in bags if len(bag[0])]
    holders = np.zeros(grams.buckets)
    for found, _ in bags:
        holders[np.unique(found)] += 1
    idf = (np.log((1 + len(bags)) / (1 + holders)) + 1).astype(np.float32)
    names, means = [], [np.zeros((0, grams.buckets), np.float32)]
    for language in sorted({language for _, language in bags}):
        means.append(cluster(np.array([tf_idf(found, idf) for found, own in bags if own == language]), centroids))
        names += [language] * len(means[-1])
    return LanguageModel(idf, np.vstack(means), names)


def fit_languages(documents: DataFrame, max_texts: int = 4000) -> LanguageModel:
    """Train on the documents that have a language, or on about `max_texts` of them if there are more.

    Rare languages are kept: each language gives up to an equal share of the sample.  Only this bounded
    sample comes to the driver.  Rows with a null id, text or language are left out.
    """
    known = documents.select("doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    share = max(1, max_texts // max(len(counts), 1))
    taken = [(F.col("lang") == language) & in_sample("doc_id", share, count) for language, count in counts.items()]
    sample = known.where(reduce(or_, taken, F.lit(False)))
    rows = sample.orderBy("lang", "doc_id", "text").toPandas()
    return train(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(documents: DataFrame, model: LanguageModel, least_cosine: float = 0.1) -> DataFrame:
    """doc_id, language, nearest_language, similarity and rejected of every document, from its whole text.

    One row per input row, repeated ids included.  `language` is that of the nearest centroid, or "und" when
    the similarity is under `least_cosine`, where `rejected` is true.  Null texts and texts without a letter
    have no nearest language and similarity 0.  Between equally near languages the first in the alphabet wins.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.idf, model.centroids, model.languages))

    def identified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, fitted = CharGrams(**GRAMS), LanguageModel(*shared.value)
        for batch in batches:
            found = [
                fitted.nearest(tf_idf(grams.of(text), fitted.idf))
                if text and fitted.languages and any(map(str.isalpha, text))
                else (None, 0.0)
                for text in batch["text"]
            ]
            rejected = [nearest is None or cosine < least_cosine for nearest, cosine in found]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "language": [UNDETERMINED if no else one[0] for one, no in zip(found, rejected, strict=True)],
                    "nearest_language": [nearest for nearest, _ in found],
                    "similarity": [cosine for _, cosine in found],
                    "rejected": rejected,
                }
            )

    schema = StructType(
        [
            documents.schema["doc_id"],
            StructField("language", StringType()),
            StructField("nearest_language", StringType()),
            StructField("similarity", DoubleType()),
            StructField("rejected", BooleanType()),
        ]
    )
    return documents.select("doc_id", "text").mapInPandas(identified, schema)
