"""Toxicity scores from subword embeddings that are averaged into a linear softmax.

A text is the bag of its character n-grams.  Each n-gram has an embedding, the text's vector is their mean
(weighted by how few training texts hold the n-gram), and a softmax layer turns it into the chance of each
class.  Embeddings and softmax are trained together, so a misspelling that was never seen scores by the
n-grams it shares with known words.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from zoneflow.llm.grams import CharGrams
from zoneflow.llm.sampling import sample_by_key

GRAMS = {"shortest": 3, "longest": 5, "buckets": 1 << 18}
DIMENSIONS = 8
#: Training steps to aim at, and the fewest and most passes over the texts to get there.
STEPS, PASSES = 20_000, (5, 20)
RATE, EMBEDDING_RATE = 0.1, 100.0
#: An n-gram takes part if this many training texts hold it, however many there are, so that rare insults count.
LEAST_TEXTS = 3
#: Part of an embedding that is lost at each of its steps, so that single texts aren't learnt by heart.
DECAY = 1e-4
#: Texts of each class assumed before any is seen, so that a model without examples calls nothing toxic.
ASSUMED = (1.0, 0.05)


@dataclass
class ToxicityModel:
    """What scoring needs: per n-gram its weight in the mean and its part of the softmax, and the bias."""

    weight: np.ndarray
    margin: np.ndarray
    bias: float

    def score(self, grams: np.ndarray) -> float:
        """Chance that a text with these n-grams is toxic; the share of toxic examples if none is known."""
        weights = self.weight[grams]
        total = float(weights.sum())
        lean = float(weights @ self.margin[grams]) / total if total else 0.0
        return float(1 / (1 + np.exp(-np.clip(lean + self.bias, -30, 30))))


def softmax(values: np.ndarray) -> np.ndarray:
    exp = np.exp(values - values.max())
    return exp / exp.sum()


def train(texts: list[str], toxic: list[int], seed: int = 7) -> ToxicityModel:
    """Learn embeddings and softmax jointly by gradient steps of one text each.

    The n-grams of all texts lie in two long arrays, as thousands of small ones would take several times the memory and
    not give it back.
    """
    grams = CharGrams(**GRAMS)
    holders = np.zeros(grams.buckets, np.int64)
    for text in texts:
        holders[np.unique(grams.of(text))] += 1
    known = holders >= LEAST_TEXTS
    weight = np.where(known, np.log((1 + len(texts)) / np.maximum(holders, 1)), 0).astype(np.float32)
    places, parts, ends = array("i"), array("f"), [0]
    for text in texts:
        found, counts = np.unique(grams.of(text), return_counts=True)
        weights = counts * weight[found]
        used = weights > 0
        places.frombytes(found[used].astype(np.int32).tobytes())
        parts.frombytes((weights[used] / max(weights.sum(), 1e-9)).astype(np.float32).tobytes())
        ends.append(len(places))
    found_in_all, shares = np.frombuffer(places, np.int32), np.frombuffer(parts, np.float32)[:, None]

    chance = np.random.default_rng(seed)
    embeddings = (chance.uniform(-1, 1, (grams.buckets, DIMENSIONS)) / DIMENSIONS).astype(np.float32)
    output = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.log(np.bincount(np.array(toxic, np.int64), minlength=2) + ASSUMED).astype(np.float32)
    moved_output, moved_bias = np.full_like(output, 1e-8), np.full_like(bias, 1e-8)
    truth = np.eye(2, dtype=np.float32)
    for _ in range(int(np.clip(STEPS // max(len(texts), 1), *PASSES))):
        for k in chance.permutation(len(texts)):
            found, share = found_in_all[ends[k] : ends[k + 1]], shares[ends[k] : ends[k + 1]]
            vector = (share * embeddings[found]).sum(0)
            error = softmax(vector @ output + bias) - truth[toxic[k]]
            back = output @ error
            step = np.outer(vector, error)
            moved_output += step**2
            moved_bias += error**2
            output -= RATE * step / np.sqrt(moved_output)
            bias -= RATE / 10 * error / np.sqrt(moved_bias)
            embeddings[found] = (1 - DECAY) * embeddings[found] - EMBEDDING_RATE * share * back
    return ToxicityModel(weight, embeddings @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_texts: int = 4000) -> ToxicityModel:
    """Train on the labelled documents, or on about `max_texts` of them if there are more.

    `labels` has doc_id and toxic (0 or 1); rows with a null in either, and labels without a document, are
    left out, and a null text counts as empty.  Only this bounded sample comes to the driver.
    """
    rated = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    sample = sample_by_key(rated, "doc_id", max_texts)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(sample), "doc_id").orderBy("doc_id", "toxic", "text").toPandas()
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity (0 to 1) of every document, from its whole text.

    One row per input row, repeated ids included.  Null and empty texts, and texts without letters or digits,
    get the share of toxic texts among the examples.  Other columns of `documents` are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.weight, model.margin, model.bias))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, fitted = CharGrams(**GRAMS), ToxicityModel(*shared.value)
        for batch in batches:
            scores = [fitted.score(grams.of(text or "")) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxicity": scores})

    schema = StructType([documents.schema["doc_id"], StructField("toxicity", DoubleType())])
    return documents.select("doc_id", "text").mapInPandas(scored, schema)
