"""Importance resampling: draw the documents of a corpus that look most like a target collection.

Runs of words fall into hashed buckets.  A bucket that the target fills more than the corpus adds to the weight of the
documents that use it, and random numbers that depend on the document alone turn weights into a draw without return.

Words are found by an automaton over all distinct words met so far, each with a space on either side.  It hands back
the checksum and length of every word, and from those of neighbours follows the checksum of a run of words, so that
no run is ever put together as text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Turns A-Z into a-z and every other ASCII character that is no digit or letter into a space.
PLAIN = bytes(code if code > 0x7F or chr(code).isalnum() else 0x20 for code in bytes(range(256)).lower())
#: Characters of text searched at once, words an automaton holds, and characters of the longest among them.
SLICE, MOST_WORDS, LONGEST = 1 << 20, 200_000, 64
POLYNOMIAL = 0xEDB88320
SPACE_CHECKSUM = zlib.crc32(b" ")


@cache
def shift_tables(power: int) -> np.ndarray:
    """What 2**power zero bytes after it do to a checksum, for each value of each of its four bytes."""

    def after_a_byte(values: np.ndarray) -> np.ndarray:
        for _ in range(8):
            values = values >> 1 ^ np.where(values & 1, POLYNOMIAL, 0)
        return values

    def twice(values: np.ndarray) -> np.ndarray:
        return shift(shift(values, shift_tables(power - 1)), shift_tables(power - 1))

    single = np.arange(256, dtype=np.int64) << 8 * np.arange(4)[:, None]
    return twice(single) if power else after_a_byte(single)


def shift(checksums: np.ndarray, tables: np.ndarray) -> np.ndarray:
    moved = tables[0][checksums & 255]
    for k in (1, 2, 3):
        moved = moved ^ tables[k][checksums >> 8 * k & 255]
    return moved


def joined_checksums(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of joined byte strings, from those of both parts and the length of the second."""
    first = first.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(lengths >> power & 1)
        first[chosen] = shift(first[chosen], shift_tables(power))
    return first ^ second


def payload(word: str) -> int:
    """Checksum and length in bytes of a word, as one number."""
    data = word.encode()
    return len(data) << 32 | zlib.crc32(data)


class WordScanner:
    """Finds the words of texts with an automaton that learns new words as they come."""

    def __init__(self) -> None:
        self.restart()

    def restart(self) -> None:
        self.known: set[str] = set()
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)

    def scan(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Checksums and lengths in bytes of the words of each text, in order."""
        texts = [text.encode().translate(PLAIN).decode() for text in texts]
        words = set().union(*(text.split(" ") for text in texts)) - {""}
        # long words go by their payload, in a form that no word has, as the automaton grows with its words' lengths
        short = {word: f"\n{payload(word)}" for word in words if len(word) > LONGEST}
        if short:
            texts = [" ".join(short.get(word, word) for word in text.split(" ")) for text in texts]
        named = {short.get(word, word): word for word in words}
        if len(self.known) + len(named) > MOST_WORDS:
            self.restart()
        new = named.keys() - self.known
        for name in new:
            self.automaton.add_word(f" {name} ", payload(named[name]))
        if new:
            self.known |= new
            self.automaton.make_automaton()
        for text in texts:
            found = np.fromiter(map(itemgetter(1), self.automaton.iter(f" {text} ")) if self.known else (), np.int64)
            yield found & 0xFFFFFFFF, found >> 32

    def features(self, texts: list[str], longest_run: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
        """Number of words of each text, and the bucket of every run of up to `longest_run` words."""
        for words, lengths in self.scan(texts):
            runs, found = words, [words % buckets]
            for size in range(2, min(longest_run, len(words)) + 1):
                spaced = joined_checksums(runs[:-1], np.int64(SPACE_CHECKSUM), np.ones(len(runs) - 1, np.int64))
                runs = joined_checksums(spaced, words[size - 1 :], lengths[size - 1 :])
                found.append(runs % buckets)
            yield len(words), np.concatenate(found)


def slices(texts: pd.Series) -> Iterator[list[str]]:
    """The same texts in lists of about SLICE characters."""
    ends = texts.str.len().cumsum() // SLICE
    for _, some in texts.groupby(ends.to_numpy(), sort=True):
        yield some.tolist()


def bucket_counts(documents: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all documents fall into each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner, counts = WordScanner(), np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                for _, found in scanner.features(texts, longest_run, buckets):
                    counts += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": filled, "features": counts[filled]})

    parts = documents.where("text is not null").select("text").mapInPandas(counted, "bucket long, features long")
    total = parts.groupBy("bucket").agg(F.sum("features").alias("features")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[total["bucket"]] = total["features"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, one added to every count."""
    all_corpus, all_target = (float(counts.sum() + len(counts)) for counts in (corpus, target))
    ratios = [(t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def chance(seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on doc_id and seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(even))).cast("long")


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest_run: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, those like the texts of `target` first.

    Gives doc_id, n_features, weight, score and rank for every row of `documents`; rank counts from 1 and is null for
    documents not drawn.  Ties go to the smaller doc_id.  A null or empty text has no features and weight 0, and a null
    doc_id draws as an empty one.  Repeated rows count each by itself; columns besides doc_id and text are not read.
    """
    gains = bucket_gains(bucket_counts(documents, longest_run, buckets), bucket_counts(target, longest_run, buckets))
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = WordScanner()
        for batch in batches:
            rows = [
                (words, len(found), int(shared.value[found].sum()) // max(len(found), 1))
                for texts in slices(batch["text"])
                for words, found in scanner.features(texts, longest_run, buckets)
            ]
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, batch.index, ["n_words", "n_features", "weight"], np.int64)], axis=1)

    schema = StructType([documents.schema["doc_id"], *(StructField(name, LongType()) for name in ("n_words", "n_features", "weight"))])
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scored = texts.mapInPandas(weighed, schema).withColumn("score", F.col("weight") + chance(seed)).checkpoint()
    return draw(scored, F.col("n_words") >= least_words, percent).select("doc_id", "n_features", "weight", "score", "rank")


def draw(scored: DataFrame, may_be_drawn: Column, percent: int) -> DataFrame:
    """The same rows with `rank`: the place by score of the best `percent` of those that may be drawn.

    Scores are thousandths of logarithms, of which there are some ten thousand different ones at any size.  Their counts
    tell where each score's ranks begin, so only rows of one score are ever sorted together.
    """
    scores = scored.where(may_be_drawn).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    drawn = percent * int(scores["count"].sum()) // 100
    scores["above"] = scores["count"].cumsum() - scores["count"]
    scores = scores[scores["above"] < drawn]
    if not len(scores):
        return scored.withColumn("rank", F.lit(None).cast("long"))
    first_ranks = scored.sparkSession.createDataFrame(scores[["score", "above"]], "score long, above long")
    possible = may_be_drawn & (F.col("score") >= int(scores["score"].min()))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(possible).join(F.broadcast(first_ranks), "score").withColumn("rank", F.when(place <= drawn, place))
    return ranked.drop("above").unionByName(scored.where(~possible).withColumn("rank", F.lit(None).cast("long")))
