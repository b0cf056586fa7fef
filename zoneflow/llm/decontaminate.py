"""Removal of benchmark text from documents, by a broadcast set of normalised word windows.

Benchmark items are cut into windows of consecutive words.  Every run of words in a document is looked up by
hash, hits are verified word by word, and the hit words can be counted or cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zoneflow.llm.words import ALPHANUMERIC, LOWER, WordHasher, word_spans

#: Characters of benchmark text that one broadcast may carry; more text is scanned in several passes.
BLOCK_CHARACTERS = 4 << 20
FILTER_BITS = 22
SPANS = "array<struct<first: bigint, last: bigint>>"


def words_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 data with A-Z as a-z, and where its words start and end."""
    data = LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    return data, *word_spans(data, ALPHANUMERIC)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(data[start:end].tobytes() for start, end in zip(starts, ends, strict=True))


class Windows:
    """Word windows of benchmark items: their text with the items that hold it, and a filter on their hashes."""

    def __init__(self, items: dict[bytes, set[str]], filters: dict[int, np.ndarray]):
        self.items, self.filters, self.hasher = items, filters, WordHasher()

    @classmethod
    def of(cls, rows: pd.DataFrame, length: int) -> Windows:
        """Windows of `length` words from columns item_id and text; a shorter item is one window of its own."""
        made = cls({}, {})
        for item, text in zip(rows["item_id"], rows["text"], strict=True):
            data, starts, ends = words_of(text or "")
            size = min(length, len(starts))
            if not size:
                continue
            hashes = made.hasher.runs(made.hasher.words(data, starts, ends), size)
            made.filters.setdefault(size, np.zeros(1 << FILTER_BITS, bool))[hashes >> np.uint64(64 - FILTER_BITS)] = True
            for k in range(len(hashes)):
                held = made.items.setdefault(joined(data, starts[k : k + size], ends[k : k + size]), set())
                held.update([] if item is None else [item])
        return made

    def hits(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges (first word, one after the last) that hold a window, merged where they touch, and the items hit."""
        words = self.hasher.words(data, starts, ends)
        found, items = [], set()
        for size, known in self.filters.items():
            for k in np.flatnonzero(known[self.hasher.runs(words, size) >> np.uint64(64 - FILTER_BITS)]).tolist():
                held = self.items.get(joined(data, starts[k : k + size], ends[k : k + size]))
                if held is not None:
                    found.append((k, k + size))
                    items |= held
        return merged(found), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same stretches as few ranges in order."""
    whole: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if whole and first <= whole[-1][1]:
            whole[-1] = (whole[-1][0], max(last, whole[-1][1]))
        else:
            whole.append((first, last))
    return whole


def window_blocks(benchmark: DataFrame, length: int) -> Iterator[tuple[Windows, bool]]:
    """Windows of the whole benchmark, in as many blocks as keep each below the broadcast limit, and whether each is the last."""
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // BLOCK_CHARACTERS
    for block in range(blocks):
        yield Windows.of(texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas(), length), block == blocks - 1


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """doc_id, n_words, hit_ranges (of word numbers) and item_ids (sorted strings) of every document.

    Words are runs of digits, ASCII letters in either case and all other characters beyond ASCII.  One row per
    input row, repeated ids included; null and empty texts have no words.  Items without words match nothing;
    one with a null id still marks words.  Columns of `documents` besides doc_id and text are not read.
    """
    context = documents.sparkSession.sparkContext
    rows = documents.select(
        "doc_id", "text", F.expr(f"cast(array() as {SPANS})").alias("hit_ranges"), F.expr("cast(array() as array<string>)").alias("item_ids")
    ).withColumn("n_words", F.lit(0).cast("long"))
    for number, (windows, _) in enumerate(window_blocks(benchmark, window_words)):
        shared = context.broadcast((windows.items, windows.filters))

        def scanned(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            own = Windows(*shared.value)
            for batch in batches:
                words = [words_of(text or "") for text in batch["text"]]
                found = [own.hits(*one) for one in words]
                batch["n_words"] = [len(starts) for _, starts, _ in words]
                batch["hit_ranges"] = [
                    [{"first": first, "last": last} for first, last in merged([*new, *((x["first"], x["last"]) for x in old)])]
                    for (new, _), old in zip(found, batch["hit_ranges"], strict=True)
                ]
                batch["item_ids"] = [sorted(items.union(old)) for (_, items), old in zip(found, batch["item_ids"], strict=True)]
                yield batch

        rows = (rows.checkpoint() if number else rows).mapInPandas(scanned, rows.schema)
    return rows.select("doc_id", "n_words", "hit_ranges", "item_ids")


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The documents with every benchmark window cut out of their text; texts without words afterwards go.

    Documents without a hit stay as they are, null and empty texts too.  All columns are kept; n_chars, if
    there is one, follows the new text.  Every window is looked for in the original text, and the words of all
    hits are cut together, so a benchmark of several blocks gives the same result as one block would.
    """
    context = documents.sparkSession.sparkContext
    drop = "words to drop"
    rows = documents.withColumn(drop, F.expr(f"cast(array() as {SPANS})"))
    for number, (windows, is_last) in enumerate(window_blocks(benchmark, window_words)):
        shared = context.broadcast((windows.items, windows.filters))

        # the last pass also cuts, as a second function would hold as much memory again
        def scanned(batches: Iterator[pa.RecordBatch], shared=shared, is_last=is_last) -> Iterator[pa.RecordBatch]:
            own = Windows(*shared.value)
            for batch in batches:
                at = batch.schema.get_field_index(drop)
                texts = batch.column("text").to_pylist()
                hits = (own.hits(*words_of(text or ""))[0] for text in texts)
                ranges = [merged([*new, *map(tuple, map(dict.values, old))]) for new, old in zip(hits, batch.column(at).to_pylist(), strict=True)]
                if is_last:
                    results = [cut(text, own_ranges) for text, own_ranges in zip(texts, ranges, strict=True)]
                    worth_keeping = pa.array([keep for _, keep in results], pa.bool_())
                    yield with_texts(batch.remove_column(at), [text for text, _ in results]).filter(worth_keeping)
                else:
                    spans = [[{"first": first, "last": last} for first, last in own_ranges] for own_ranges in ranges]
                    yield batch.set_column(at, batch.schema.field(at), pa.array(spans, batch.schema.field(at).type))

        rows = (rows.checkpoint() if number else rows).mapInArrow(scanned, StructType((documents if is_last else rows).schema.fields))
    return rows


def cut(text: str | None, ranges: list[tuple[int, int]]) -> tuple[str | None, bool]:
    """The text without the words in the ranges, and whether it is worth keeping."""
    if not ranges:
        return text, True
    _, starts, ends = words_of(text)
    encoded, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
    for first, last in ranges:
        kept.append(encoded[at : starts[first]])
        at = ends[last - 1]
    hit = sum(last - first for first, last in ranges)
    return b"".join([*kept, encoded[at:]]).decode("utf-8", "surrogatepass"), hit < len(starts)


def with_texts(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
    """The batch with new texts, and their lengths where it has a column n_chars."""
    lengths = [None if text is None else len(text) for text in texts]
    for name, values in (("text", texts), ("n_chars", lengths)):
        if name in batch.schema.names:
            at = batch.schema.get_field_index(name)
            batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
    return batch
