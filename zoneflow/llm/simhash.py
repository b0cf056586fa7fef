"""Near-duplicate documents by SimHash fingerprints and fuzzy keys.

A fingerprint has 64 bits and changes in few of them when a text changes a little.  To find all pairs within
3 bits without comparing everything, each fingerprint is cut into three segments.  Of at most 3 wrong bits,
the two best segments hold (0 and at most 1) or (1 and 1, with 1 in the third as well), so Golay codewords of
two segments make keys that one fingerprint and some one-bit variant of the other must share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from zoneflow.llm.components import connected_components
from zoneflow.llm.golay import neighbour_codewords
from zoneflow.llm.runs import run_bounds, whole_runs
from zoneflow.llm.words import NOT_SPACE, word_spans

#: Lowest bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Most differing bits that the keys are built to find.
MOST_BITS = 3
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text: each bit is the majority of that bit over the hashes of all its word shingles.

    A-Z count as a-z, words lie between white space, repeated shingles count as often as they occur.  A text of
    fewer words is one shingle; one without words has fingerprint 0.
    """
    line = b" ".join(text.encode("utf-8", "surrogatepass").lower().split())
    if not line:
        return 0
    starts, ends = word_spans(np.frombuffer(line, np.uint8), NOT_SPACE)
    size = min(shingle_words, len(starts))
    spans = zip(starts.tolist(), ends[size - 1 :].tolist(), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(line[start:end], HASH_SEED) for start, end in spans], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(0, dtype=np.uint32) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed long) of every document; a null text has no words."""

    def computed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(text or "", shingle_words) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)})

    schema = StructType([documents.schema["doc_id"], StructField("fingerprint", LongType())])
    return documents.select("doc_id", "text").mapInPandas(computed, schema)


def fuzzy_keys(values: np.ndarray) -> pd.DataFrame:
    """Keys of fingerprints: `exact` ones from the segments' own codewords, the rest from one-bit variants.

    Two fingerprints within 3 bits have a key in common that is exact for at least one of them.
    """
    near = []
    for low, width in SEGMENTS:
        segment = (values >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
        found = np.sort(neighbour_codewords(segment, width)[:, 1:], axis=1)[:, -6:]
        own = neighbour_codewords(segment, 0)
        near.append(np.concatenate([own, found], axis=1))
    rows = []
    for pair, (first, second) in enumerate(((0, 1), (0, 2), (1, 2))):
        for i in range(near[first].shape[1]):
            for j in range(near[second].shape[1]):
                if pair and i and j:
                    continue  # one wrong bit in each segment is found by the first pair
                one, two = near[first][:, i], near[second][:, j]
                known = np.flatnonzero((one >= 0) & (two >= 0))
                key = (pair << 24) + (one[known] << 12) + two[known]
                rows.append(pd.DataFrame({"key": key, "fingerprint": values[known].view(np.int64), "exact": not i and not j}))
    return pd.concat(rows)


def links_within(values: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect distinct fingerprints as far as chains of steps of at most `most_bits` bits do.

    One link less than fingerprints in each chain, instead of all pairs.
    """
    links, left = [], values
    while len(left) > 1:
        root, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            close = np.bitwise_count(left ^ reached.pop()) <= most_bits
            links += [(root, value) for value in left[close]]
            reached += list(left[close])
            left = left[~close]
    return links


def linked_pairs(distinct: DataFrame, most_bits: int) -> DataFrame:
    """a and b: links that connect all fingerprints within `most_bits` bits of each other, directly or by chains."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                yield fuzzy_keys(batch["fingerprint"].to_numpy(np.int64)[start : start + 2000].view(np.uint64))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "key"):
            yield links_by_key(rows)

    def links_by_key(rows: pd.DataFrame) -> pd.DataFrame:
        keys, values, exact = (rows[name].to_numpy() for name in ("key", "fingerprint", "exact"))
        starts, ends = run_bounds(keys)
        useful = (ends - starts > 1) & np.logical_or.reduceat(exact, starts)
        links = []
        for start, end in zip(starts[useful], ends[useful], strict=True):
            links += links_within(np.unique(values[start:end]).view(np.uint64), most_bits)
        return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    keys = distinct.select("fingerprint").mapInPandas(keyed, "key long, fingerprint long, exact boolean")
    return keys.repartition("key").sortWithinPartitions("key").mapInPandas(compared, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents link if their fingerprints differ in at most `most_bits` bits (3 at most); component_id is the
    smallest doc_id that can be reached by links, the document's own included.  One row per input row, repeated
    ids included.  Null and empty texts have fingerprint 0 and link like any other.  Copies are joined before
    the search, so their number doesn't matter; other columns of `documents` are not read.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be between 0 and {MOST_BITS}")
    marked = fingerprints(documents, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(linked_pairs(distinct, most_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
