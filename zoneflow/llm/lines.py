"""Removal of lines that repeat an earlier line, exactly or nearly, anywhere in the corpus.

A line is its set of five-word shingles, where each character of a script without spaces is a word.  A long line of
fewer words is one shingle as a whole, so that its exact copies are found.  Two sets that are similar enough must share one of their few rarest
shingles, so only lines that do are compared: an exact set-similarity join with prefix, length and position
filters.  Equal sets are joined before, so the number of copies of a line doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zoneflow.llm.decontaminate import with_texts
from zoneflow.llm.grams import mix
from zoneflow.llm.runs import run_bounds, whole_runs
from zoneflow.llm.words import ALPHANUMERIC, LOWER, WordHasher, split_unspaced, word_spans

#: Bits of a shingle's hash; the rest of a 64-bit value has room for the number of its line.
HASH_BITS = 44
#: Characters of text that are hashed together.
CHUNK = 1 << 20
#: Counters of the table that tells common shingles from rare ones, and bits of the filters on suspect lines and on texts.
COUNTERS, FILTER = 1 << 16, 1 << 24
#: Characters from which on a line of few words counts; shorter ones, such as headings, may repeat.
LONG_LINE = 20
#: Pairs of lines that are compared together.
PAIRS = 20_000


@dataclass
class LineSets:
    """Shingle sets of the lines that have any, one after the other and each in rising order."""

    document: np.ndarray  # of each line: position of its text
    line: np.ndarray  # of each line: its number in the text, from 0
    starts: np.ndarray  # of each line: where its shingles begin
    sizes: np.ndarray
    shingles: np.ndarray
    signatures: np.ndarray  # of each line: a value that lines with the same shingles share


def distinct_shingles(line: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines and their shingles in rising order without repeats; `line` is in order already."""
    if len(line) and line[-1] < 1 << (64 - HASH_BITS):
        both = np.sort(line.astype(np.uint64) << np.uint64(HASH_BITS) | shingles)
        both = both[np.append(True, both[1:] != both[:-1])]
        return (both >> np.uint64(HASH_BITS)).astype(np.int64), both & np.uint64((1 << HASH_BITS) - 1)
    order = np.lexsort((shingles, line))
    line, shingles = line[order], shingles[order]
    new = np.append(True, (line[1:] != line[:-1]) | (shingles[1:] != shingles[:-1]))[: len(line)]
    return line[new], shingles[new]


def whole_lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, line: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines of up to `most` words that are long in characters, and one hash for each."""
    begins, stops = run_bounds(line)
    some = (stops - begins <= most) & (ends[stops - 1] - starts[begins] >= LONG_LINE)
    begins, stops = begins[some], stops[some]
    # bytes that begin a character
    long = [np.count_nonzero(data[first:last] & 0xC0 != 0x80) >= LONG_LINE for first, last in zip(starts[begins], ends[stops - 1], strict=True)]
    begins, stops = begins[long], stops[long]
    hashes = np.zeros(len(begins), np.uint64)
    for k in range(most):
        own = begins + k < stops
        hashes[own] = mix(hashes[own] + words[begins[own] + k])
    return line[begins], hashes


def line_sets(texts: list[str], shingle_words: int, hasher: WordHasher, wanted: np.ndarray | None = None, as_sets: bool = True) -> LineSets:
    """Shingle sets of all lines; words are runs of letters, digits and characters beyond ASCII, in lower case.

    Characters of scripts without spaces are words of their own, and a long line of too few words is one shingle.
    `wanted` tells by signature, modulo its length, which lines to return.  Without `as_sets` shingles stay in
    the order of the text, repeats included, which is enough to count them.
    """
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = LOWER[np.frombuffer(b"\n".join(encoded), np.uint8)]
    starts, ends = split_unspaced(data, *word_spans(data, ALPHANUMERIC))
    breaks = data == ord("\n")
    line = np.cumsum(breaks, dtype=np.int32)[starts].astype(np.int64) if len(starts) else starts
    words = hasher.words(data, starts, ends)
    shingles = hasher.runs(words, shingle_words)
    first, last = line[: len(shingles)], line[shingle_words - 1 :]
    whole = first == last
    first, shingles = first[whole], shingles[whole]
    short, hashes = whole_lines(data, starts, ends, words, line, shingle_words - 1)
    places = np.searchsorted(first, short)
    first, shingles = np.insert(first, places, short), np.insert(shingles, places, hashes) >> np.uint64(64 - HASH_BITS)
    begins, stops = run_bounds(first)
    signatures = np.add.reduceat(mix(shingles), begins).view(np.int64) if len(begins) else begins
    if wanted is not None:
        asked = wanted[signatures % len(wanted)]
        kept = np.repeat(asked, stops - begins)
        first, shingles, signatures = first[kept], shingles[kept], signatures[asked]
    if as_sets:
        first, shingles = distinct_shingles(first, shingles)
    begins, stops = run_bounds(first)
    text_lines = np.cumsum([0, *(one.count(b"\n") + 1 for one in encoded)])
    document = np.searchsorted(text_lines, first[begins], "right") - 1
    return LineSets(document, first[begins] - text_lines[document], begins, stops - begins, shingles, signatures)


def needed(size: np.ndarray | int, similarity: float) -> np.ndarray:
    """Fewest shingles that a set of this size must share with any set as similar as asked."""
    return np.ceil(similarity * np.asarray(size) - 1e-9).astype(np.int64)


def rarest(sets: LineSets, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Line and shingle of every prefix: the rarest shingles, of which similar sets share at least one."""
    line = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    common = counts[sets.shingles & np.uint64(len(counts) - 1)]
    order = np.argsort((line << HASH_BITS) + common, kind="stable") if len(sets.sizes) < 1 << 19 else np.lexsort((common, line))
    place = np.arange(len(line)) - np.repeat(sets.starts, sets.sizes)
    taken = place < np.repeat(sets.sizes - needed(sets.sizes, similarity) + 1, sets.sizes)
    return line[taken], sets.shingles[order][taken]


def alike(one: np.ndarray, other: np.ndarray, sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Whether sets one[k] and other[k] are similar enough, for all k at once."""
    used, places = np.unique(np.concatenate([one, other]), return_inverse=True)
    some = [sets[k] for k in used]
    lengths = np.array([len(own) for own in some], np.int64)
    starts, flat = np.cumsum(lengths) - lengths, np.concatenate(some).view(np.uint32).astype(np.uint64)
    sizes, starts = lengths[places], starts[places]
    pairs = np.tile(np.arange(len(one), dtype=np.uint64), 2)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = np.sort(np.repeat(pairs, sizes) << np.uint64(32) | flat[np.repeat(starts, sizes) + within])
    twice = values[1:][values[1:] == values[:-1]] >> np.uint64(32)
    shared = np.bincount(twice.astype(np.int64), minlength=len(one))
    return shared >= similarity * (sizes[: len(one)] + sizes[len(one) :] - shared) - 1e-9


def earliest_matches(starts: np.ndarray, ends: np.ndarray, sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the sets that are similar to one before them in their group, and of the first such one.

    Groups are the ranges from `starts` to `ends`.  All groups advance together: every set is compared with the
    first of its group, those that don't match with the second, and so on.
    """
    group = np.repeat(starts, ends - starts)
    left, found = np.arange(len(group)), [np.zeros((0, 2), np.int64)]
    step = 0
    while len(left := left[left > group[left] + step]):
        earlier = group[left] + step
        match = np.concatenate([alike(left[k : k + PAIRS], earlier[k : k + PAIRS], sets, similarity) for k in range(0, len(left), PAIRS)])
        found.append(np.column_stack([left[match], earlier[match]]))
        left = left[~match]
        step += 1
    both = np.concatenate(found)
    return both[:, 0], both[:, 1]


def signature_filter(rows: DataFrame) -> np.ndarray:
    """A bit for each remainder of signatures modulo FILTER, set if a row has it; the executors put the bits together."""
    place = F.pmod("signature", F.lit(FILTER)) + 1  # Spark numbers the bits of bitmaps from 1
    parts = rows.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER // 8, np.uint8)
    for part, some in parts.collect():
        bits[(part - 1) * len(some) : part * len(some)] = np.frombuffer(some, np.uint8)
    return bits


def repeated_lines(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id and lines: the numbers (from 0) of a document's lines that repeat an earlier line.

    Earlier means in a document with a smaller doc_id, or before in the same one.  A line repeats another if
    the Jaccard similarity of their sets of `shingle_words`-word shingles is at least `similarity`.  Each
    character of a script without spaces counts as a word.  Lines of fewer words repeat only lines of the same
    words, and those of under 20 characters nothing.  Documents without such lines are left out, as are rows with a null id or text.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")

    def chunks(batches: Iterator[pd.DataFrame], **options) -> Iterator[tuple[np.ndarray, LineSets]]:
        hasher = WordHasher()
        for batch in batches:
            chunk = (batch["text"].str.len().cumsum() // CHUNK).to_numpy()
            for number in np.unique(chunk):
                part = batch[chunk == number]
                yield part["doc_id"].to_numpy(), line_sets(part["text"].tolist(), shingle_words, hasher, **options)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for ids, sets in chunks(batches, as_sets=False):
            counts += np.bincount((sets.shingles & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
            yield pd.DataFrame({"doc_id": ids[sets.document], "line": sets.line, "signature": sets.signatures})
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"doc_id": None, "line": used, "signature": counts[used]})

    # rows without a doc_id hold a counter and how many shingles it counts
    both = texts.mapInPandas(placed, StructType([documents.schema["doc_id"]]).add("line", "long").add("signature", "long")).checkpoint()
    lines = both.where("doc_id is not null")
    totals = both.where("doc_id is null").groupBy("line").agg(F.sum("signature").alias("count")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[totals["line"]] = totals["count"]
    rarity = context.broadcast(counts)

    def prefixed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, sets in chunks(batches):
            line, shingle = rarest(sets, rarity.value, similarity)
            yield pd.DataFrame({"shingle": shingle.astype(np.int64), "signature": sets.signatures[line]})

    def suspected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "shingle"):
            rows = rows.drop_duplicates()
            rows = rows[rows.duplicated("shingle", keep=False)]
            starts, ends = run_bounds(rows["shingle"].to_numpy())
            sums = np.add.reduceat(mix(rows["signature"].to_numpy().view(np.uint64)), starts) if len(starts) else starts
            yield pd.DataFrame({"lines": np.repeat(sums.view(np.int64), ends - starts), "signature": rows["signature"]}).drop_duplicates()

    firsts = lines.groupBy("signature").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    prefixes = texts.mapInPandas(prefixed, "shingle long, signature long")
    suspects = prefixes.repartition("shingle").sortWithinPartitions("shingle").mapInPandas(suspected, "lines long, signature long")
    suspects = suspects.distinct().checkpoint()  # lines that share several shingles are compared once
    wanted = context.broadcast(signature_filter(suspects))

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.unpackbits(wanted.value, bitorder="little").view(bool)
        for _, sets in chunks(batches, wanted=known):
            signatures = sets.signatures
            asked = np.unique(signatures, return_index=True)[1]
            short = sets.shingles.astype(np.uint32).view(np.int32)
            ends = sets.starts + sets.sizes
            yield pd.DataFrame({"signature": signatures[asked], "shingles": [short[sets.starts[k] : ends[k]].tobytes() for k in asked]})

    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "lines"):
            rows = rows.sort_values(["lines", "doc_id", "line"], ignore_index=True)
            sets = [np.frombuffer(one, np.int32) for one in rows["shingles"]]
            later, earlier = earliest_matches(*run_bounds(rows["lines"].to_numpy()), sets, similarity)
            yield rows.loc[earlier, ["doc_id", "line"]].reset_index(drop=True).assign(signature=rows["signature"].to_numpy()[later])

    sets = texts.mapInPandas(gathered, "signature long, shingles binary").groupBy("signature").agg(F.first("shingles").alias("shingles"))
    described = suspects.select("signature").distinct().join(firsts, "signature").join(sets, "signature")
    compared = suspects.join(described, "signature").select("lines", "signature", "first.*", "shingles")
    pairs = compared.repartition("lines").sortWithinPartitions("lines").mapInPandas(matched, StructType(lines.schema.fields))
    similar = pairs.groupBy("signature").agg(F.min(F.struct("doc_id", "line")).alias("similar"))
    earliest = firsts.join(similar, "signature", "left").select("signature", F.least("first", F.coalesce("similar", "first")).alias("earliest"))
    later = lines.join(earliest, "signature").where(F.struct("doc_id", "line") > F.col("earliest"))
    return later.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def remove_repeated_lines(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without the lines that `repeated_lines` names; those left without any word go.

    Other documents stay as they are, including ones with a null id, a null text or none.  Rows that repeat a
    doc_id lose the lines that repeat in any of them.  All columns are kept; n_chars, if there is one, follows
    the new text.
    """
    drop = "lines to drop"
    found = repeated_lines(documents, shingle_words, similarity).select("doc_id", F.col("lines").alias(drop)).checkpoint()
    ids = documents.sparkSession.sparkContext.broadcast(signature_filter(found.select(F.xxhash64("doc_id").alias("signature"))))

    @F.pandas_udf("boolean")
    def may_change(hashes: pd.Series) -> pd.Series:
        places = hashes.to_numpy() % FILTER
        return pd.Series(ids.value[places >> 3] >> (places & 7) & 1 == 1)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(drop)
            texts, keep = [], []
            for text, lines in zip(batch.column("text").to_pylist(), batch.column(at).to_pylist(), strict=True):
                if text is not None and lines:
                    gone = set(lines)
                    text = "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)
                texts.append(text)
                keep.append(not lines or any(map(str.isalnum, text or "")))
            yield with_texts(batch.remove_column(at), texts).filter(pa.array(keep, pa.bool_()))

    # only texts that may change are shuffled to their lines
    changing = may_change(F.xxhash64("doc_id"))
    joined = documents.where(changing).join(found.hint("shuffle_hash"), "doc_id", "left").select(*(documents[name] for name in documents.columns), drop)
    others = documents.where(~changing)
    if "n_chars" in documents.columns:
        others = others.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return joined.mapInArrow(edited, StructType(documents.schema.fields)).union(others)
