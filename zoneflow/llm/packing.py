"""Packing of tokenised documents into training windows by the sum-of-squares rule.

Documents are cut into full windows; what is left of each is placed online.  A table counts the open windows
at every fill level, and each piece goes to the level that keeps the sum of the squared counts smallest, which
avoids piling up windows that nothing fits.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

#: How the vocabulary's text is split before its merges apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Id after the last token of every document.
END = 0


def load_encoding(folder: str, name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    """The byte-level vocabulary `name` in a folder of public tokenizers."""
    lines = Path(folder, f"{name}.tiktoken").read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


class Encoder:
    """Token ids of texts.  Those with blanks too long for the fast library go to the slower one of the same vocabulary."""

    def __init__(self, fast: tiktoken.Encoding, vocabulary: str):
        self.fast, self.vocabulary = fast, vocabulary

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, np.uint32)

    @cached_property
    def thorough(self) -> Tokenizer:
        return Tokenizer.from_str(self.vocabulary)


@dataclass
class Piece:
    """Some consecutive tokens of a document, and where they were put."""

    document: int
    start: int
    ids: np.ndarray
    window: int = -1
    offset: int = 0


class Packer:
    """Places pieces into windows of `size` tokens and hands back those of windows that are full."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]
        self.windows = 0

    def add(self, document: int, ids: np.ndarray) -> Iterator[Piece]:
        """Cut full windows off a document and place the rest."""
        rest = len(ids) // self.size * self.size
        for start in range(0, rest, self.size):
            yield from self.close([Piece(document, start, ids[start : start + self.size])])
        if rest < len(ids):
            yield from self.place(Piece(document, rest, ids[rest:]))

    def place(self, piece: Piece) -> Iterator[Piece]:
        """Put a piece into the fill level that makes the sum of squared counts smallest; the fuller one on a tie."""
        length = len(piece.ids)
        levels = np.arange(self.size - length + 1)
        change = 2 * self.counts[length:] + 1 - np.where(levels, 2 * self.counts[levels] - 1, 0)
        change[-1] -= 2 * self.counts[self.size] + 1  # a full window is no longer open
        change[(self.counts[levels] == 0) & (levels > 0)] = np.iinfo(np.int64).max
        level = len(levels) - 1 - int(change[::-1].argmin())
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            yield from self.close(window)
        else:
            self.open[level + length].append(window)
            self.counts[level + length] += 1

    def close(self, pieces: list[Piece]) -> Iterator[Piece]:
        offset = 0
        for piece in pieces:
            yield replace(piece, window=self.windows, offset=offset)
            offset += len(piece.ids)
        self.windows += 1

    def finish(self) -> Iterator[Piece]:
        """Close what is still open: fuller windows are topped up with cuts from emptier ones.

        The last tokens go to windows whose lengths are powers of two, which need no padding.
        """
        waiting = [piece for level in reversed(self.open) for window in level for piece in window]
        left = sum(len(piece.ids) for piece in waiting)
        window: list[Piece] = []
        room = size = next_size(left, self.size)
        for piece in waiting:
            while len(piece.ids):
                taken = piece.ids[:room]
                window.append(replace(piece, ids=taken))
                piece = replace(piece, start=piece.start + len(taken), ids=piece.ids[room:])
                room -= len(taken)
                if not room:
                    yield from self.close(window)
                    left -= size
                    window, room = [], next_size(left, self.size)
                    size = room


def next_size(left: int, size: int) -> int:
    """Length of the next window: a full one, or the largest power of two that can still be filled."""
    return size if left >= size else 1 << max(left.bit_length() - 1, 0)


def pack_documents(documents: DataFrame, window_tokens: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Token pieces with their place: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    Every document is its text's ids followed by id 0; a null text is empty.  `ids` holds unsigned 32-bit
    little-endian integers, `doc_tokens` the length of the whole document.  Each id lies in exactly one piece and
    each sequence is filled without a gap, to `window_tokens` or to a smaller power of two.  Partitions are packed
    on their own, so nothing is shuffled, and a repeated task gives the same result.  Repeated rows are packed
    like any other; columns besides doc_id and text are not read.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = Path(folder, "byte_bpe_50k.json").read_text(encoding="utf-8")
    shared = documents.sparkSession.sparkContext.broadcast((load_encoding(folder), vocabulary))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, encoder, lengths, names = Packer(window_tokens), Encoder(*shared.value), [], []
        first_window = TaskContext.get().partitionId() << 33

        def rows(pieces: Iterator[Piece]) -> pd.DataFrame:
            return pd.DataFrame(
                [
                    (names[p.document], p.start, len(p.ids), p.ids.astype("<u4").tobytes(), lengths[p.document], first_window + p.window, p.offset)
                    for p in pieces
                ],
                columns=schema.names,
            )

        def added(batch: pd.DataFrame) -> Iterator[Piece]:
            for name, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encoder.encode(text or ""), np.uint32(END))
                names.append(name)
                lengths.append(len(ids))
                yield from packer.add(len(names) - 1, ids)

        for batch in batches:
            for start in range(0, len(batch), 1000):
                yield rows(added(batch.iloc[start : start + 1000]))
        yield rows(packer.finish())

    longs = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([documents.schema["doc_id"], *(StructField(n, BinaryType() if n == "ids" else LongType()) for n in longs)])
    return documents.select("doc_id", "text").mapInPandas(packed, schema)
