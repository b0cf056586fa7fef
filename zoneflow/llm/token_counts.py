"""Token counts of a merge-based piece vocabulary, found by merging arrays of many pre-tokens at once.

No piece joins a word with the space after it, so a text falls apart into pre-tokens that merge on their own.  Those
not met before are laid end to end in one array.  In every round each of them joins its neighbours of the lowest
rank, all at the same time, until nothing joins any more; the symbols that are left are the tokens.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor

#: How the vocabulary writes a space.
SPACE = "▁"
WORD_END = re.compile(r"(?<! )(?= )")
#: Characters of a text cut into pre-tokens at once, and pre-tokens whose counts a task remembers.
SLICE, REMEMBERED = 1 << 20, 300_000
#: From this length on, rounds over a whole pre-token cost more than a queue of its merges.
LONG = 128
#: Symbols are numbers below this; the last one stands for characters that the vocabulary lacks.
SYMBOLS = 1 << 20
UNKNOWN = SYMBOLS - 1
NEVER = 1 << 30


class Pieces(NamedTuple):
    """A vocabulary as arrays: its characters, which of them are tokens, and which pairs of symbols join to which one."""

    characters: np.ndarray
    are_tokens: np.ndarray
    pairs: np.ndarray
    joined: np.ndarray
    ranks: np.ndarray
    pre_token: str


def load_pieces(model_file: str) -> Pieces:
    """Read a sentencepiece model that merges pairs, falls back to bytes and changes nothing in a text but its spaces."""
    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_byte, model.is_unknown, model.is_unused)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not any(is_so(i) for is_so in special)}
    if any(SPACE in piece.lstrip(SPACE) for piece in scores):
        raise ValueError(f"{model_file} has pieces that go on after a space")
    rank_of = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
    letters, longer = sorted(set("".join(scores))), [piece for piece in scores if len(piece) > 1]
    symbols = {text: number for number, text in enumerate([*letters, *longer])}
    joins = sorted(
        (symbols[piece[:cut]] * SYMBOLS + symbols[piece[cut:]], symbols[piece], rank_of[scores[piece]])
        for piece in longer
        for cut in range(1, len(piece))
        if piece[:cut] in symbols and piece[cut:] in symbols
    )
    joining = "".join(map(re.escape, sorted(set("".join(longer)) - {SPACE})))
    pairs, joined, ranks = np.array(joins, np.int64).T
    are_tokens = np.array([letter in scores for letter in letters])
    return Pieces(np.array([*map(ord, letters)]), are_tokens, pairs, joined, ranks, f" *[{joining}]+| +|[^ {joining}]")


class TokenCounter:
    """Counts the tokens of one text after another, and remembers those of the pre-tokens it has met."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.symbol = np.full(0x110000, UNKNOWN)
        self.symbol[pieces.characters] = np.arange(len(pieces.characters))
        self.tokens = np.repeat([1, 2, 3, 4], [0x80, 0x780, 0xF800, 0x100000])  # bytes of a character that is no token
        self.tokens[pieces.characters[pieces.are_tokens]] = 1
        for of_character in (self.symbol, self.tokens):
            of_character[ord(" ")] = of_character[ord(SPACE)]
        self.pre_token = re.compile(pieces.pre_token)
        self.counts: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Number of tokens of a text, before which the vocabulary puts a space; an empty one has none."""
        if not text:
            return 0
        text, cuts = " " + text.replace(SPACE, " "), [0]
        while cuts[-1] < len(text):
            word_end = WORD_END.search(text, cuts[-1] + SLICE)
            cuts.append(word_end.start() if word_end else len(text))
        return sum(self.count_all(self.pre_token.findall(text, first, last)) for first, last in pairwise(cuts))

    def count_all(self, pre_tokens: list[str]) -> int:
        new = set(pre_tokens).difference(self.counts)
        if len(self.counts) + len(new) > REMEMBERED:
            self.counts, new = {}, set(pre_tokens)
        short, long = [one for one in new if len(one) < LONG], [one for one in new if len(one) >= LONG]
        self.counts.update(zip(short, self.merge_rounds(short).tolist(), strict=True))
        self.counts.update((one, self.merge_queue(one)) for one in long)
        total = sum(map(self.counts.__getitem__, pre_tokens))
        for one in long:
            del self.counts[one]
        return total

    def characters(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of the characters of a text, and how many tokens each one gives by itself."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        return self.symbol[codes], self.tokens[codes]

    def join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank in which two symbols join, or NEVER, and the symbol they give."""
        keys = left * SYMBOLS + right
        at = np.minimum(np.searchsorted(self.pieces.pairs, keys), len(self.pieces.pairs) - 1)
        return np.where(self.pieces.pairs[at] == keys, self.pieces.ranks[at], NEVER), self.pieces.joined[at]

    def merge_rounds(self, pre_tokens: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        counts = np.zeros(len(pre_tokens), np.int64)
        symbols, tokens = self.characters("".join(pre_tokens))
        active, lengths = np.arange(len(pre_tokens)), np.array([*map(len, pre_tokens)], np.int64)
        ranks, joined = self.join(symbols, np.append(symbols[1:], UNKNOWN))
        ranks[np.cumsum(lengths) - 1] = NEVER
        while len(active):
            starts = np.cumsum(lengths) - lengths
            places = np.arange(len(symbols))
            lowest = np.minimum.reduceat(ranks << 32 | places, starts)  # the first of equal ranks
            merging = lowest >> 32 < NEVER
            counts[active[~merging]] = np.add.reduceat(tokens, starts)[~merging]
            at = lowest[merging] & 0xFFFFFFFF
            symbols[at], tokens[at], ranks[at] = joined[at], 1, ranks[at + 1]
            keep = np.repeat(merging, lengths)
            keep[at + 1] = False
            active, lengths = active[merging], lengths[merging] - 1
            at = (np.cumsum(keep) - 1)[at]
            symbols, tokens, ranks, joined = symbols[keep], tokens[keep], ranks[keep], joined[keep]
            ends = np.cumsum(lengths)
            for left in (at[at > ends - lengths] - 1, at[at < ends - 1]):
                ranks[left], joined[left] = self.join(symbols[left], symbols[left + 1])
        return counts

    def merge_queue(self, pre_token: str) -> int:
        """Number of tokens of one long pre-token, by the same merges in the same order."""
        found, weights = self.characters(pre_token)
        ranks, results = self.join(found[:-1], found[1:])
        symbols, tokens = found.tolist(), weights.tolist()
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        first = np.flatnonzero(ranks < NEVER)
        queue = [*zip(ranks[first].tolist(), first.tolist(), found[first].tolist(), found[first + 1].tolist(), results[first].tolist(), strict=True)]
        heapq.heapify(queue)
        known = self.joins_of_two
        while queue:
            _, at, left, right, result = heapq.heappop(queue)
            other = after[at]
            if symbols[at] != left or other < 0 or symbols[other] != right:
                continue
            symbols[at], tokens[at], symbols[other], tokens[other], after[at] = result, 1, -1, 0, after[other]
            if after[at] >= 0:
                before[after[at]] = at
            for one, two in ((before[at], at), (at, after[at])):
                if one >= 0 and two >= 0 and (made := known.get(symbols[one] * SYMBOLS + symbols[two])):
                    heapq.heappush(queue, (made[0], one, symbols[one], symbols[two], made[1]))
        return sum(tokens)

    @cached_property
    def joins_of_two(self) -> dict[int, tuple[int, int]]:
        ranks_and_results = zip(self.pieces.ranks.tolist(), self.pieces.joined.tolist(), strict=True)
        return dict(zip(self.pieces.pairs.tolist(), ranks_and_results, strict=True))


def count_tokens(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document's whole text; a null text counts as empty.

    `model_file` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.  Begin and end marks are not
    counted, and their names within a text are ordinary text.  There is one row per input row, repeated ids included;
    columns besides doc_id and text are not read.
    """
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = documents.sparkSession.sparkContext.broadcast(tuple(pieces))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(Pieces(*shared.value))
        for batch in batches:
            yield batch[["doc_id", "n_bytes"]].assign(n_tokens=[counter.count(text) for text in batch["text"]])

    text = F.coalesce("text", F.lit(""))
    schema = StructType([documents.schema["doc_id"], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInPandas(counted, schema)
