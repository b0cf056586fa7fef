"""Secrets in texts: passwords in assignments, access keys, long hexadecimal strings and key files.

All rules are compiled into one automaton that reads each text once and names the stretches in which a rule
can match.  Only there do the rules' own expressions find the exact places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from zoneflow.llm.automaton import Automaton


@dataclass(frozen=True)
class Rule:
    """A secret is `head` followed by as many `tail` characters as there are, and `least` of them.

    A shorter one is no secret, but its text can't be part of another match of the rule either.  The automaton
    looks for the first `probe` tail characters, which keeps its table small.
    """

    kind: str
    head: str
    tail: str
    least: int
    probe: int
    either_case: bool = False

    def places(self, text: str) -> Iterator[tuple[int, int]]:
        """Start and end of each secret in the text, from left to right."""
        flags = re.ASCII | (re.I if self.either_case else 0)
        for match in re.finditer(f"{self.head}({self.tail}+)", text, flags):
            if len(match[1]) >= self.least:
                yield match.span()


RULES = (
    Rule("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 12, 4, True),
    Rule("access", "AKIA", "[A-Z0-9]", 14, 4),
    Rule("hex", "", "[0-9a-f]", 16, 16),
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]", 36, 4),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY", "-", 5, 5),
)
#: Characters of text that are scanned together.
CHUNK = 1 << 20


def find_in(texts: list[str], rules: tuple[Rule, ...], automaton: Automaton) -> list[list[tuple[int, str, int]]]:
    """(start, kind, end) of every secret in each text, in characters, by start and then by order of the rules."""
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    begins = np.cumsum([0, *(len(one) + 1 for one in encoded)])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    stretches = sorted(zip(*(values.tolist() for values in automaton.scan(data)), strict=True))
    owners = (np.searchsorted(begins, [start for start, _, _ in stretches], "right") - 1).tolist()
    for owner, (start, end, matched) in zip(owners, stretches, strict=True):
        before = data[begins[owner] : start]
        offset = len(before) - int(np.count_nonzero((before & 0xC0) == 0x80))
        stretch = data[start:end].tobytes().decode("utf-8", "replace")
        for number, rule in enumerate(rules):
            if matched >> number & 1:
                found[owner] += [(offset + first, number, offset + last) for first, last in rule.places(stretch)]
    return [[(start, rules[number].kind, end) for start, number, end in sorted(one)] for one in found]


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and secrets (an array of kind, start and end, in characters) of every document's whole text.

    `end` is the first character after the secret.  Secrets stand by start, then by the order of the rules;
    those of one rule never overlap.  One row per input row, repeated ids included; null and empty texts have
    none.  Columns besides doc_id and text are not read.
    """
    made = Automaton([(f"{rule.head}{rule.tail}{{{rule.probe}}}", rule.either_case) for rule in rules])
    if not made.resets[ord("\n")]:
        raise ValueError("no rule may match across lines")
    shared = documents.sparkSession.sparkContext.broadcast(vars(made))

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = object.__new__(Automaton)
        vars(automaton).update(shared.value)
        for batch in batches:
            texts = batch["text"].fillna("")
            chunk = (texts.str.len().cumsum() // CHUNK).to_numpy()
            for number in np.unique(chunk):
                found = find_in(texts[chunk == number].tolist(), rules, automaton)
                secrets = [[{"kind": kind, "start": start, "end": end} for start, kind, end in one] for one in found]
                yield pd.DataFrame({"doc_id": batch["doc_id"][chunk == number], "secrets": pd.Series(secrets, batch.index[chunk == number], object)})

    secret = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
    schema = StructType([documents.schema["doc_id"], StructField("secrets", ArrayType(secret))])
    return documents.select("doc_id", "text").mapInPandas(scanned, schema)
