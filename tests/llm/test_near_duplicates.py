import re

import numpy as np
import pandas as pd
import xxhash

from zoneflow.llm.components import connected_components
from zoneflow.llm.golay import codewords
from zoneflow.llm.simhash import fuzzy_keys, linked_pairs, near_duplicates


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(one.encode(), 42) for one in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values):
    group = dict.fromkeys(values)
    for start in group:
        if group[start] is None:
            todo = [start]
            while todo:
                one = todo.pop()
                group[one] = start
                todo += [other for other in group if group[other] is None and (one ^ other).bit_count() <= 3]
    return group


def test_each_codeword_has_its_sphere():
    counts = np.bincount(codewords(np.arange(1 << 23)))
    assert len(counts) == 4096 and set(counts) == {2048}


def test_fingerprints_three_bits_apart_share_a_key():
    chance = np.random.default_rng(1)
    values = chance.integers(0, 1 << 63, 500).astype(np.uint64)
    others = values.copy()
    for k in range(len(others)):
        for bit in chance.choice(64, 3, replace=False):
            others[k] ^= np.uint64(1 << int(bit))
    one, two = (fuzzy_keys(some).assign(row=lambda x, some=some: x["fingerprint"].map({int(v): k for k, v in enumerate(some.view(np.int64))})) for some in (values, others))
    shared = pd.merge(one, two, on=["key", "row"])
    assert set(shared[shared["exact_x"] | shared["exact_y"]]["row"]) == set(range(500))


def test_groups_match_comparing_all_pairs(spark):
    chance = np.random.default_rng(2)
    values = [int(v) for v in chance.integers(0, 1 << 62, 60)]
    for k in range(400):  # chains of small changes, some longer than one link
        values.append(values[k] ^ sum(1 << int(bit) for bit in chance.choice(64, chance.integers(1, 5), replace=False)))
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    links = linked_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3)
    found = {row["node"]: row["component"] for row in connected_components(links).collect()}
    expected = plain_components(values)
    mine = {v: found.get(s, s) for v, s in zip(values, signed, strict=True)}
    assert len(set(zip(expected.values(), (mine[v] for v in expected), strict=True))) == len(set(expected.values())) == len(set(mine.values()))


def test_near_duplicates_of_odd_texts(table):
    long = " ".join(f"word{k}" for k in range(3000))
    texts = [(5, long), (9, long.upper()), (7, long + " more"), (1, None), (2, ""), (3, " \n"), (4, "One"), (6, "one"), (6, "one"), (8, "é two\tTHREE four")]
    rows = near_duplicates(table(texts)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in rows) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 4), (6, 4), (7, 5), (8, 8), (9, 5)]
    own = dict(texts)
    assert all(r["fingerprint"] % 2**64 == plain_fingerprint(own[r["doc_id"]]) for r in rows)
    assert near_duplicates(table([])).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 160), 100)
