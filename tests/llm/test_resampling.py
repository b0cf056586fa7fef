import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from zoneflow.llm import resampling
from zoneflow.llm.jobs import documents_like_benchmark
from zoneflow.llm.resampling import resample
from zoneflow.sources.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(documents, target, percent, least_words, longest_run, buckets, seed=2024):
    def features(text):
        words = WORD.findall((text or "").encode().lower())
        runs = [b" ".join(words[k : k + size]) for size in range(1, longest_run + 1) for k in range(len(words) - size + 1)]
        return len(words), [zlib.crc32(run) % buckets for run in runs]

    found = {key: features(text) for key, text in documents}
    s, t = Counter(x for _, own in found.values() for x in own), Counter(x for text in target for x in features(text)[1])
    all_s, all_t = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(buckets)]
    rows = {}
    for key, (words, own) in found.items():
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        even = (int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows[key] = [words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(even)))]
    possible = sorted((-row[3], key) for key, row in rows.items() if row[0] >= least_words)
    ranks = {key: place for place, (_, key) in enumerate(possible[: percent * len(possible) // 100], 1)}
    return sorted((key, *row[1:], ranks.get(key)) for key, row in rows.items())


@pytest.mark.parametrize(("longest_run", "buckets", "most_words"), [(1, 10_000, 200_000), (3, 500, 50)])
def test_matches_counting_every_run(table, monkeypatch, longest_run, buckets, most_words):
    monkeypatch.setattr(resampling, "MOST_WORDS", most_words)
    monkeypatch.setattr(resampling, "SLICE", 300)
    texts = [(k, f"Item {k % 7}: the  QUICK-brown fox_{k} Ünder 東京 " * (k % 5)) for k in range(300)]
    texts += [(900, None), (901, ""), (902, "-- \n"), (903, "A" * 500 + " b"), (904, "words " * 50_000)]
    target = ["the quick red fox", None, "", "item 3 b " + "a" * 500]
    rows = resample(table(texts).repartition(3), table(list(enumerate(target))), 30, 10, longest_run, buckets).collect()
    assert sorted(map(tuple, rows)) == plain(texts, target, 30, 10, longest_run, buckets)


def test_stored_documents(spark, small, table):
    texts = [(r["doc_id"], r["text"]) for r in read_table(spark, small, "documents").collect()]
    target = [r["text"] for r in read_table(spark, small, "benchmark").collect()]
    assert sorted(map(tuple, documents_like_benchmark(spark, small).collect())) == plain(texts, target, 10, 20, 1, 10_000)


def test_without_documents_or_target(table):
    assert resample(table([]), table([])).count() == 0
    same = [(1, "some words " * 20)] * 10
    rows = resample(table(same), table([])).collect()  # repeated rows are drawn one by one
    assert len(rows) == 10 and [r["rank"] for r in rows if r["rank"]] == [1]
