import re

import pandas as pd

from zoneflow.llm import decontaminate
from zoneflow.llm.decontaminate import find_contamination, remove_contamination
from zoneflow.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(documents, items, length=10):
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(length, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    result = {}
    for key, text in documents:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(own[k : k + size])]
        result[key] = (len(own), len(hit), sorted(found))
    return result


def found(documents, benchmark):
    rows = find_contamination(documents, benchmark).collect()
    return {r["doc_id"]: (r["n_words"], sum(x["last"] - x["first"] for x in r["hit_ranges"]), list(r["item_ids"])) for r in rows}


PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [(1, PASSAGE), (20, "Short item"), (3, "..."), (4, None), (10, PASSAGE.upper() + " thirteen"), (1, PASSAGE)]
TEXTS = [
    (1, f"Before. {PASSAGE.title()}, after"),
    (2, "one two three four five six seven eight nine TEN"),
    (3, "one two three four five six seven eight nine"),
    (4, "a SHORT-ITEM here, short item"),
    (5, None),
    (6, ""),
    (7, PASSAGE),
    (8, "clean " * 5000),
]


def test_matches_plain_search(spark, table, monkeypatch):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = plain(TEXTS, ITEMS)
    assert found(table(TEXTS), benchmark) == expected
    monkeypatch.setattr(decontaminate, "BLOCK_CHARACTERS", 50)  # several broadcasts
    assert found(table(TEXTS), benchmark) == expected
    assert found(table(TEXTS), benchmark.limit(0)) == plain(TEXTS, [])


def test_matches_plain_search_on_stored_tables(spark, small, odd):
    for folder in (small, odd):
        documents, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
        texts, items = ([tuple(r) for r in t.toPandas().astype(object).itertuples(index=False)] for t in (documents.select("doc_id", "text"), benchmark.select("item_id", "text")))
        items = [(int(key), text) for key, text in items if not pd.isna(key)]
        assert found(documents, benchmark.where("item_id is not null")) == plain(texts, items)


def test_removal_cuts_only_what_is_shared(spark, table):
    rows = remove_contamination(table(TEXTS), spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    texts = {r["doc_id"]: r["text"] for r in rows}
    assert texts == {1: "Before. , after", 3: TEXTS[2][1], 4: "a  here, ", 5: None, 6: "", 8: TEXTS[7][1]}
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows)


def test_removal_does_not_depend_on_the_number_of_blocks(spark, table, monkeypatch):
    start = "one two three four five six seven eight nine ten eleven twelve"
    items = [(k, f"{start} answer{k} is{k} this{k}") for k in range(12)]
    texts = [(k, f"Before. {text}, after") for k, text in items]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for characters in (1 << 20, 100):
        monkeypatch.setattr(decontaminate, "BLOCK_CHARACTERS", characters)
        assert {r["text"] for r in remove_contamination(table(texts), benchmark).collect()} == {"Before. , after"}
