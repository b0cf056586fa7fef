import re

import numpy as np

from zoneflow.llm import lines
from zoneflow.llm.lines import remove_repeated_lines, repeated_lines


UNSPACED = "\u0e00-\u0fff\u1000-\u10bf\u1780-\u17ff\u3000-\u9fff\uf900-\ufaff\uff00-\uffff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\x00-\x2F\x3A-\x60\x7B-\x7F{UNSPACED}]+")


def shingle_set(line):
    found = list(WORD.finditer(re.sub("[A-Z]", lambda m: m[0].lower(), line)))
    words = [one[0] for one in found]
    if 0 < len(words) < 5 and found[-1].end() - found[0].start() >= 20:
        return {tuple(words)}
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def plain(texts):
    """Compares every line with all lines before it."""
    seen, repeated = [], {}
    for key, text in sorted((one for one in texts if one[1] is not None), key=lambda one: one[0]):
        for number, line in enumerate(text.split("\n")):
            own = shingle_set(line)
            if own and any(len(own & other) >= 0.8 * len(own | other) - 1e-9 for other in seen):
                repeated.setdefault(key, []).append(number)
            if own:
                seen.append(own)
    return repeated


def found(documents):
    return {r["doc_id"]: list(r["lines"]) for r in repeated_lines(documents).collect()}


def test_matches_comparing_all_lines(table):
    chance = np.random.default_rng(3)
    vocabulary = [f"w{k}" for k in range(400)]
    base = [" ".join(chance.choice(vocabulary, chance.integers(3, 90))) for _ in range(60)]

    def varied(line):
        words = line.split()
        for _ in range(chance.integers(0, 4)):
            words[chance.integers(len(words))] = str(chance.choice(vocabulary))
        return " ".join(words)

    texts = [(k, "\n".join(varied(base[chance.integers(60)]) for _ in range(chance.integers(1, 6)))) for k in range(150)]
    assert found(table(texts)) == plain(texts) != {}


def test_matches_comparing_all_lines_of_stored_documents(odd_documents):
    texts = [(r["doc_id"], r["text"]) for r in odd_documents.where("doc_id < 250").collect()]
    assert found(odd_documents.where("doc_id < 250")) == plain(texts) != {}


def test_lines_without_spaces_and_of_few_long_words(table):
    lines = [
        "今天天气很好我们一起去公园散步吧然后回家吃饭",
        "吾輩は猫である。名前はまだ無い。",
        "วันนี้อากาศดีมากเราไปเดินเล่นกัน",
        "mixed 漢字 and𠀀𠀁words",
        "Donaudampfschifffahrtsgesellschaft",
        "https://example.org/aaaaaaaaaaaaaaaa",
        "Достопримечательность города",
    ]
    short = ["Очень хорошо", "谢谢", "Contents"]
    texts = [(1, "\n".join(lines + short)), (2, "\n".join(short + lines)), (3, lines[0] + "。\n" + lines[4] + "en")]
    assert found(table(texts)) == plain(texts) == {2: list(range(3, 10)), 3: [0]}


def test_removal_keeps_first_lines_and_short_ones(table):
    passage = " ".join(f"word{k}" for k in range(60))
    texts = [
        (1, f"Intro here\n{passage}\nEnd of it"),
        (2, passage.upper() + "!"),
        (3, f"Intro here\r\n{passage} more\nown text of this one document"),
        (4, None),
        (5, ""),
        (6, "to be or not to be to be or not to be"),
        (7, "to be or not to be to be or not to be\nyes"),
    ]
    texts.append((8, "x " * 50_000))
    rows = {r["doc_id"]: r for r in remove_repeated_lines(table(texts)).collect()}
    changed = {3: "Intro here\r\nown text of this one document", 7: "yes"}
    assert {key: r["text"] for key, r in rows.items()} == {key: text for key, text in texts if key != 2} | changed
    assert rows[7]["n_chars"] == 3 and rows[4]["n_chars"] is None
    assert remove_repeated_lines(table([])).count() == 0


def test_filter_on_signatures_takes_no_more_room_for_more_lines(spark):
    signatures = [0, 1, -1, 8, lines.FILTER, 5 * lines.FILTER + 32_768, -lines.FILTER + 40_000]
    found = lines.signature_filter(spark.createDataFrame([(one,) for one in signatures], "signature long"))
    assert np.flatnonzero(np.unpackbits(found, bitorder="little")).tolist() == sorted({one % lines.FILTER for one in signatures})
    assert found.nbytes == lines.FILTER // 8


def test_only_texts_with_repeated_lines_are_joined_with_them(table):
    line = "one long line that both of these texts hold"
    texts = [(1, line), (2, f"{line}\nsomething else that only this text says"), (3, "a text of its own without any repeated line"), (4, None)]
    result = remove_repeated_lines(table(texts))
    assert {r["doc_id"]: r["text"] for r in result.collect()} == dict(texts) | {2: "something else that only this text says"}
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in result.collect())
    join = result._jdf.queryExecution().optimizedPlan().toString().split("Join")[1]
    assert "may_change" in join
