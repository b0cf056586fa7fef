from zoneflow.llm.licenses import NOTICES, find_licenses


def test_notices_are_found_in_other_text(table):
    notices = dict(enumerate(text for _, text in NOTICES))
    texts = [(k, f"Some words before it, and more. {text.upper()} " + "other text follows here " * 20) for k, text in notices.items()]
    texts += [(100, None), (101, ""), (102, "Licensed plumbers reserved the room with permission."), (103, "Released under the"), (104, "word " * 50_000)]
    rows = find_licenses(table(texts)).collect()
    found = {(r["doc_id"], r["license"]): r for r in rows}
    for k, (name, _) in enumerate(NOTICES):
        assert found[k, name]["containment"] == 1.0 and found[k, name]["first_word"] == 6
    assert len(found) == len(rows) == len(NOTICES), "each notice should be found as its own license only"
    changed = next(text for name, text in NOTICES if name == "ISC").replace("purpose", "reason")
    assert 0.8 <= find_licenses(table([(1, changed)])).first()["containment"] < 1


def test_versions_in_one_text_are_told_apart(table):
    notices = {name: text for name, text in NOTICES if text.startswith("This program is free software")}
    both = notices["GPL-2.0"] + " Other parts of it follow here." * 15 + notices["AGPL-3.0"].replace("redistribute it", "share it")
    together = find_licenses(table([(1, " ".join(notices.values()))])).collect()
    assert {r["license"] for r in together} == set(notices), "whole notices next to each other all count"
    assert {(r["license"], r["containment"] == 1) for r in find_licenses(table([(1, both)])).collect()} == {("GPL-2.0", True), ("AGPL-3.0", False)}
    tags = [(1, "// SPDX-License-Identifier: GPL-2.0-only"), (2, "# SPDX-License-Identifier: MIT"), (3, "SPDX-License-Identifier: BSD-2-Clause\nint x;")]
    assert {(r["doc_id"], r["license"]) for r in find_licenses(table(tags)).collect()} == {(1, "GPL-2.0"), (2, "MIT"), (3, "BSD-2-Clause")}
