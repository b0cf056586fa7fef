import os

import numpy as np
from tokenizers import Tokenizer

from zoneflow.llm.packing import pack_documents


def test_every_token_lies_in_one_gapless_window(table, odd_documents, spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    made = table([(1, None), (2, ""), (3, "a<|endoftext|>b  \n\n c"), (4, "word " * 5000), (5, "x" * 4000), (8, "x" * 4000), (6, "ß日本 don't 12"), (9, " " * 10**6), (10, "a" + "\n" * 10**6 + "b")])
    for documents in (made, odd_documents.select("doc_id", "text")):
        rows = pack_documents(documents).toPandas()
        texts = documents.select("doc_id", "text").toPandas()
        pieces = {key: own.sort_values("start") for key, own in rows.groupby("doc_id")}
        for key, text in zip(texts["doc_id"], texts["text"], strict=True):
            own = pieces[key]
            ids = np.concatenate([np.frombuffer(one, "<u4") for one in own["ids"]])
            assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and set(own["doc_tokens"]) == {len(ids)}
        for _, own in rows.sort_values("offset").groupby("sequence_id"):
            assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
            total = int(own["length"].sum())
            assert total == 1024 or total < 1024 and total & (total - 1) == 0
    assert pack_documents(table([])).count() == 0
