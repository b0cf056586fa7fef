import os
import random

from sentencepiece import SentencePieceProcessor

from zoneflow.llm import token_counts
from zoneflow.llm.jobs import document_token_counts
from zoneflow.llm.token_counts import TokenCounter, count_tokens, load_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_of_odd_texts_equal_the_library(monkeypatch):
    monkeypatch.setattr(token_counts, "SLICE", 500)
    monkeypatch.setattr(token_counts, "REMEMBERED", 2000)
    library, counter, chance = SentencePieceProcessor(model_file=MODEL), TokenCounter(load_pieces(MODEL)), random.Random(3)
    alphabets = ["abcdetionsr", "   a\n", "▁ a  ", "0123 ab\r\n\t", "ACGT", "=-_*#/.,", "日本語の中文한국어ß éÉ😀́", "<s></unk>0x ", "".join(map(chr, range(600)))]
    for length in [0, 1, 2, 5, 20, 60, 127, 128, 129, 300, 1500] * 60:
        text = "".join(chance.choices(chance.choice(alphabets) + chance.choice(alphabets), k=length))
        assert counter.count(text) == len(library.encode(text)), text
    for text in (" " * 30000, "a" * 30000, "\n" * 30000, "long words " * 30000):
        assert counter.count(text) == len(library.encode(text))


def test_documents(spark, odd, odd_documents, table):
    library = SentencePieceProcessor(model_file=MODEL)
    texts = odd_documents.select("doc_id", "text").collect()
    rows = document_token_counts(spark, odd).collect()
    expected = [(r["doc_id"], len((r["text"] or "").encode()), len(library.encode(r["text"] or ""))) for r in texts]
    key = str
    assert sorted([(*one, one[2] > 4096) for one in expected], key=key) == sorted(map(tuple, rows), key=key)
    made = count_tokens(table([(1, None), (1, ""), (2, "two words"), (2, "two words")]), MODEL).collect()
    assert sorted(map(tuple, made)) == [(1, 0, 0), (1, 0, 0), (2, 9, 2), (2, 9, 2)]
    assert count_tokens(table([])).count() == 0
