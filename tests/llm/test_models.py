import tracemalloc

import numpy as np

from zoneflow.llm import toxicity
from zoneflow.llm.grams import CharGrams
from zoneflow.llm.language import fit_languages, identify_languages
from zoneflow.llm.toxicity import GRAMS, fit_toxicity, score_toxicity, train
from zoneflow.sources.tables import read_table


def test_languages_of_held_out_documents(spark, medium, table):
    documents = read_table(spark, medium, "documents")
    model = fit_languages(documents.where("doc_id % 3 <> 1"))
    rows = identify_languages(documents, model).join(documents.where("doc_id % 3 = 1 and length(text) > 40").select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r["nearest_language"] == r["lang"] for r in rows]) > 0.97
    odd = identify_languages(table([(1, None), (2, ""), (3, "12 !?"), (4, "漢字")]), model).collect()
    assert [r["language"] for r in odd] == ["und"] * 4 and [r["nearest_language"] for r in odd[:3]] == [None] * 3
    assert identify_languages(table([(1, "text")]), fit_languages(table([]))).first()["language"] == "und"


def test_toxicity_knows_misspelt_words(table):
    # insults and texts are made up for the test
    chance = np.random.default_rng(4)
    words = ["".join(chance.choice(list("abdegilmnorstu"), 6)) for _ in range(300)]

    def text(extra):
        return " ".join([*chance.choice(words, 40), *extra])

    rude = ["blockhead", "numbskull", "nincompoop"]
    texts = [(k, text(rude if k % 4 == 0 else [])) for k in range(400)]
    labels = table([(k, None) for k, _ in texts]).selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic")
    model = fit_toxicity(table(texts), labels)
    new = [(0, text(["blokhead", "numbskul", "nincompop"])), (1, text([])), (2, None), (3, "")]
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(table(new), model).collect()}
    assert scores[0] > 0.5 > 0.3 > scores[1] and scores[2] == scores[3]
    assert score_toxicity(table(new), fit_toxicity(table([]), labels)).where("toxicity >= 0.3").count() == 0


def test_toxicity_knows_words_that_few_texts_hold():
    # insults and texts are made up for the test
    chance = np.random.default_rng(6)
    words = ["".join(chance.choice(list("abdegilmnorstu"), 6)) for _ in range(300)]
    insults = ["".join(chance.choice(list("cfhjkpqvwxyz"), 8)) for _ in range(15)]

    def text(extra):
        return " ".join([*chance.choice(words, 40), *extra])

    toxic = [int(k % 10 == 0) for k in range(1500)]
    model = train([text([insults[k // 10 % 15]] if rude else []) for k, rude in enumerate(toxic)], toxic)
    grams = CharGrams(**GRAMS)
    assert min(model.score(grams.of(text([insult]))) for insult in insults) > 0.3
    assert np.mean([model.score(grams.of(text([]))) < 0.3 for _ in range(200)]) > 0.95


def test_toxicity_training_keeps_little_memory(monkeypatch):
    monkeypatch.setattr(toxicity, "PASSES", (0, 0))
    chance = np.random.default_rng(8)
    texts = ["".join(letters) for letters in chance.choice(list("abcdefghijklmnopqrstuvwxyz"), (1500, 3000))]
    grams = CharGrams(**GRAMS)
    number = sum(len(np.unique(grams.of(text))) for text in texts)
    tracemalloc.start()
    train(texts, [0, 1] * 750)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * number  # a few bytes for each n-gram of a text, besides the model
