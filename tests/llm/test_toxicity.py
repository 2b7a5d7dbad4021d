"""Made-up words and insults only, to test the grammar and what it learns."""

import random

from caisse.llm.toxicity import GRAMMAR, INSULT, NEGATION, REPORT, TARGET, ToxicityModel, clause_weight, drop_toxic, learn_toxicity, score_texts


def weight(*symbols):
    import numpy as np

    at = np.flatnonzero(symbols)
    return clause_weight(at, np.array(symbols)[at])


def test_grammar_weighs_whole_clauses():
    assert len({state for state, _ in GRAMMAR}) < 100
    plain, aimed = weight(INSULT), weight(TARGET, 0, 0, INSULT)
    assert aimed > plain > weight(NEGATION, 0, INSULT) and plain > weight(REPORT, 0, 0, 0, 0, INSULT)
    assert weight(NEGATION, 0, 0, 0, 0, INSULT) == plain and weight(TARGET, NEGATION) == 0


def test_learns_unknown_insults(spark):
    rng = random.Random(6)
    speech = lambda: [f"{rng.choice('bcdfg')}{rng.randrange(5000)}" for _ in range(rng.randrange(20, 60))]
    rows = []
    for i in range(900):
        words, toxic = speech(), int(i % 6 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zorkel", "blaffo"]) + rng.choice(["", "s", "ing", "."]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 600] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    scored = {r.doc_id: r.score for r in score_texts(docs, model, ["doc_id"]).collect()}
    right = sum((scored[i] >= 0.5) == bool(t) for i, _, t in rows if i >= 600)
    assert right >= 0.98 * 300
    assert {r.doc_id for r in drop_toxic(docs, model).collect()} == {i for i, s in scored.items() if s < 0.5}


def test_learns_stems_that_harmless_texts_also_hold(spark):
    """Half of the harmless texts hold the made-up stem once, toxic ones in every tenth word."""
    rng = random.Random(8)
    rows = []
    for i in range(900):
        toxic = int(i % 6 == 0)
        words = [f"{rng.choice('bcdfg')}{rng.randrange(5000)}" for _ in range(rng.randrange(60, 120))]
        for _ in range(len(words) // 10 if toxic else i % 2):
            words.insert(rng.randrange(len(words)), "zorkel" + rng.choice(["", "s", "ing", "."]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = learn_toxicity(docs, spark.createDataFrame([(i, t) for i, _, t in rows if i < 600], "doc_id long, toxic int"))
    scored = {r.doc_id: r.score for r in score_texts(docs, model, ["doc_id"]).collect()}
    assert sum((scored[i] >= 0.5) == bool(t) for i, _, t in rows if i >= 600) >= 0.98 * 300


def test_odd_rows(spark):
    rows = [(1, None, 2.0), (2, "", None), (None, "you idiot!", 1.0), (4, "--- ... !!!", 0.0), (5, "word " * 100_000 + "you are a stupid moron", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    scored = {r.doc_id: r.score for r in score_texts(docs, ToxicityModel(), ["doc_id"]).collect()}
    assert scored[1] == scored[2] == scored[4] < 0.5 < min(scored[None], scored[5])
    kept = drop_toxic(docs, ToxicityModel())
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert score_texts(docs.limit(0), ToxicityModel(), ["doc_id"]).count() == 0
    assert len(learn_toxicity(docs, docs.select("doc_id").limit(0).selectExpr("doc_id", "1 as toxic")).stems) == 0
