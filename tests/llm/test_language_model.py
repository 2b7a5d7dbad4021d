import math
import random
from collections import Counter

import numpy as np
import pytest

from caisse.llm.language_model import START, _pairs, _tokens, score_texts, train


def make_texts(seed, count):
    rng = random.Random(seed)
    follow = {w: rng.sample(range(40), 4) for w in range(40)}
    texts = []
    for _ in range(count):
        words = [rng.randrange(40)]
        while rng.random() > 0.06:
            words.append(rng.choice(follow[words[-1]]) if rng.random() < 0.8 else rng.randrange(40))
        texts.append(" ".join(f"{'W' if rng.random() < 0.2 else 'w'}{w}" for w in words))
    return texts


def test_scores(spark):
    texts = make_texts(1, 400)
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts + [None, ""])], "doc_id long, text string, score double")
    model = train(docs)
    counts = Counter(w for t in texts for w in [*t.lower().split(), "</s>"]) + Counter({"</s>": 2})
    total = sum(counts.values())
    assert (model.words, model.tokens) == (len(counts), total)
    fresh = ["w1 w2 new w3", None, *texts[:5]]
    rows = score_texts(spark.createDataFrame(list(enumerate(fresh)), "doc_id long, text string"), model, ["doc_id"]).collect()
    for row in rows:
        tokens = [*(fresh[row.doc_id] or "").lower().split(), "</s>"]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens))
    unseen = spark.createDataFrame([(i, t) for i, t in enumerate(make_texts(1, 600)[400:])], "doc_id long, text string")
    sums = score_texts(unseen, model, ["doc_id"]).selectExpr("sum(score) s", "sum(base_score) b").first()
    assert sums.s > 0.8 * sums.b  # far more probable than by single words


def test_probabilities_sum_to_one(spark):
    texts = make_texts(2, 200)
    model = train(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = sorted({w for t in texts for w in t.lower().split()})
    data = "\n".join(words).encode()
    tokens = _tokens(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0]
    for before in (START, tokens[3], np.uint64(12345)):
        total = (10 ** model.log_probability(np.full(len(tokens), before), tokens)).sum()
        assert total == pytest.approx(1 - 10 ** model.log_probability(np.array([before]), np.array([99], np.uint64))[0], abs=1e-6)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_texts(docs, train(docs.limit(0)), ["doc_id"]).first()
    assert (row.n_known, row.base_score, row.score) == (0, 0.0, 0.0)
    assert score_texts(docs.limit(0), train(docs), ["doc_id"]).count() == 0


def test_pair_counts_are_exact(spark):
    counts = [1, 2, 127, 128, 254, 255, 256, 350, 5000, 70_000]
    model = train(spark.createDataFrame([(f"left{n} right{n} " * n,) for n in counts], "text string"))
    for n in counts:
        data = f"left{n} right{n}".encode()
        tokens, before, _first = _tokens(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        assert model.look_up("pair", _pairs(before, tokens))[1] == n
        assert model.log_probability(before, tokens)[1] <= 0
