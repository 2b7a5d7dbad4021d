import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from caisse.llm import pieces, words

PARTS = ["Hello", "  ", "   ", " ", "\n", "\t", "é", "😀", "Ａ", "the", "ing", "tion", "日本語", "x" * 70, "aaaa", "\r\n", "0", ".", "--", "é"]


@pytest.fixture(scope="module")
def model():
    return pieces.default_model()


def texts(count):
    rng = random.Random(1)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(count)] + ["", " ", "ab" * 900]


def test_ids_match_the_model_and_decode_to_the_text(spark, model):
    reference = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = texts(300) + [None, "▁x"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, tokens int")
    encoded = pieces.encode_texts(docs, model).cache()
    found = {r.doc_id: r for r in encoded.collect()}
    assert len(found) == len(rows)
    assert all(found[i].tokens == reference.encode(t or "") and found[i].n_tokens == len(found[i].tokens) for i, t in enumerate(rows))
    assert [i for i, r in found.items() if not r.round_trip] == [len(rows) - 1]
    back = {r.doc_id: r.text for r in pieces.decode_tokens(encoded, model).collect()}
    assert all(back[i] == (t or "") for i, t in enumerate(rows[:-1]))
    assert pieces.encode_texts(docs.limit(0), model).count() == 0


def test_memory_does_not_follow_the_number_of_texts(spark, model, monkeypatch):
    calls = []
    monkeypatch.setattr(pieces, "map_texts", lambda _rows, compute, _schema, size: calls.append((compute, size)))
    pieces.encode_texts(spark.createDataFrame([], "doc_id long, text string"), model)
    compute, size = calls[0]
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(20_000)]
    made = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(3_500)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(made))), pa.array(made)], ["_kept", "text"])
    words._powers.cache_clear()
    tracemalloc.start()
    done = 0
    for row, data, offsets in words.text_blocks(batch, size=size):
        done += compute(batch.slice(row, len(offsets) - 1), data, offsets).num_rows
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert done == len(made) and peak < 150e6


def test_viterbi_finds_the_best_sum(model):
    """Against all segmentations of short words, under made-up scores."""
    rng = random.Random(4)
    letters = "abc"
    words = ["".join(rng.choice(letters) for _ in range(6)) for _ in range(40)]
    vocabulary = ["<unk>", *letters, *sorted({w[i:j] for w in words[:9] for i in range(6) for j in range(i + 2, min(i + 5, 7))})]
    scores = np.array([-rng.uniform(1, 9) for _ in vocabulary])
    small = pieces.PieceModel(vocabulary, scores, np.array([2] + [1] * (len(vocabulary) - 1)), False)
    value = dict(zip(vocabulary, scores))

    def best(word):
        return max((value[word[:i]] + best(word[i:]) for i in range(1, len(word) + 1) if word[:i] in value), default=-1e9) if word else 0.0

    starts = pieces.best_starts(small, np.stack([pieces._points(w) for w in words]))
    for word, row in zip(words, starts):
        cuts = [*np.flatnonzero(row), len(word)]
        assert abs(sum(value[word[a:b]] for a, b in zip(cuts, cuts[1:])) - best(word)) < 1e-9
