import random

from caisse.llm.repeats import remove_repeats


def brute_force(texts):
    """What stays of each text, by looking up all 50-byte strings in order of id."""
    seen, kept = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, window in enumerate(own):
            if window in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return kept


def test_removed_bytes_match_brute_force(spark):
    rng = random.Random(8)
    speech = lambda n: "".join(rng.choice("abcdé 😀\n") for _ in range(n))
    passages = [speech(rng.choice([20, 45, 50, 51, 80, 300])) for _ in range(12)]
    texts = [speech(rng.randrange(90)) + rng.choice(passages) + speech(rng.randrange(60)) + rng.choice(passages)[: rng.randrange(20, 200)] for _ in range(250)]
    texts += [speech(rng.randrange(60)) + "in a third of all texts " * 4 + speech(rng.randrange(60)) for _ in range(130)]
    texts += [texts[3], texts[3], texts[9][:70], None, "", "short", "short", "a" * 5000, "a" * 49, "a" * 50, "b" + "a" * 3000, "ab" * 700, passages[-1] * 3]
    rng.shuffle(texts)
    rows = [(7 * i - 300, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, begin int").repartition(7)
    expected = brute_force([r[:2] for r in rows])
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert found == expected and sum(e[1] > 0 for e in expected.values()) > 100


def test_odd_rows(spark):
    text = "some words that fill more than fifty bytes, to be sure of it"
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert remove_repeats(docs.limit(0)).count() == 0
