import random
from collections import Counter, defaultdict

from caisse.llm import similar
from caisse.llm.similar import keep_one_of_each, link_similar


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def brute_force(texts):
    """Components by comparing all pairs."""
    sets = {i: shingles(t) for i, t in texts}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and find(a) != find(b):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def near_copy(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
    return " ".join(words)


def make_texts(rng):
    speech = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    texts, notice = [], speech(30)
    for _ in range(25):
        base = speech(rng.choice([3, 5, 6, 9, 40, 150, 400]))
        texts += [near_copy(rng, base, rng.randrange(1 + len(base.split()) // 25)) for _ in range(rng.choice([1, 2, 9]))]
        texts += [base.upper() + " tail" * rng.randrange(4)]
    family = speech(250)
    texts += [near_copy(rng, family, rng.randrange(7)) for _ in range(150)]
    texts += [speech(rng.randrange(5, 60)) + " " + notice for _ in range(60)]
    texts += [None, "", " \n", "Hello", "hello\t", "a b c", "A B\nC", "a b c d", notice, notice + " x"]
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


def test_components_match_all_pairs(spark):
    texts = make_texts(random.Random(7))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id long, text string, size int, class string").repartition(5)
    expected = brute_force(texts)
    assert len({c for _, c in expected.values()}) < len(texts) - 100
    for rounds in (0, 2):
        found = link_similar(docs, rounds=rounds).collect()
        assert len(found) == len(texts)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_copies_that_just_miss_a_large_family(spark, monkeypatch):
    """They are neither compared with all of it, nor is a text compared once for each of its exact copies."""
    rng = random.Random(3)
    speech = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    family, twin = speech(150), speech(80)
    texts = [near_copy(rng, family, rng.randrange(3)) for _ in range(250)] + [near_copy(rng, family, rng.choice([3, 4, 5])) for _ in range(120)]
    texts += [twin] * 40 + [twin + " end"] * 40
    rng.shuffle(texts)
    texts = list(enumerate(texts, 1))
    written, stored = Counter(), similar.stored

    def counted(frame, name):
        table = stored(frame, name)
        written[name] = max(written[name], table.count())
        return table

    monkeypatch.setattr(similar, "stored", counted)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs).collect()}
    assert found == brute_force(texts)
    assert len({c for _, c in found.values()}) > 10
    assert written["similar-tokens"] <= len({t for _, t in texts})
    assert max(n for name, n in written.items() if name != "similar-lists" and name != "similar-groups") <= 4 * len(texts)


def test_one_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b c d e f", None), (3, "other words", None), (None, "a b c d e f", None), (None, None, None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 0, 1, 3, 5]
    assert link_similar(docs.limit(0)).count() == 0
