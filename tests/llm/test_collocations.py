import random
import re
from collections import Counter, defaultdict

import numpy as np

from caisse.llm.collocations import accepted, build_trie, mine_collocations

SCHEMA = "text string, lang string, word string, n int"


def brute_force(rows, top=2000, least=10):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in frequent.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def make_rows(rng):
    vocabulary = [f"w{k}" for k in range(60)] + ["Été", "ÉTÉ", "日本", "x" * 300]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    rows = []
    for _ in range(400):
        words = rng.choices(vocabulary, weights, k=rng.choice([0, 1, 2, 40, 90]))
        if rng.random() < 0.3:
            words[3:3] = ["New", "york", "City"]
        if rng.random() < 0.2:
            words += ["tail", "end"]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in words)
        rows.append((text, rng.choice(["en", "en", "fr", None, "und"]), "x", 1))
    return rows + rows[:30] + [(None, "en", None, None), ("", None, None, None), ("only here", "de", None, None), ("go " * 5000, "fr", None, None)]


def test_phrases_match_brute_force(spark):
    rows = make_rows(random.Random(4))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    assert sorted(map(tuple, mine_collocations(docs).collect())) == brute_force(rows)
    assert sorted(map(tuple, mine_collocations(docs, top=7).collect())) == brute_force(rows, top=7)


def test_many_small_tries_count_the_same(spark, monkeypatch):
    """Small limits make several tries, vocabulary parts and partial sums; tasks get them from the functions sent to them."""
    from caisse.llm import collocations

    monkeypatch.setattr(collocations, "WORDS_PER_TRIE", 2000)
    monkeypatch.setattr(collocations, "VOCABULARY_PART", 30)
    rows = make_rows(random.Random(5))
    found = mine_collocations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_tries_accept_their_phrases_and_no_others():
    rng = np.random.default_rng(2)
    for words, digits in ((200, 1), (70_000, 3)):
        numbers = np.where(rng.random(30_000) < 0.5, rng.integers(0, 20, 30_000), rng.integers(0, words, 30_000))
        numbers[::50] = -1
        spans = [numbers[i:i + 3] for i in range(0, 29_000, 2) if (numbers[i:i + 3] >= 0).all()]
        pairs = np.unique([a << 32 | b for a, b, _ in spans])
        threes = np.unique([np.searchsorted(pairs, a << 32 | b) << 32 | c for a, b, c in spans[::2]])
        trie = build_trie(pairs, threes, digits)
        twos, last = accepted(numbers, digits, np.flatnonzero(numbers >= 0), trie["base"], trie["check"])
        keys = {k: s for k, s in zip(pairs.tolist(), trie["pair-state"].tolist())}
        keys |= {(int(pairs[t >> 32]), int(t & 0xFFFFFFFF)): s for t, s in zip(threes.tolist(), trie["three-state"].tolist())}
        expected = Counter()
        for i in range(len(numbers) - 1):
            if numbers[i] >= 0 and numbers[i + 1] >= 0:
                pair = int(numbers[i] << 32 | numbers[i + 1])
                expected[keys.get(pair)] += 1
                if i + 2 < len(numbers) and numbers[i + 2] >= 0:
                    expected[keys.get((pair, int(numbers[i + 2])))] += 1
        del expected[None]
        assert Counter(np.concatenate([twos, last]).tolist()) == expected


def test_tables_without_frequent_phrases_give_no_rows(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_collocations(spark.createDataFrame([(None, None, None, None), ("a b", "en", None, None)], SCHEMA)).count() == 0
    assert mine_collocations(spark.createDataFrame([("a. " * 40, "en", None, None)], SCHEMA)).count() == 0
