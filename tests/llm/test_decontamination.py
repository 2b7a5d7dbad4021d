import random

from caisse.llm.decontamination import drop_leaks, find_leaks, item_indexes


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def contains(text, item):
    """Four fifths of the item's shingles, or all of a short item's words in a row."""
    words, wanted = (text or "").lower().split(), (item or "").lower().split()
    if 3 <= len(wanted) < 5:
        return any(words[i:i + len(wanted)] == wanted for i in range(len(words)))
    return bool(wanted) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))


def test_leaks_match_brute_force(spark):
    rng = random.Random(2)
    speech = lambda n: " ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(n))
    items = [(i, speech(rng.choice([1, 2, 3, 4, 5, 6, 12, 30, 70]))) for i in range(60)] + [(90, None), (91, ""), (92, " ")]
    texts = []
    for _ in range(250):
        words = speech(rng.randrange(0, 200)).split()
        for item in rng.sample(items[:60], 2):
            part = item[1].upper().split()
            part = [w for w in part if rng.random() > rng.choice([0, 0.02, 0.05])]
            at = rng.randrange(len(words) + 1)
            words[at:at] = part
        texts.append("\n".join(words))
    texts += [None, "", items[0][1], "x " * 50_000 + items[5][1]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {(d, i) for d, t in enumerate(texts) for i, item in items if contains(t, item)}
    found = find_leaks(docs, benchmark).collect()
    assert len(found) == len(expected) and {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 100
    clean = drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(set(range(len(texts))) - {d for d, _ in expected})
    assert sum(len(x.ids) for x in item_indexes(benchmark, block_items=10)) == 62
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 and find_leaks(docs.limit(0), benchmark).count() == 0
