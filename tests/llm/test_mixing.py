import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from caisse.llm.mixing import cyclic_weights, lay_out, measure, mix_report, mix_sources, mixed_texts, shuffled, source_targets

SCHEMA = "doc_id long, source string, text string, size string, begin int"


def poured(sizes, weights, most=3):
    """Targets by sharing out the excess again and again."""
    full, open_ = {}, dict(zip(sizes, weights))
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        share = {s: rest * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in share if share[s] > most * sizes[s]]
        if not over:
            return {**full, **share}
        for s in over:
            full[s] = most * sizes[s]
            del open_[s]


def test_targets_share_out_what_small_sources_cannot_give(spark):
    for sizes in ({"B": 10, "a": 900, "é": 40, None: 5000}, {"a": 7}, {"a": 1, "b": 2, "c": 10_000, "d": 3, "e": 800}):
        totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_targets(totals, cyclic_weights(5, 2, 1)).collect()}
        expected = poured(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))])
        assert all(abs(found[s] - t) < 1e-6 for s, t in expected.items())


def test_permutations_use_every_number_once(spark):
    for size in (1, 2, 3, 64, 1001):
        orders = [[r[0] for r in spark.range(size).select(shuffled(F.col("id"), F.lit(size), F.lit(key))).collect()] for key in (1, 2)]
        assert all(sorted(o) == list(range(size)) for o in orders)
        assert size < 60 or orders[0] != orders[1] and sum(a == b for a, b in enumerate(orders[0])) < 12


def make_rows(rng):
    rows = [(i, rng.choice(["hot"] * 5 + ["b", "c", None]), " \n".join(f"w{i}.{k}" for k in range(rng.choice([0, 1, 30, 300]))), "x", 1) for i in range(300)]
    return rows + rows[:1] + [(900, "b", None, None, None), (901, "only empty", "", None, None), (None, "b", "no number", None, None), (902, "b", "", None, None), (902, "b", "", None, None)]


def test_blocks_hold_whole_stretches_of_words(spark):
    rows = make_rows(random.Random(1))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    blocks = mixed_texts(docs, F.when(F.col("source") == "hot", 1).otherwise(4), block_words=16, shard_blocks=500).collect()
    assert sorted(map(tuple, blocks), key=repr) == sorted(map(tuple, mixed_texts(docs.repartition(7), F.when(F.col("source") == "hot", 1).otherwise(4), block_words=16, shard_blocks=500).collect()), key=repr)
    own = defaultdict(Counter)
    for _, source, text, _, _ in rows:
        own[source].update((text or "").split())
    used = defaultdict(Counter)
    for b in blocks:
        words = b.text.split(" ")
        assert 0 < len(words) <= 16
        used[b.source].update(words)
    for source, words in used.items():
        assert set(words) <= set(own[source])
        uses = [words[w] // own[source][w] for w in own[source]]
        assert max(uses) - min(uses) <= 1  # no block comes again before all others have come
    sizes = {s: sum(c.values()) for s, c in own.items()}
    for s, target in poured(sizes, [1 if s == "hot" else 4 for s in sizes]).items():
        assert abs(sum(used[s].values()) - target) <= 16
    per_shard = Counter((b.shard, b.source) for b in blocks)
    shards = {s for s, _ in per_shard}
    assert len(shards) > 2 and all(per_shard[s, "hot"] for s in shards)


def test_report_has_a_row_for_each_text(spark, scratch):
    rows = make_rows(random.Random(2))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = mix_report(spark, scratch).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((r[0], len((r[2] or "").split())) for r in rows)
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    assert abs(sum(r.taken for r in found) - sum(r.size for r in found)) < 5 * 64


def test_empty_tables_give_an_empty_mix(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixed_texts(docs, F.lit(1)).count() == 0
    assert mix_sources(*lay_out(measure(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)), F.lit(1))).count() == 0
