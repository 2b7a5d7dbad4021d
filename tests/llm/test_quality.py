import random

from pyspark.sql import functions as F

from caisse.llm.quality import learn_quality, score_quality


def test_learns_from_few_labels(spark):
    """Made-up good and poor texts; only some are labelled."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(700):
        good = i % 3 > 0
        words = [f"{rng.choice('klmn')}{rng.choice('aeiou')}{rng.choice('rst')}" for _ in range(rng.randrange(30, 90))]
        if not good:
            words = [w + rng.choice(["###", "$$", ""]) for w in words[:20]] * 2
        rows.append((i, " ".join(words), "en" if rng.random() < 0.9 else None, f"src{i % 5}"))
        labels.append((i, int(good) if i < 120 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(120, 700)) >= 0.97 * 580


def test_learns_from_every_unlabelled_document(spark):
    """Made-up texts: a new word stands only in poor unlabelled documents, and in none of those with the smallest hashes."""
    rng = random.Random(4)
    rows = []
    for i in range(900):
        words = [f"{rng.choice('klmn')}{rng.choice('aeiou')}{rng.choice('rst')}" for _ in range(60)]
        rows.append((i, " ".join(words if i % 3 else [w + "###" for w in words[:20]] * 2), "en", "src"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0) if i < 120 else None) for i in range(900)], "doc_id long, quality int")
    early = {r.doc_id for r in docs.where("doc_id >= 120").orderBy(F.xxhash64("doc_id")).limit(120).collect()}
    late = [i for i in range(120, 900, 3) if i not in early]
    marked = docs.withColumn("text", F.when(F.col("doc_id").isin(late), F.concat("text", F.lit(" qqqq" * 10))).otherwise(F.col("text")))
    fresh = docs.where("doc_id = 1").withColumn("text", F.concat("text", F.lit(" qqqq" * 10)))
    plain, taught = (score_quality(fresh, learn_quality(d, labels, max_rows=120)).first().score for d in (docs, marked))
    assert taught < plain


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None), (1, "", None, "a"), (2, "x " * 50_000, "en", None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (None, 1)], "doc_id long, quality int")
    scores = score_quality(docs, learn_quality(docs, labels)).collect()
    assert len(scores) == 3 and all(0 <= r.score <= 1 for r in scores)
    assert learn_quality(docs, labels.limit(0)) is None and score_quality(docs.limit(0), None).count() == 0
