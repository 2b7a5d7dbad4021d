import random
import re

from pyspark.sql import functions as F

from caisse.llm.line_rules import judge_lines, remove_lines

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text):
    words = WORD.findall(text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    lines = text.split("\n")
    copies = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, len(covered)


def test_counts_match_plain_python(spark):
    rng = random.Random(1)
    parts = ["a", "b", "A", "é", "😀x", "<b>", "#", " ", "\t", "\n", "\n", "\r\n", "\x0b", " ", "long-word", " a b c ", "\na b\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(0, 60))) for _ in range(500)] + [None, "", " ", "\n", "x " * 60_000]
    docs = spark.createDataFrame([(i, t, None, 5) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    rows = {r.doc_id: r for r in judge_lines(docs, "doc_id", "source").collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:-1]):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text or ""), repr(text)
    assert rows[len(texts) - 1].n_repeat_words == 60_000 and rows[len(texts) - 1].base_failed


def test_shared_lines_go_and_depleted_documents_fail(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    notice = "All Rights  reserved " + own("n", 60)
    rows = [(i, own(i, 80) + "\n" + notice.upper(), "a") for i in range(30)]
    rows += [(100, own(100, 20) + "\n" + notice, "a"), (101, own(101, 20) + "\n" + notice, "b")]
    rows += [(200 + i, own("copy", 70), "a") for i in range(40)] + [(300 + i, own(i + 300, 60), "a") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = judge_lines(docs, "doc_id", "source").cache()
    assert [r.doc_id for r in judged.where("not kept").collect()] == [100]
    left = remove_lines(docs, judged)
    assert left.columns == docs.columns and left.count() == len(rows) - 1
    assert left.where(F.lower("text").contains("reserved")).select("doc_id").collect() == [(101,)]
    assert judge_lines(docs.limit(0), "doc_id", "source").count() == 0


def test_shared_lines_go_from_large_hosts_too(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(i, own(i) + ("\nsubscribe to our letter" if i < 25 else "\nseen less often" if i < 44 else ""), "large") for i in range(1000)]
    judged = judge_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id", "source")
    assert {r.doc_id for r in judged.where("size(removed) > 0").collect()} == set(range(25))
