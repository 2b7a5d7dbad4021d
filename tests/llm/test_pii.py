"""Personal data found by SQL functions, against a plain regular-expression search. All data are made up for the test."""

import hashlib
import random
import re

from caisse.llm.pii import find_personal_data, mask_personal_data, personal_data_report


def luhn(digits):
    twice = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def plain_search(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return [[(n, m.start(), m.end()) for m in re.finditer(p, text) if ok(m[0])] for n, p, ok in kinds]


def test_base_spans_match_a_plain_search(spark, tmp_path):
    rng = random.Random(5)
    parts = ["a@b.c", "_x@y.z", "1.2.3.4", "256.1.1.1", ".5.6.7.8", "4111 1111 1111 1111", "4111111111111112", "+1 (988) 555-2485", "+49",
             "é", "😀", " ", "\n", "@", ".", "-", "7", "00012.0.0.1", "x" * 50, "+", "(", "%", "5500-0000-0000-0004", "DE89370400440532013000"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(600)] + ["", None, "9" * 40_000, "a." * 30_000, "a@b" + ".c" * 20_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data_report(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = plain_search(texts[row.doc_id] or "")
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(x) for x in found], texts[row.doc_id]
        listing = ",".join(f"{n}:{a}:{b}" for kind in found for n, a, b in kind)
        assert row.base_sha256 == hashlib.sha256(listing.encode()).hexdigest()
        assert row.spans.startswith(listing)


def test_checksums_and_context_decide(spark):
    texts = ["to DE89 3704 0044 0532 0130 00 now", "to DE88 3704 0044 0532 0130 00 now", "call 030 1234 5678 today", "sum 030 1234 5678 today", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(docs, ["doc_id"]).collect()}
    assert found == {0: [4], 1: [], 2: [5], 3: [], 4: []}
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked == {0: "to [iban] now", 1: texts[1], 2: "call [local_phone] today", 3: texts[3], 4: None}


def test_words_behind_and_numbers_between(spark):
    """A capitalised word may follow an account number, and one word announces several telephone numbers."""
    texts = ["DE89 3704 0044 0532 0130 00 BIC COBADEFF", "GB82WEST12345698765432 OK", "Phone 030 1234 5678 or 040 8765 4321",
             "Phone " + "and so on " * 9 + "030 1234 5678", "ZZ89 3704 0044 0532 0130 00"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.begin:s.finish] for s in r.spans if s.kind > 3] for r in find_personal_data(docs, ["doc_id"]).collect()}
    assert found == {0: ["DE89 3704 0044 0532 0130 00"], 1: ["GB82WEST12345698765432"], 2: ["030 1234 5678", "040 8765 4321"], 3: [], 4: []}
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[0] == "[iban] BIC COBADEFF" and masked[2] == "Phone [local_phone] or [local_phone]"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs, ["doc_id"]).count() == 0 and mask_personal_data(docs).count() == 0
