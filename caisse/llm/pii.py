"""Personal data in texts, found with SQL functions only.

Regular expressions propose spans, validators such as the Luhn and mod-97 checksums confirm
them, and words shortly before a span raise its score. Local telephone numbers look like many
other numbers, so they are proposed only after such a word. Spans are never looked for again inside
a rejected proposal. No pattern crosses a line, and all of them scan a text once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.sources.tables import read_table

THRESHOLD = 0.5
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
PHONE_WORDS = "phone|call|tel|mobil|fax"

# How many characters the account numbers (IBAN) of each country have.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers of each country's own length, so that a capitalised word behind one isn't taken for a part of it."""
    return "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, codes in IBAN_LENGTHS.items())


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def passes_luhn(span: Column) -> Column:
    """13 to 19 digits whose Luhn checksum is right."""
    digits = F.reverse(_digits(span))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    fits = F.length(digits).between(13, 19)
    return F.when(fits, F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0).otherwise(False)


def passes_mod_97(span: Column) -> Column:
    """An account number whose letters and digits, its head moved to the end, leave 1 modulo 97."""
    plain = F.regexp_replace(span, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, at: Column) -> Column:
        code = F.ascii(F.substring(turned, at, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def is_address(span: Column) -> Column:
    return F.forall(F.split(span, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data looks; ``hint`` is a cheap condition every text with one meets."""

    name: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


# (?:\G|(?<!...)) starts a match only at the head of a run or where the last match ended, which
# finds the same spans as a plain search without trying every character of a long run.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda s: F.lit(True), 0.9, "mail|write|contact|schreib|courriel|correo"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", is_address, 0.6, "address|host|server|login|adresse|dirección"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", passes_luhn, 0.8, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda s: F.length(_digits(s)).between(9, 15), 0.6, PHONE_WORDS),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_iban_pattern()})(?![A-Za-z0-9])", "[A-Z][0-9]", passes_mod_97, 0.9, "iban|account|konto|compte|cuenta"),
    Kind("local_phone", rf"(?<![0-9+.-])(?<!\+[0-9]{{1,3}}\x20)(?=\(?[0-9]{{2}})(?<=(?i:{PHONE_WORDS})(?s:.{{0,{CONTEXT_CHARS}}}))" r"\(?[0-9]{2,5}\)?(?:[\x20-][0-9]{2,4}){2,3}(?![0-9.-])", "[0-9][\x20)-]",
         lambda s: F.length(_digits(s)).between(8, 11), 0.6, PHONE_WORDS),
]
BASE_KINDS = 4


def _score(kind: Kind, before: Column) -> Column:
    near = F.lower(F.right(before, F.lit(CONTEXT_CHARS))).rlike(kind.context)
    return kind.score + F.when(near, CONTEXT_BONUS).otherwise(0.0)


def _pieces(text: Column, kind: Kind) -> Column:
    """The text cut at each proposal: (``gaps``, what stands before it; ``hits``, the proposal or null at the end)."""
    gaps, hits = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.arrays_zip(gaps.alias("gaps"), hits.alias("hits"))


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``spans``: an array of (``kind``, ``begin``, ``finish``, ``score``) per row.

    Positions count code points, the end is exclusive, and ``kind`` is the place in ``KINDS``.
    A null or empty text has no spans; repeated rows are each reported.
    """
    def proposals(number: int, kind: Kind) -> Column:
        def describe(piece: Column, at: Column) -> Column:
            hit = piece["hits"]
            score = F.when(kind.confirm(hit), _score(kind, piece["gaps"]))
            return F.struct(F.lit(number).alias("kind"), at.alias("at"), F.length(piece["gaps"]).alias("gap"),
                            F.length(hit).alias("size"), F.when(score >= THRESHOLD, score).alias("score"))

        found = F.filter(F.transform(_pieces(F.col("_text"), kind), describe), lambda p: p["size"].isNotNull())
        return F.when(F.col("_text").rlike(kind.hint), found)

    none = F.array().cast("array<struct<kind:int,at:int,gap:int,size:int,score:double>>")
    everything = F.concat(*(F.coalesce(proposals(i, k), none) for i, k in enumerate(KINDS)))
    rows = docs.select(F.struct(*keep).alias("_kept"), F.coalesce(F.col(text), F.lit("")).alias("_text"), F.monotonically_increasing_id().alias("_row"))
    rows = rows.select("_kept", "_row", F.inline_outer(everything))
    finish = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("_row", "kind").orderBy("at"))
    spans = rows.withColumn("finish", finish).groupBy("_row").agg(
        F.first("_kept").alias("_kept"),
        F.array_sort(F.collect_list(F.when(F.col("score").isNotNull(), F.struct(
            "kind", (F.col("finish") - F.col("size")).alias("begin"), "finish", "score")))).alias("spans"),
    )
    return spans.select("_kept.*", "spans")


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each confirmed span replaced by its kind in brackets; a null text stays null."""
    masked = docs
    for kind in KINDS:
        masked = masked.withColumn(text, F.when(F.col(text).rlike(kind.hint), _covered(F.col(text), kind)).otherwise(F.col(text)))
    return masked


def _covered(text: Column, kind: Kind) -> Column:
    def cover(piece: Column) -> Column:
        known = kind.confirm(piece["hits"]) & (_score(kind, piece["gaps"]) >= THRESHOLD)
        return F.concat(piece["gaps"], F.when(known, f"[{kind.name}]").otherwise(F.coalesce(piece["hits"], F.lit(""))))

    return F.array_join(F.transform(_pieces(text, kind), cover), "")


def _listing(spans: Column) -> Column:
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["begin"], s["finish"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many addresses, numbers and cards it holds and where they stand."""
    found = find_personal_data(read_table(spark, folder, "documents"), ["doc_id"])
    kinds = F.transform("spans", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k.name}") for i, k in enumerate(KINDS[:BASE_KINDS])),
        F.sha2(_listing(F.filter("spans", lambda s: s["kind"] < BASE_KINDS)), 256).alias("base_sha256"),
        _listing(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("risk"),
    )
