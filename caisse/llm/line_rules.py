"""Quality rules on lines that many documents of one host share.

Navigation bars, notices and other boilerplate repeat across a host's documents. Lines are
hashed after lower-casing and joining their words by single spaces; a line that too many of the
host's different texts hold is removed, and documents left with little are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.llm.storage import stored
from caisse.llm.words import Block, map_texts, mix
from caisse.sources.tables import read_table

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many flags are set between each two cuts."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[cuts[1:]] - total[cuts[:-1]]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    more, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    more[order[1:][same]] = more[order[:-1][same]] = again[order[1:][same]] = True
    return more, again


class Lines:
    """The lines with words in a block: the first word, the text and the hashes of each."""

    def __init__(self, raw: Block):
        breaks = np.flatnonzero(raw.data == 10)
        text = raw.text_of_word()
        line = np.searchsorted(breaks, raw.start) + text
        self.first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])[: len(line)])
        self.text = text[self.first]
        self.sizes = np.diff(np.concatenate([self.first, [len(line)]]))
        at = np.searchsorted(breaks, raw.start[self.first])
        padded = np.concatenate([[-1], breaks, [len(raw.data)]])
        self.start = np.maximum(padded[at] + 1, raw.offsets[self.text])
        self.end = np.minimum(padded[at + 1], raw.offsets[self.text + 1])
        self.number = at - np.searchsorted(breaks, raw.offsets[self.text])


def measure(data: np.ndarray, offsets: np.ndarray, raw: Block, lines: Lines) -> dict[str, np.ndarray]:
    """The plain counts of each text."""
    words, text = raw.word_hashes(), raw.text_of_word()
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, raw.start, 1)
    np.add.at(inside, raw.end, -1)
    leading = (data & 0xC0) != 0x80
    windows = np.flatnonzero(text[2:] == text[:-2])
    triples = mix(words[windows] + mix(words[windows + 1] + mix(words[windows + 2] + mix(text[windows].astype(np.uint64)))))
    again = windows[_repeated(triples)[0]]
    covered = np.zeros(len(words), bool)
    for step in range(3):
        covered[again + step] = True
    copies = _repeated(raw.span_hashes(lines.start, lines.end) ^ mix(lines.text.astype(np.uint64)))[1]
    return {
        "n_words": np.diff(raw.first),
        "word_chars": _per_text((np.cumsum(inside[:-1]) > 0) & leading, offsets),
        "n_symbols": _per_text(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(lines.text[copies], minlength=len(raw)),
        "n_repeat_words": _per_text(covered, raw.first),
    }


def _describe(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    """One row for each line with words, and one without a line for texts that have none."""
    raw = Block(data, offsets, lower=False)
    lines = Lines(raw)
    counts = measure(data, offsets, raw, lines)
    lower = Block(data, offsets).word_hashes()
    place = np.arange(len(lower)) - np.repeat(lines.first, lines.sizes)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(lower + mix(place.astype(np.uint64))))])
    hashes = total[lines.first + lines.sizes] - total[lines.first]
    whole = raw.span_hashes(offsets[:-1], offsets[1:])
    empty = np.flatnonzero(counts["n_words"] == 0)
    text = np.concatenate([lines.text, empty])
    known = np.arange(len(text)) < len(lines.text)
    column = lambda values: pa.array(np.concatenate([values, np.zeros(len(empty), values.dtype)]), mask=~known)
    take = pa.array(text)
    return pa.RecordBatch.from_arrays(
        [*(rows[c].take(take) for c in ("_row", "_kept", "_host")), pa.array(whole.view(np.int64)[text]),
         column(hashes.view(np.int64)), column(lines.number.astype(np.int32)), column(lines.sizes.astype(np.int64)),
         *(pa.array(counts[c].astype(np.int64)[text]) for c in COUNTS)],
        ["_row", "_kept", "_host", "_whole", "line", "number", "size", *COUNTS],
    )


def judge_lines(docs: DataFrame, keep: str, host: str, min_documents: int = 20,
                min_left: float = 0.5, min_words: int = 50, text: str = "text") -> DataFrame:
    """Column ``keep``, the plain counts, ``removed`` (numbers of the lines to remove), ``n_left`` and two verdicts.

    A line is removed when at least ``min_documents`` different texts of its host hold it, however
    many texts the host has. ``base_failed`` marks texts under ``min_words`` words or with more
    than half of them in repeated triples; ``kept`` also asks that ``min_left`` of the words stay.
    Null and empty texts fail; rows without a host form one host of their own; repeated rows are
    each judged but count as one text.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(keep).alias("_kept"),
                       F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"), F.col(text).alias("text"))
    kind = docs.schema[keep].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    lines = stored(map_texts(rows, _describe, f"_row long, _kept {kind}, _host string, _whole long, line long, number int, size long, {counts}"), "lines")
    holders = lines.where("line is not null").select("_host", "line", "_whole").distinct().groupBy("_host", "line").count()
    common = holders.where(F.col("count") >= min_documents)
    marked = lines.join(common.select("_host", "line", F.lit(True).alias("common")), ["_host", "line"], "left")
    judged = marked.groupBy("_row").agg(
        F.first("_kept").alias(keep), *(F.first(c).alias(c) for c in COUNTS),
        F.coalesce(F.sum(F.when(F.col("common"), F.col("size"))), F.lit(0)).alias("gone"),
        F.array_sort(F.collect_list(F.when(F.col("common"), F.col("number")))).alias("removed"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("gone")
    return judged.select(keep, *COUNTS, "removed", left.alias("n_left"), failed.alias("base_failed"),
                         (~failed & (left >= min_left * F.col("n_words"))).alias("kept"))


def remove_lines(docs: DataFrame, judged: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The kept documents without the lines that ``judge_lines`` marked; ``key`` must name one row each."""
    marks = judged.where("kept").select(key, F.col("removed").alias("_removed"))
    left = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("_removed", at))
    return docs.join(marks, key).withColumn(text, F.array_join(left, "\n")).select(docs.columns)


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the line rules keep it; its source stands for the host."""
    judged = judge_lines(read_table(spark, folder, "documents"), "doc_id", "source")
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "n_left")
