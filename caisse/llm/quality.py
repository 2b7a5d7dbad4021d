"""A document quality classifier trained by co-training.

Two logistic models see different views of a document: one its words and their shapes, the other
its metadata, such as length, language, source and layout. Over some rounds each model labels all
unlabelled documents that it is sure of for the other one. Both are then calibrated on labelled
documents and their log odds combined.

The unlabelled documents stay in Spark: each round is one pass over their views, whose tasks add up
a quadratic bound of the loss. Its size depends on the number of features only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.llm.line_rules import Lines, measure
from caisse.llm.storage import stored
from caisse.llm.toxicity import training_fold
from caisse.llm.words import Block, Rolling, map_texts, mix
from caisse.sources.tables import read_table

BUCKETS = 256
_SHAPES = np.array([ord("0") if chr(i).isdigit() and i < 128 else ord("a") if i > 127 or chr(i).isalpha() else i for i in range(256)], np.uint8)
METADATA = ("lang", "source")
VIEWS = ("content", "metadata")
SUM_BLOCKS = 16


def _content_view(block: Block) -> np.ndarray:
    """Shares of hashed words and of hashed word endings by shape."""
    text = block.text_of_word()
    shapes = Rolling(mix(_SHAPES[block.data].astype(np.uint64)))(np.maximum(block.start, block.end - 4), block.end)
    shift = np.uint64(64 - int(np.log2(BUCKETS)))
    total = np.maximum(np.diff(block.first), 1)[:, None]
    views = [np.bincount(text * BUCKETS + (h >> shift).astype(np.int64), minlength=len(block) * BUCKETS).reshape(-1, BUCKETS) for h in (block.word_hashes(), shapes)]
    return np.sqrt(np.hstack(views) / total).astype(np.float32)


def _metadata_view(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Size and layout figures, and hashed language and source."""
    raw = Block(data, offsets, lower=False)
    lines = Lines(raw)
    counts = measure(data, offsets, raw, lines)
    words = np.maximum(counts["n_words"], 1)
    line_count = np.bincount(lines.text, minlength=len(raw))
    figures = [np.log1p(counts["n_words"]) / 5, counts["word_chars"] / words / 10, np.minimum(counts["n_symbols"] / words, 5),
               counts["n_dup_lines"] / np.maximum(line_count, 1), counts["n_repeat_words"] / words, np.log1p(words / np.maximum(line_count, 1)) / 5]
    named = np.zeros((len(raw), 16 * len(METADATA)), np.float32)
    for k, column in enumerate(METADATA):
        codes = [sum(str(v).encode()) % 16 for v in rows[column].to_pylist()]
        named[np.arange(len(raw)), 16 * k + np.array(codes, np.int64)] = 1
    return np.hstack([np.stack(figures, 1), named]).astype(np.float32)


@dataclass
class QualityModel:
    """The weights of both views (the last one is the constant), and those that combine their log odds."""

    content: np.ndarray
    metadata: np.ndarray
    combine: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        odds = np.stack([_odds(content, self.content), _odds(metadata, self.metadata)], 1)
        return _sigmoid(_odds(odds, self.combine))


def _odds(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


@dataclass
class Lesson:
    """A quadratic bound, around some weights, of the loss on the documents that one view labelled for the other."""

    count: float
    slope: np.ndarray
    bend: np.ndarray


def fit_logistic(x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None, lessons: Sequence[tuple[float, Lesson]] = (), ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Logistic regression by Newton's method, with a penalty on all weights but the constant.

    ``lessons`` are bounds around ``start``, each with the weight of one of its documents.
    """
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    start = np.zeros(x.shape[1]) if start is None else start
    slope, bend = (sum((c * getattr(lesson, name) for c, lesson in lessons), 0.0) for name in ("slope", "bend"))
    penalty = penalty + bend
    pull = slope - bend @ start if lessons else 0.0
    weights = start.copy()
    for _ in range(steps):
        p = _sigmoid(np.clip(x @ weights, -30, 30))
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ weights + pull)
    return weights


def _add_lessons(weights: list[np.ndarray], sure: float):
    """Each task's sums for both views and labels, in blocks."""
    limit = np.log(sure / (1 - sure))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            if not len(batch):
                continue
            views = [np.frombuffer(b"".join(batch[c].to_pylist()), np.float32).reshape(len(batch), -1) for c in VIEWS]
            odds = [_odds(x, w.astype(np.float32)) for x, w in zip(views, weights)]
            for pupil, value in ((0, 0), (0, 1), (1, 0), (1, 1)):
                told = np.flatnonzero(odds[1 - pupil] >= limit if value else odds[1 - pupil] <= -limit)
                x = np.hstack([views[pupil][told], np.ones((len(told), 1), np.float32)])
                own = odds[pupil][told]
                size = np.maximum(np.abs(own), 1e-3)
                # The tightest parabola over the logistic loss that touches it at these odds.
                bend = (x * (np.tanh(size / 2) / (2 * size))[:, None]).T @ x
                sums = np.vstack([bend, x.T @ (_sigmoid(own) - value), x.sum(0)]).astype(np.float64)
                totals[2 * pupil + value] = totals.get(2 * pupil + value, 0.0) + sums
        rows = [(k, i, part.tobytes()) for k, sums in totals.items() for i, part in enumerate(np.array_split(sums, SUM_BLOCKS))]
        yield pa.RecordBatch.from_pylist([dict(zip(("lesson", "block", "sums"), r)) for r in rows], _SUMS_ARROW)

    return run


_SUMS = "lesson int, block int, sums binary"
_SUMS_ARROW = pa.schema([("lesson", pa.int32()), ("block", pa.int32()), ("sums", pa.binary())])


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for lesson, block, sums in zip(*(batch[c].to_pylist() for c in ("lesson", "block", "sums"))):
            totals[lesson, block] = totals.get((lesson, block), 0.0) + np.frombuffer(sums)
    yield pa.RecordBatch.from_pylist([{"lesson": k, "block": i, "sums": v.tobytes()} for (k, i), v in totals.items()], _SUMS_ARROW)


def teach(unlabelled: DataFrame, weights: list[np.ndarray], sure: float = 0.95) -> list[list[Lesson]]:
    """What each view learns from all rows of ``unlabelled`` that the other one is ``sure`` of: poor ones, then good ones."""
    sums = unlabelled.mapInArrow(_add_lessons(weights, sure), _SUMS).repartition(SUM_BLOCKS, "lesson", "block").mapInArrow(_add_blocks, _SUMS)
    found: dict[int, list] = {}
    for row in sorted(sums.collect(), key=lambda r: (r["lesson"], r["block"])):
        found.setdefault(row["lesson"], []).append(np.frombuffer(row["sums"]))
    lessons: list[list[Lesson]] = [[], []]
    for k in range(4):
        width = len(weights[k // 2])
        total = np.concatenate(found[k]).reshape(-1, width) if k in found else np.zeros((width + 2, width))
        lessons[k // 2].append(Lesson(total[-1, -1], total[-2], total[:-2]))
    return lessons


def co_train(content: np.ndarray, metadata: np.ndarray, label: np.ndarray, lessons: Callable[[list[np.ndarray]], list[list[Lesson]]],
             rounds: int = 4, trust: float = 0.5) -> QualityModel:
    """Fit both views on labels 0 and 1 (at least one of each) and on what ``lessons`` returns for their weights.

    The documents that a view labels for the other weigh alike. Together they come to weigh up to
    ``trust`` times as much as the labelled ones of their kind, and none weighs more than a labelled one.
    """
    views = (content, metadata)
    fold = np.arange(len(label)) % 4 == 0  # kept apart for calibration
    if len(np.unique(label[~fold])) < 2:
        fold[:] = False
    own = label[~fold]
    weights = [fit_logistic(x[~fold], own) for x in views]
    for k in range(rounds):
        share = trust * (k + 1) / rounds
        weights = [
            fit_logistic(x[~fold], own, w, [(min(1.0, share * np.count_nonzero(own == v) / max(lesson.count, 1.0)), lesson) for v, lesson in enumerate(told)])
            for x, w, told in zip(views, weights, lessons(weights))
        ]
    judge = fold if len(np.unique(label[fold])) == 2 else np.ones(len(label), bool)
    odds = np.stack([_odds(x, w) for x, w in zip(views, weights)], 1)[judge]
    return QualityModel(*weights, fit_logistic(odds, label[judge]))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> QualityModel | None:
    """Co-train on at most ``max_rows`` labelled documents and all unlabelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor, null: not labelled). None if a label is missing.
    """
    known = F.col("quality").isin(0, 1)
    picks = labels.where("doc_id is not null").select("doc_id", F.when(known, F.col("quality")).otherwise(-1).cast("int").alias("label")).dropDuplicates(["doc_id"])
    # At most max_rows pairs of numbers are broadcast.
    chosen = F.broadcast(picks.where("label >= 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text", *METADATA)

    def views(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        both = _content_view(Block(data, offsets)), _metadata_view(rows, data, offsets)
        return pa.RecordBatch.from_arrays([rows["label"], *(pa.array([r.tobytes() for r in v], pa.binary()) for v in both)], ["label", *VIEWS])

    schema = "label int, content binary, metadata binary"
    rows = map_texts(texts.join(chosen, "doc_id"), views, schema).collect()
    label = np.array([r["label"] for r in rows], np.int64)
    if not {0, 1} <= set(label.tolist()):
        return None
    content, metadata = (np.stack([np.frombuffer(r[c], np.float32) for r in rows]) for c in VIEWS)
    unlabelled = stored(map_texts(texts.join(picks.where("label < 0"), "doc_id"), views, schema).select(*VIEWS), "quality-views")
    return co_train(content, metadata, label, lambda weights: teach(unlabelled, weights))


def score_quality(docs: DataFrame, model: QualityModel | None, keep: str = "doc_id") -> DataFrame:
    """``keep`` and ``score``, the probability that a document is good (0.5 without a model).

    Null texts count as empty, and null metadata as a value of its own.
    """
    def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        score = np.full(len(rows), 0.5) if model is None else model.score(_content_view(Block(data, offsets)), _metadata_view(rows, data, offsets))
        return pa.RecordBatch.from_arrays([rows["_kept"], pa.array(score)], [keep, "score"])

    rows = docs.select(F.col(keep).alias("_kept"), "text", *METADATA)
    return map_texts(rows, compute, f"`{keep}` {docs.schema[keep].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and verdict; labels of the held-out fold are not learned from."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    learned = docs.select("doc_id").where(training_fold()).join(labels, "doc_id", "left")
    scored = score_quality(docs, learn_quality(docs.where(training_fold()), learned))
    return scored.select("doc_id", F.coalesce(~training_fold(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).alias("kept"))
