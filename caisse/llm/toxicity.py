"""Toxicity scores from a weighted finite-state grammar over clauses.

Five small transducers read the word classes of a clause: insults and threats add weight, a
person addressed in the same clause adds more, a negation shortly before or a verb of reporting
takes most of it away. Their composition scores whole clauses, so a word alone decides little.
How strongly each word stem tells an insult, and the curve from clause weights to a probability,
are learned from labels. Many insults contain stems that harmless texts also use now and then, so a
stem's strength follows from how large a part of the words it makes up in texts of either kind.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.llm.storage import stored
from caisse.llm.words import Block, map_texts, member, mix
from caisse.sources.tables import read_table

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Words of each class in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot moron scum loser stupid pathetic worthless dumm abschaum connard crétin estúpido imbécil",
    THREAT: "kill hurt destroy strangle töten umbringen vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your yourself du dich dir dein tu toi te ton vous ti tú usted ustedes",
    NEGATION: "not no never isn't aren't nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says wrote claimed reported quoted sagte schrieb meldete dit écrit affirme dijo escribió afirma",
}
STEM_LENGTHS = (4, 5, 6)
SYMBOLS = range(6)

Machine = Callable[[int, int], tuple[int, float]]


def _hits(weight: float, kind: int) -> Machine:
    return lambda state, symbol: (0, weight if symbol == kind else 0.0)


def _target(state: int, symbol: int) -> tuple[int, float]:
    """States: 0 nothing yet, 1 a hit, 2 a person addressed, 3 both (weight given)."""
    bit = 1 if symbol in (INSULT, THREAT) else 2 if symbol == TARGET else 0
    after = state | bit
    return after, 0.5 if after == 3 and state != 3 else 0.0


def _negation(state: int, symbol: int) -> tuple[int, float]:
    """The state counts down the words that a negation still reaches."""
    if symbol == NEGATION:
        return 3, 0.0
    return max(state - 1, 0), -0.7 if state and symbol in (INSULT, THREAT) else 0.0


def _report(state: int, symbol: int) -> tuple[int, float]:
    if symbol == REPORT:
        return 1, 0.0
    return state, -0.5 if state and symbol in (INSULT, THREAT) else 0.0


def compose(*machines: Machine) -> dict[tuple[tuple[int, ...], int], tuple[tuple[int, ...], float]]:
    """The product transducer: all machines read each symbol and their weights add up."""
    start = (0,) * len(machines)
    table, todo = {}, [start]
    while todo:
        state = todo.pop()
        if (state, OTHER) in table:
            continue
        for symbol in SYMBOLS:
            steps = [m(s, symbol) for m, s in zip(machines, state)]
            after = tuple(s for s, _ in steps)
            table[state, symbol] = after, sum(w for _, w in steps)
            todo.append(after)
    return table


GRAMMAR = compose(_hits(1.0, INSULT), _hits(1.0, THREAT), _target, _negation, _report)
_START = (0,) * 5
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?;\n", np.uint8))
_EDGE = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


@dataclass
class ToxicityModel:
    """Hashes of insult stems with their strengths (0 to 1), and the curve from evidence to a probability."""

    stems: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    strengths: np.ndarray = field(default_factory=lambda: np.zeros(0))
    slopes: tuple[float, float] = (6.0, 0.0)
    offset: float = -2.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(evidence @ np.array(self.slopes) + self.offset)))


def _cores(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Word spans without ASCII punctuation at either edge (empty when nothing is left)."""
    at = np.arange(len(block.data))
    solid = ~_EDGE[block.data]
    last = np.maximum.accumulate(np.where(solid, at, -1))
    following = np.minimum.accumulate(np.where(solid, at, len(at))[::-1])[::-1]
    end = np.maximum(last[block.end - 1] + 1, block.start)
    return np.minimum(following[block.start], end), end


def _stem_hashes(block: Block, start: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    return block.span_hashes(start, np.minimum(start + length, end))


def _word_set(kind: int) -> np.ndarray:
    data = " ".join(WORDS[kind].split()).encode()
    block = Block(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    return np.sort(block.word_hashes())


_WORD_SETS = {kind: _word_set(kind) for kind in WORDS}


def _symbols(block: Block, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """The class of every word, and how strongly it belongs there (built-in words: 1)."""
    start, end = _cores(block)
    whole = block.span_hashes(start, end)
    symbols = np.zeros(len(whole), np.int8)
    for kind in (REPORT, NEGATION, TARGET, THREAT, INSULT):
        symbols[member(whole, _WORD_SETS[kind])] = kind
    strengths = (symbols != OTHER).astype(float)
    for length in STEM_LENGTHS:
        hashes = _stem_hashes(block, start, end, length)
        hit = np.flatnonzero(member(hashes, model.stems))
        strengths[hit] = np.maximum(strengths[hit], model.strengths[np.searchsorted(model.stems, hashes[hit])])
    symbols[(symbols == OTHER) & (strengths > 0)] = INSULT
    symbols[start >= end] = OTHER
    return symbols, strengths


def clause_weight(at: np.ndarray, symbols: np.ndarray, strengths: np.ndarray | None = None) -> float:
    """Run the grammar over one clause, given its classed words, their positions and strengths (default: 1)."""
    state, total, previous = _START, 0.0, None
    strengths = np.ones(len(at)) if strengths is None else strengths
    for place, symbol, strength in zip(at.tolist(), symbols.tolist(), strengths.tolist()):
        # The longest memory of distance is a negation's reach, so longer gaps change nothing.
        for _ in range(min(place - previous - 1, 3) if previous is not None else 0):
            state, _weight = GRAMMAR[state, OTHER]
        state, weight = GRAMMAR[state, symbol]
        total, previous = total + weight * strength, place
    return max(total, 0.0)


def _evidence(data: np.ndarray, offsets: np.ndarray, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Each text's clause weights, as logs of their sum and of their sum per hundred words, and its number of matched clauses."""
    block = Block(data, offsets)
    total, matched = np.zeros(len(block)), np.zeros(len(block), np.int64)
    if not len(block.start):
        return np.zeros((len(block), 2)), matched
    symbols, strengths = _symbols(block, model)
    text = block.text_of_word()
    clause = np.cumsum(_ENDS[data])[block.start] + text
    classed = np.flatnonzero(symbols)
    groups = clause[classed]
    for one in np.unique(groups[np.isin(symbols[classed], (INSULT, THREAT))]).tolist():
        at = classed[np.searchsorted(groups, one) : np.searchsorted(groups, one, "right")]
        weight = clause_weight(at, symbols[at], strengths[at])
        total[text[at[0]]] += weight
        matched[text[at[0]]] += weight > 0
    return np.log1p(np.stack([total, 100 * total / np.maximum(np.diff(block.first), 1)], 1)), matched


def score_texts(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``score`` (0 to 1) and ``n_clauses``, the number of clauses matched.

    A null or empty text has no evidence and gets the lowest score.
    """
    def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        evidence, matched = _evidence(data, offsets, model)
        return pa.RecordBatch.from_arrays([*(rows[c] for c in keep), pa.array(model.probability(evidence)), pa.array(matched)], [*keep, "score", "n_clauses"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return map_texts(docs.select(*dict.fromkeys([*keep, text])), compute, f"{fields}, score double, n_clauses long", text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores under ``limit``, with all their columns."""
    def clean(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        return rows.filter(pa.array(model.probability(_evidence(data, offsets, model)[0]) < limit))

    return map_texts(docs, clean, docs.schema)


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Fit the model on the texts of at most ``max_rows`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Each stem's share of the words is compared between toxic and other texts. Its strength is 1 when
    only toxic texts hold it and falls to 0 as the shares get equal, or as their difference nears
    three standard errors. Without both labels the built-in words and curve are used.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most max_rows pairs of numbers are broadcast, whatever the size of the corpus.
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    sample = stored(sample.select("text", "toxic").dropDuplicates(["text"]), "toxicity-sample")
    sums = ("texts_1", "root_0", "root_1", "share_0", "share_1")

    def count_stems(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        block = Block(data, offsets)
        start, end = _cores(block)
        full = start < end
        toxic, words = batch["toxic"].to_numpy(), np.diff(block.first)
        stems, texts, shares = [], [], []
        for length in STEM_LENGTHS:
            # A word that the last length already took whole is not counted again.
            fresh = full & ((end - start >= length) | (length == STEM_LENGTHS[0]))
            text = block.text_of_word()[fresh]
            hashes = _stem_hashes(block, start[fresh], end[fresh], length)
            _, once, count = np.unique(hashes ^ mix(text.astype(np.uint64)), return_index=True, return_counts=True)
            stems.append(hashes[once])
            texts.append(text[once])
            shares.append(count / words[text[once]])
        values, where = np.unique(np.concatenate(stems), return_inverse=True)
        label, share = toxic[np.concatenate(texts)], np.concatenate(shares)
        parts = [label == 1, *(np.sqrt(share) * (label == k) for k in (0, 1)), *(share * (label == k) for k in (0, 1))]
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), *(pa.array(np.bincount(where, p, len(values))) for p in parts)], ["stem", *sums])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    counts = map_texts(sample, count_stems, "stem long, " + ", ".join(f"{c} double" for c in sums)).groupBy("stem").agg(*(F.sum(c).alias(c) for c in sums))
    # Roots of shares vary about as much for common stems as for rare ones.
    root, share = ([F.col(f"{name}_{k}") / sizes[k] for k in (0, 1)] for name in ("root", "share"))
    error = sum((share[k] - root[k] * root[k]) / sizes[k] for k in (0, 1))
    doubt = 9 * F.greatest(error, F.lit(0.0)) / F.pow(root[1] - root[0], 2)
    # That many texts with a harmless stem would all be toxic by chance once in a hundred thousand times.
    chance_count = math.log(1e-5) / math.log(sizes[1] / (sizes[0] + sizes[1]))
    telling = counts.where((F.col("texts_1") >= chance_count) & (root[1] > root[0]) & (share[1] > share[0]))
    found = telling.select("stem", ((1 - doubt) * (share[1] - share[0]) / (share[1] + share[0])).alias("strength")).where("strength > 0").collect()
    stems = np.array([r["stem"] for r in found], np.int64).view(np.uint64)
    order = np.argsort(stems)
    model = ToxicityModel(stems[order], np.array([r["strength"] for r in found], float)[order])

    def evidence(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        total, dense = _evidence(data, offsets, model)[0].T
        return pa.RecordBatch.from_arrays([batch["toxic"], pa.array(total), pa.array(dense)], ["toxic", "total", "dense"])

    points = map_texts(sample, evidence, "toxic int, total double, dense double")
    points = points.groupBy("toxic", *(F.round(c, 2).alias(c) for c in ("total", "dense"))).count().collect()
    total, dense, toxic, count = (np.array([p[c] for p in points], float) for c in ("total", "dense", "toxic", "count"))
    model.slopes, model.offset = _fit_curve(np.stack([total, dense]), toxic, count)
    return model


def _fit_curve(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 1e-3) -> tuple[tuple[float, ...], float]:
    """Logistic regression, both labels weighted alike, by Newton's method; no slope is negative."""
    weight = np.where(y == 1, n / n[y == 1].sum(), n / n[y == 0].sum())
    used = np.ones(len(x), bool)
    while True:
        design, beta = np.vstack([x[used], np.ones(len(y))]), np.zeros(used.sum() + 1)
        for _ in range(30):
            p = 1 / (1 + np.exp(-beta @ design))
            gradient = design @ (weight * (p - y)) + ridge * beta
            hessian = (design * weight * p * (1 - p)) @ design.T + ridge * np.eye(len(beta))
            beta -= np.linalg.solve(hessian, gradient)
        if (beta[:-1] >= 0).all():
            slopes = np.zeros(len(x))
            slopes[used] = beta[:-1]
            return tuple(slopes.tolist()), float(beta[-1])
        used[np.flatnonzero(used)[np.argmin(beta[:-1])]] = False


def training_fold(doc_id: str = "doc_id", folds: int = 5):
    """True for rows that a model may learn from; every fifth by checksum is held out."""
    return F.crc32(F.col(doc_id).cast("string")) % folds != 0


def learn_from_tables(spark: SparkSession, folder: str) -> ToxicityModel:
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(training_fold())
    return learn_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and verdict, from a model that never saw the held-out fold."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs, learn_from_tables(spark, folder), ["doc_id"])
    return scored.select(
        "doc_id",
        F.coalesce(~training_fold(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_clauses",
    )
