"""Mines phrases of two or three words that occur together far more often than their parts suggest.

1. Words are counted, and the texts stored as numbers of the words that occur often enough. Rarer
   words end a stretch, as no frequent phrase can hold them.
2. Candidates are the pairs of such words, and then the threes whose two pairs are both frequent,
   that can reach the minimum by counts capped at one byte. No frequent phrase is missed this way.
3. The candidates go into double-array tries, one for each share of the first words, so that their
   size is bounded. All workers map them into memory from the shared folder. The states of all
   positions of a text advance together, a byte of a word's number at a time, and accepting
   states are counted. The sums over all tasks are the exact counts.
4. Scores come from joins of the counted phrases with their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.llm.packed import map_array, save_array, shared_folder
from caisse.llm.storage import stored
from caisse.llm.words import Block, map_texts
from caisse.sources.tables import read_table

BREAKS = ".,;:!?\n\x0b\x0c\r"
TEXT_BYTES, FLUSH = 1 << 21, 1 << 22
WORDS_PER_TRIE, PARTS_PER_TRIE, VOCABULARY_PART = 1 << 24, 8, 1 << 19
UNKNOWN = 256

_BREAK = np.zeros(256, bool)
_BREAK[[ord(c) for c in BREAKS]] = True
_AS_BREAK = np.where(_BREAK, np.uint8(10), np.arange(256, dtype=np.uint8))


def _read(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[Block, np.ndarray]:
    """The words of some texts, and their hashes, which differ between languages."""
    block = Block(_AS_BREAK[data], offsets)
    seeds = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big") for lang in set(rows["lang"].to_pylist())}
    own = np.array([seeds[lang] for lang in rows["lang"].to_pylist()], np.uint64)
    return block, block.word_hashes() ^ own[block.text_of_word()]


def _count_words(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    """Each word's count; in a row without a word, that of all words of its language."""
    block, hashes = _read(rows, data, offsets)
    _, at, counts = np.unique(hashes, return_index=True, return_counts=True)
    start, length = block.start[at], (block.end - block.start)[at]
    ends = np.concatenate([[0], np.cumsum(length)])
    letters = block.data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)]
    words = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters.tobytes())])
    lang = rows["lang"].take(pa.array(block.text_of_word()[at]))
    return pa.RecordBatch.from_arrays([
        pa.concat_arrays([lang, rows["lang"]]), pa.concat_arrays([words.cast(pa.string()), pa.nulls(len(rows), pa.string())]),
        pa.concat_arrays([pa.array(hashes[at].view(np.int64)), pa.nulls(len(rows), pa.int64())]),
        pa.array(np.concatenate([counts, np.diff(block.first)]))], ["lang", "word", "hash", "n"])


class Vocabulary:
    """Numbers of the frequent words: their places among all hashes in order, which are stored in parts."""

    def __init__(self, words: DataFrame, folder: str):
        self.folder, self.bits = folder, max(words.count() // VOCABULARY_PART, 0).bit_length()
        part = F.shiftrightunsigned("hash", 64 - self.bits).cast("int") if self.bits else F.lit(0)

        def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number, (hashes,) in _gathered(batches, "part", ["hash"]).items():
                save_array(folder, "words", number, np.sort(hashes.view(np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([len(hashes)])], ["part", "words"])

        rows = words.select(part.alias("part"), "hash").repartition(1 << self.bits, "part").mapInArrow(save, "part int, words long").collect()
        sizes = {r["part"]: r["words"] for r in rows}
        self.first = np.concatenate([[0], np.cumsum([sizes.get(p, 0) for p in range(1 << self.bits)])])
        self.digits = max(1, -(-int(self.first[-1]).bit_length() // 8))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1."""
        found = np.full(len(hashes), -1)
        parts = hashes >> np.uint64(64 - self.bits) if self.bits else np.zeros(len(hashes), np.uint64)
        for part, own in _shares(parts.astype(np.int64), 1 << self.bits):
            known = map_array(self.folder, "words", part)
            if known is not None:
                place = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
                found[own] = np.where(known[place] == hashes[own], self.first[part] + place, -1)
        return found

    def hashes(self, numbers: np.ndarray) -> np.ndarray:
        """The hashes behind the numbers."""
        out = np.zeros(len(numbers), np.uint64)
        for part, own in _shares(np.searchsorted(self.first, numbers, "right") - 1, 1 << self.bits):
            out[own] = map_array(self.folder, "words", part)[numbers[own] - self.first[part]]
        return out.view(np.int64)


def _shares(share: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places at which each share occurs."""
    order = np.argsort(share, kind="stable")
    cuts = np.searchsorted(share[order], np.arange(count + 1))
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        yield k, order[cuts[k] : cuts[k + 1]]


def _gathered(batches: Iterator[pa.RecordBatch], key: str, columns: list[str]) -> dict[int, list[np.ndarray]]:
    """All values of some number columns by ``key``."""
    found: dict[int, list] = {}
    for batch in batches:
        keys = batch[key].to_numpy()
        values = [batch[c].to_numpy(zero_copy_only=False) for c in columns]
        for k in np.unique(keys).tolist():
            found.setdefault(k, []).append([v[keys == k] for v in values])
    return {k: [np.concatenate(c) for c in zip(*v)] for k, v in found.items()}


def _encode(vocabulary: Vocabulary) -> Callable:
    """Texts as numbers of frequent words, with -1 where a stretch of them ends."""
    def encode(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        block, hashes = _read(rows, data, offsets)
        piece = np.cumsum(_BREAK[data])[block.start] + block.text_of_word() if len(hashes) else np.zeros(0, int)
        fresh = np.diff(piece, prepend=piece[:1]) != 0
        out = np.full(len(hashes) + int(fresh.sum()) + 1, -1, np.int32)
        out[np.arange(len(hashes)) + np.cumsum(fresh)] = vocabulary.numbers(hashes)
        out = out[(out >= 0) | (np.concatenate([[-1], out[:-1]]) >= 0)]
        return pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["numbers"])

    return encode


def _observed(find: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], parts: int) -> Callable:
    """Each phrase that ``find`` returns (share of its first word, code), with a count of up to 255, packed by share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            part, code = map(np.concatenate, zip(*waiting))
            waiting.clear()
            blobs = []
            for p, own in _shares(part, parts):
                codes, counts = np.unique(code[own], return_counts=True)
                blobs.append((p, codes.tobytes(), np.minimum(counts, 255).astype(np.uint8).tobytes()))
            if blobs:
                columns = list(zip(*blobs))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["part", "codes", "counts"])

        for batch in batches:
            for numbers in batch["numbers"]:
                waiting.append(find(np.frombuffer(numbers.as_buffer(), np.int32).astype(np.int64)))
                if sum(len(c) for _, c in waiting) >= FLUSH:
                    yield from flush()
        if waiting:
            yield from flush()

    return run


def _reaching(least: int, tries: int) -> Callable:
    """The phrases whose capped counts add up to ``least``, by the trie they belong to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            for part, codes, counts in zip(*(batch[c].to_pylist() for c in ("part", "codes", "counts"))):
                found.setdefault(part, []).append((np.frombuffer(codes, np.int64), np.frombuffer(counts, np.uint8)))
        for part in list(found):
            codes, counts = map(np.concatenate, zip(*found.pop(part)))
            order = np.argsort(codes, kind="stable")
            codes, first = np.unique(codes[order], return_index=True)
            enough = np.add.reduceat(counts[order].astype(np.int64), first) >= least
            yield pa.RecordBatch.from_arrays([pa.array(np.full(int(enough.sum()), part % tries, np.int32)), pa.array(codes[enough])], ["trie", "code"])

    return run


def _pairs(parts: int) -> Callable:
    def find(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))
        return numbers[at] % parts, numbers[at] << 32 | numbers[at + 1]

    return find


def _threes(folder: str, parts: int, tries: int) -> Callable:
    """Threes of words whose pairs are both frequent, coded as the first pair's place in its trie and the last word."""
    def find(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))
        codes, place = numbers[at] << 32 | numbers[at + 1], np.full(len(numbers) + 1, -1)
        for trie, own in _shares(numbers[at] % tries, tries):
            known = map_array(folder, "pairs", trie)
            if known is not None and len(known):
                near = np.minimum(np.searchsorted(known, codes[own]), len(known) - 1)
                place[at[own]] = np.where(known[near] == codes[own], near, -1)
        at = np.flatnonzero((place[:-1] >= 0) & (place[1:] >= 0))
        return numbers[at] % parts, place[at] << 32 | numbers[at + 2]

    return find


def place_children(parent: np.ndarray, digit: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """Bases at which the children of each node (edges sorted by ``parent``) take free slots, and the number of slots.

    Nodes with many children get slots of their own. The others try random bases, all at once and again until
    each has found free ones, those with more children first.
    """
    degree = np.bincount(parent, minlength=nodes)
    wide = np.flatnonzero(degree > 16)
    size = 1 + UNKNOWN * len(wide) + 3 * len(parent) + 4 * UNKNOWN
    base, free, claim = np.zeros(nodes, np.int64), np.ones(size, bool), np.full(size, -1)
    free[0] = False
    base[wide] = 1 + UNKNOWN * np.arange(len(wide))
    free[(base[parent] + digit)[degree[parent] > 16]] = False
    draw = np.random.default_rng(1)
    for low, high in ((9, 16), (5, 8), (3, 4), (1, 2)):
        edge = np.flatnonzero((degree[parent] >= low) & (degree[parent] <= high))
        while len(edge):
            start = np.flatnonzero(np.diff(parent[edge], prepend=-1))
            sizes = np.diff(np.append(start, len(edge)))
            tried = draw.integers(1, size - UNKNOWN - 1, len(start))
            slot, owner = np.repeat(tried, sizes) + digit[edge], np.repeat(np.arange(len(start)), sizes)
            claim[slot] = owner
            fits = np.logical_and.reduceat(free[slot] & (claim[slot] == owner), start)
            base[parent[edge][start[fits]]] = tried[fits]
            settled = np.repeat(fits, sizes)
            free[slot[settled]] = False
            edge = edge[~settled]
    return base, size


def build_trie(pairs: np.ndarray, threes: np.ndarray, digits: int) -> dict[str, np.ndarray]:
    """A double array over the bytes of the words' numbers, and the states that accept each pair and each three.

    ``pairs`` holds two numbers in each code, ``threes`` a place in ``pairs`` and a number; both are sorted.
    """
    bits = 8 * digits
    parents, bytes_, nodes, node = [], [], 1, np.zeros(len(pairs), np.int64)
    keys = (pairs >> 32) << bits | pairs & 0xFFFFFFFF

    def grow(prefix: np.ndarray, above: np.ndarray) -> np.ndarray:
        """Add a node for each different prefix below its node in ``above``."""
        nonlocal nodes
        fresh = np.diff(prefix, prepend=-1) != 0
        parents.append(above[fresh])
        bytes_.append(prefix[fresh] & 255)
        nodes += int(fresh.sum())
        return nodes - int(fresh.sum()) + np.cumsum(fresh) - 1

    for left in range(2 * bits - 8, -1, -8):
        node = grow(keys >> left, node)
    last = node[threes >> 32] if len(threes) else np.zeros(0, np.int64)
    for left in range(bits - 8, -1, -8):
        last = grow((threes >> 32) << (bits - left) | (threes & 0xFFFFFFFF) >> left, last)
    parent, digit = np.concatenate(parents), np.concatenate(bytes_)
    base, size = place_children(parent, digit, nodes)
    slot = np.concatenate([[0], base[parent] + digit])
    bases, checks = np.zeros(size, np.int32), np.full(size, -1, np.int32)
    bases[slot], checks[slot[1:]] = base, slot[parent]
    return {"base": bases, "check": checks, "pair-state": slot[node], "three-state": slot[last]}


def _build_tries(folder: str, digits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trie, (codes,) in _gathered(batches, "trie", ["code"]).items():
            threes = np.sort(codes[codes >= 0])  # a -1 stands for a trie that has pairs only
            for name, array in {**build_trie(map_array(folder, "pairs", trie), threes, digits), "threes": threes}.items():
                save_array(folder, name, trie, array)
            yield pa.RecordBatch.from_arrays([pa.array([trie], pa.int32())], ["trie"])

    return run


def accepted(numbers: np.ndarray, digits: int, at: np.ndarray, base: np.ndarray, check: np.ndarray) -> list[np.ndarray]:
    """Accepting states that the positions ``at`` of a text reach, after two words and after three."""
    shifts = np.arange(8 * digits - 8, -1, -8)
    bytes_ = np.where(numbers[:, None] >= 0, numbers[:, None] >> shifts & 255, UNKNOWN).ravel()
    bytes_ = np.concatenate([bytes_, np.full(3 * digits, UNKNOWN)])
    at, state, found = at * digits, np.zeros(len(at), np.int64), []
    for level in range(1, 3 * digits + 1):
        after = base[state] + bytes_[at]
        alive = check[after] == state
        at, state = at[alive] + 1, after[alive]
        if level >= 2 * digits and level % digits == 0:
            found.append(state)
    return found


def _count_states(folder: str, digits: int, tries: int) -> Callable:
    """How often each accepting state is reached, packed by trie."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, list[np.ndarray]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for trie, states in reached.items():
                counts = np.bincount(np.concatenate(states))
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([trie], pa.int32()), pa.array([seen.astype(np.int32).tobytes()], pa.binary()),
                                                  pa.array([counts[seen].tobytes()], pa.binary())], ["trie", "states", "counts"])
            reached.clear()

        for batch in batches:
            for row in batch["numbers"]:
                numbers = np.frombuffer(row.as_buffer(), np.int32).astype(np.int64)
                at = np.flatnonzero(numbers >= 0)
                for trie, own in _shares(numbers[at] % tries, tries):
                    base = map_array(folder, "base", trie)
                    if base is not None:
                        reached.setdefault(trie, []).extend(accepted(numbers, digits, at[own], base, map_array(folder, "check", trie)))
                if sum(len(s) for states in reached.values() for s in states) >= FLUSH:
                    yield from flush()
        yield from flush()

    return run


def _add_states(folder: str, vocabulary: Vocabulary) -> Callable:
    """The counted phrases of each trie as hashes of their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for trie, states, counts in zip(*(batch[c].to_pylist() for c in ("trie", "states", "counts"))):
                if trie not in totals:
                    totals[trie] = np.zeros(len(map_array(folder, "base", trie)), np.int64)
                totals[trie][np.frombuffer(states, np.int32)] += np.frombuffer(counts, np.int64)
        for trie, total in totals.items():
            pairs, threes = map_array(folder, "pairs", trie), map_array(folder, "threes", trie)
            of_three = pairs[threes >> 32]
            words = [vocabulary.hashes(np.concatenate([part(pairs), part(of_three)])) for part in (lambda c: c >> 32, lambda c: c & 0xFFFFFFFF)]
            last = pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(vocabulary.hashes(threes & 0xFFFFFFFF))])
            counts = total[np.concatenate([map_array(folder, "pair-state", trie), map_array(folder, "three-state", trie)])]
            yield pa.RecordBatch.from_arrays([*map(pa.array, words), last, pa.array(counts)], ["h1", "h2", "h3", "a"])

    return run


def count_phrases(texts: DataFrame, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """(``lang``, ``word``, ``hash``, ``n``) and (``h1``, ``h2``, ``h3``, ``a``): frequent words, and pairs and threes of them.

    ``texts`` has ``lang`` and ``text``. A row without ``word`` holds the number of all words of its language.
    """
    spark = texts.sparkSession
    folder = shared_folder(spark, "phrases")
    counted = map_texts(texts, _count_words, "lang string, word string, hash long, n long", size=TEXT_BYTES)
    words = stored(counted.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")).where(f"n >= {least} or word is null"), "phrase-words")
    vocabulary = Vocabulary(words.where("word is not null"), folder)
    encoded = stored(map_texts(texts, _encode(vocabulary), "numbers binary", size=TEXT_BYTES), "phrase-texts")

    total = words.where("word is null").agg(F.sum("n")).first()[0] or 0
    tries = 1 << (total // WORDS_PER_TRIE).bit_length()
    parts = tries * PARTS_PER_TRIE

    def candidates(find: Callable) -> DataFrame:
        seen = encoded.mapInArrow(_observed(find, parts), "part int, codes binary, counts binary").repartition(parts, "part")
        return seen.mapInArrow(_reaching(least, tries), "trie int, code long")

    def save_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trie, (codes,) in _gathered(batches, "trie", ["code"]).items():
            save_array(folder, "pairs", trie, np.sort(codes))
            yield pa.RecordBatch.from_arrays([pa.array([trie], pa.int32()), pa.array([-1])], ["trie", "code"])

    filled = stored(candidates(_pairs(parts)).repartition(tries, "trie").mapInArrow(save_pairs, "trie int, code long"), "phrase-pairs")
    threes = candidates(_threes(folder, parts, tries)).unionByName(filled)
    stored(threes.repartition(tries, "trie").mapInArrow(_build_tries(folder, vocabulary.digits), "trie int"), "phrase-tries")
    reached = encoded.mapInArrow(_count_states(folder, vocabulary.digits, tries), "trie int, states binary, counts binary")
    phrases = reached.repartition(tries, "trie").mapInArrow(_add_states(folder, vocabulary), "h1 long, h2 long, h3 long, a long")
    return words, stored(phrases, "phrases")


def _score(a: str, left: str, right: str) -> Column:
    """Millionths of ``a`` squared over the product of its parts, rounded down, in exact decimals."""
    a, left, right = (f"cast({c} as decimal(15, 0))" for c in (a, left, right))
    return F.expr(f"({a} * {a} * cast(1000000 as decimal(7, 0))) div ({left} * {right})")


def mine_collocations(docs: DataFrame, top: int = 2000, least: int = 10, covered_percent: int = 50) -> DataFrame:
    """Each language's ``top`` phrases of two or three words: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase occurs ``a`` times, at least ``least``; its score compares that with its two parts (``l`` and ``r``
    times) at the cut where it scores lowest. Pairs that lie in a phrase of three with at least ``covered_percent``
    of their count are left out. ``n`` is the number of words of the language.

    A-Z are lower-cased; phrases don't cross punctuation, line ends or texts. Rows without ``lang`` count as
    ``und``. Null texts are empty, repeated rows count each time, and other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words, phrases = count_phrases(texts, least)
    known = words.where("word is not null")
    pairs = phrases.where("h3 is null").select("h1", "h2", "a")
    threes = phrases.where("h3 is not null")

    def word(k: int) -> DataFrame:
        return known.select(F.col("hash").alias(f"h{k}"), F.col("word").alias(f"w{k}"), F.col("n").alias(f"n{k}"))

    inside = threes.select(F.explode(F.array(F.struct("h1", "h2"), F.struct(F.col("h2").alias("h1"), F.col("h3").alias("h2")))).alias("pair"), "a")
    longer = inside.groupBy("pair.h1", "pair.h2").agg(F.max("a").alias("longer"))
    open_pairs = pairs.join(longer, ["h1", "h2"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    twos = open_pairs.join(word(1), "h1").join(word(2), "h2").select(
        "h1", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", F.struct(_score("a", "n1", "n2").alias("score"), F.lit(1).alias("k"), F.col("n1").alias("l"), F.col("n2").alias("r")).alias("cut"))
    first, last = pairs.withColumnRenamed("a", "a12"), pairs.select(F.col("h1").alias("h2"), F.col("h2").alias("h3"), F.col("a").alias("a23"))
    parts = threes.join(first, ["h1", "h2"]).join(last, ["h2", "h3"]).join(word(1), "h1").join(word(2), "h2").join(word(3), "h3")
    cuts = [F.struct(_score("a", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
            for k, left, right in ((1, "n1", "a23"), (2, "a12", "n3"))]
    scored = twos.unionByName(parts.select("h1", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", F.least(*cuts).alias("cut")))
    named = scored.join(known.select(F.col("hash").alias("h1"), "lang"), "h1").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = words.where("word is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return mine_collocations(read_table(spark, folder, "documents"))
