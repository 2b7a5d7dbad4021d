"""Links documents whose word shingles overlap, and finds the groups that the links form.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold. The join is
exact, and never compares all pairs of a group:

1. Texts with equal sets form one class, and only classes go on.
2. Linked sets share at least one of their rarest shingles, so only those are listed by shingle.
3. Members of a list are compared with one of them, chosen anew for each list among those that share
   most with others. This joins most of a family of near copies to one group within a few rounds.
   Sets that share too few listed shingles to link with any other are left out from then on.
4. A token-group matrix holds the union of each group's listed shingles. A class is compared with
   the members of another group only if its overlap with that union allows a link.
5. Members of a large group are told by how they differ from the shingles that most of them have. A
   class that differs too much to link with the nearest member can only link with those that share
   some of its differences, so a changed copy that just misses its family is not compared with all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.llm.components import connected_components
from caisse.llm.storage import stored
from caisse.llm.words import Block, map_texts, mix, sorted_sets, text_blocks
from caisse.sources.tables import read_table

SKETCH_PARTS, PART_BITS = 64, 14
FILTER_BITS, BUCKET = 26, 32_768
FEW = 8  # a class is compared with each member of groups up to this size


def _classes(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each text's whole set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets))])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - PART_BITS - 6)).astype(np.int64)


def _describe(docs: DataFrame, keep: str, width: int) -> DataFrame:
    """A row for each text (``size`` and ``class`` of its set), and each task's shingle counts in parts of a fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_PARTS << PART_BITS, np.int64)
        names = ["kept", "size", "class", "part", "counts"]
        kind = None
        for batch in batches:
            for row, data, offsets in text_blocks(batch):
                sets, first = sorted_sets(*Block(data, offsets).shingles(width))
                counts += np.bincount(_slots(sets), minlength=len(counts))
                kept = batch["kept"].slice(row, len(first) - 1)
                kind = kept.type
                yield pa.RecordBatch.from_arrays([kept, pa.array(np.diff(first)), pa.array(_classes(sets, first)),
                                                  pa.nulls(len(kept), pa.int32()), pa.nulls(len(kept), pa.binary())], names)
        if kind is not None:
            parts = [p.astype(np.int64).tobytes() for p in np.split(counts, SKETCH_PARTS)]
            none = [pa.nulls(SKETCH_PARTS, t) for t in (kind, pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays([*none, pa.array(np.arange(SKETCH_PARTS, dtype=np.int32)), pa.array(parts, pa.binary())], names)

    rows = docs.select(F.col(keep).alias("kept"), "text")
    return rows.mapInArrow(run, f"kept {docs.schema[keep].dataType.simpleString()}, size long, class long, part int, counts binary")


def _shingle_counts(described: DataFrame) -> np.ndarray:
    """How often the shingles of each slot occur in all texts: a table of fixed size."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"])

    parts = described.where("part is not null").select("part", "counts").repartition(SKETCH_PARTS, "part").mapInArrow(add, "part int, counts binary")
    total = np.zeros((SKETCH_PARTS, 1 << PART_BITS), np.int64)
    for row in parts.collect():
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def _listed(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """(``token``, ``class``, ``size``) for the rarest shingles of each set, one of which every linked set shares.

    Any fixed order of shingles gives the same links; rare ones first keep the lists short.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _row, data, offsets in text_blocks(batch):
                sets, first = sorted_sets(*Block(data, offsets).shingles(width))
                sizes, classes = np.diff(first), _classes(sets, first)
                fresh = np.array([s > 0 and c not in seen and not seen.add(c) for s, c in zip(sizes.tolist(), classes.tolist())], bool)
                text = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((counts[_slots(sets)], text))
                place = np.arange(len(sets)) - np.repeat(first[:-1], sizes)
                chosen = (place < np.repeat(sizes - -(-percent * sizes // 100) + 1, sizes)) & np.repeat(fresh, sizes)
                text = text[chosen]
                yield pa.RecordBatch.from_arrays([pa.array(sets[order][chosen].view(np.int64)), pa.array(classes[text]), pa.array(sizes[text])],
                                                 ["token", "class", "size"])

    return docs.select("text").mapInArrow(run, "token long, class long, size long")


def _sets_of(docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """(``class``, ``tokens``): the whole shingle sets of the given classes, and of a few others, once each.

    A bit table of fixed size tells which texts may be wanted, so that texts need no shuffle.
    """
    slot = F.shiftrightunsigned("class", 64 - FILTER_BITS) + 1
    parts = classes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros(((1 << FILTER_BITS) // BUCKET + 1, BUCKET // 8), np.uint8)
    for row in parts.collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    table = table[1:].ravel()  # buckets are counted from 1

    seen: set[int] = set()  # each task has its own

    def collect(_rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch | None:
        sets, first = sorted_sets(*Block(data, offsets).shingles(width))
        classes, sizes = _classes(sets, first), np.diff(first)
        at = (classes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        wanted = (table[at >> 3] >> (at & 7) & 1).astype(bool) & (sizes > 0)
        wanted[wanted] = [c not in seen and not seen.add(c) for c in classes[wanted].tolist()]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes[wanted])]).astype(np.int32)), pa.array(sets[np.repeat(wanted, sizes)].view(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(classes[wanted]), lists], ["class", "tokens"])

    return map_texts(docs.select("text"), collect, "class long, tokens array<long>").dropDuplicates(["class"])


def _can_link(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _needed(a: Column, b: Column, percent: int) -> Column:
    """How many listed shingles sets of these sizes share at least, if they link."""
    return F.ceil(percent * (a + b) / (100 + percent) - 1e-6) - F.ceil(percent * F.greatest(a, b) / 100 - 1e-6) + 1


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough. Sets are compared where ``b`` is, so ``a`` may be in many pairs."""
    left = sets.select(F.col("class").alias("a"), F.col("tokens").alias("left"))
    right = sets.select(F.col("class").alias("b"), F.col("tokens").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * (F.size("left") + F.size("right") - both)).select("a", "b")


def _verified(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    pairs = stored(pairs, "similar-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class"))
    return _similar(pairs, stored(_sets_of(docs, wanted, width), "similar-tokens"), percent)


def _fewest(size: Column, low: Column, high: Column, percent: int) -> Column:
    """How many listed shingles a set of this size shares at least with a linked one of ``low`` to ``high`` shingles.

    The least is needed at one end of that range, or at the farthest size that can link.
    """
    low = F.greatest(low, F.ceil(percent * size / 100))
    high = F.least(high, F.floor(100 * size / percent))
    return F.when(low <= high, F.least(_needed(size, low, percent), _needed(size, high, percent)) - 1)


def _grouped(lists: DataFrame, links: DataFrame | None, percent: int) -> DataFrame:
    """The lists with each class's group and ``open``, the number of its lists that hold other groups.

    Lists of one group are left out. So are classes from lists where they share too few shingles
    with others to link with a set of any size in that list, such as strongly changed copies.
    """
    if links is None:
        joined = lists.withColumn("group", F.col("class"))
    else:
        groups = connected_components(links).select(F.col("node").alias("class"), F.col("component").alias("group"))
        joined = lists.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    ends = Window.partitionBy("token")
    ends_of = {"_more": F.min("group").over(ends) < F.max("group").over(ends), "_low": F.min("size").over(ends), "_high": F.max("size").over(ends)}
    shared = joined.withColumns(ends_of).where("_more").withColumn("open", F.count("*").over(Window.partitionBy("class")))
    able = F.col("open") >= _fewest(F.col("size"), F.col("_low"), F.col("_high"), percent)
    return shared.where(able).select("token", "class", "size", "group", "open")


def _star_pairs(lists: DataFrame, round_: int, percent: int, partners: int = 4) -> DataFrame:
    """Each class with the ``partners`` that most of its lists have chosen, if they are in other groups and may link.

    Lists choose members that share many shingles with others: the least changed copies of a
    family link with most of it.
    """
    chance = 1 + F.pmod(F.xxhash64("class", "token", F.lit(round_)), F.lit(1_000)) / 1_000
    chosen = lists.groupBy("token").agg(F.max_by(F.struct("class", "size", "group"), F.struct(F.col("open") * chance, "class")).alias("other"))
    met = lists.join(chosen, "token").where((F.col("group") != F.col("other.group")) & _can_link(F.col("size"), F.col("other.size"), percent))
    counted = met.groupBy("class", F.col("other.class").alias("other")).count()
    best = F.row_number().over(Window.partitionBy("class").orderBy(F.desc("count"), "other"))
    pairs = counted.withColumn("_best", best).where(F.col("_best") <= partners).select("class", "other")
    others = lists.select("token", F.col("class").alias("other"), F.col("size").alias("other_size"))
    shared = lists.join(pairs, "class").join(others, ["token", "other"]).groupBy("class", "other", "size", "other_size").count()
    able = shared.where(F.col("count") >= _needed(F.col("size"), F.col("other_size"), percent))
    return able.select(F.col("other").alias("a"), F.col("class").alias("b"))


def _open_groups(members: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Each class with the ``other`` groups that it may link with, found by way of the token-group matrix."""
    spans = members.groupBy("group").agg(F.count("*").alias("members"), F.min("size").alias("low"), F.max("size").alias("high"))
    ranked = lists.join(spans.select("group", F.struct("members", "group").alias("rank")), "group")
    matrix = ranked.select("token", F.col("group").alias("other"), F.col("rank").alias("other_rank")).distinct()
    # Members of the smaller group are the queries, so that a large group is opened and never asked about.
    overlap = ranked.join(matrix, "token").where("rank < other_rank").groupBy("class", "size", "other").agg(F.count("*").alias("overlap"))
    opened = overlap.join(spans.withColumnRenamed("group", "other"), "other")
    return opened.where(F.col("overlap") >= _fewest(F.col("size"), F.col("low"), F.col("high"), percent)).select("class", "size", "other", "overlap", "members")


def _member_pairs(opened: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Each class with all members of the groups that it may link with."""
    members = members.select(F.col("group").alias("other"), F.col("class").alias("member"), F.col("size").alias("member_size"), F.col("open").alias("member_open"))
    enough = F.least("overlap", "member_open") >= _needed(F.col("size"), F.col("member_size"), percent)
    pairs = opened.join(members, "other").where(_can_link(F.col("size"), F.col("member_size"), percent) & enough)
    return pairs.select(F.col("class").alias("a"), F.col("member").alias("b"))


def _changes(asked: DataFrame, inside: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How classes that ask about a group, and its members, differ from the shingles that most members have.

    ``changed`` holds the added shingles before the missing ones, which are less rare. ``far`` is
    (100 + percent) * (number of changes) - (100 - percent) * (size of the set).
    """
    tokens = inside.join(sets, "class").select("other", "members", F.explode("tokens").alias("token"))
    most = tokens.groupBy("other", "members", "token").count().where(2 * F.col("count") > F.col("members"))
    common = most.groupBy("other").agg(F.array_sort(F.collect_list("token")).alias("common"))
    rows = asked.select("class", "other", F.lit(True).alias("asks")).unionByName(inside.select("class", "other", F.lit(False).alias("asks")))
    joined = rows.join(common, "other", "left").join(sets, "class").withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
    changed = joined.withColumn("changed", F.concat(F.array_except("tokens", "common"), F.array_except("common", "tokens")))
    return changed.select("class", "other", "asks", "changed", ((100 + percent) * F.size("changed") - (100 - percent) * F.size("tokens")).alias("far"))


def _changed_alike(changes: DataFrame, percent: int) -> DataFrame:
    """Pairs of a class and a member of a group that it asks about: enough to find a link if it has any there.

    Two sets link if (100 + percent) * (shingles that only one has) <= (100 - percent) * (sum of sizes),
    which is the same as 2 * (100 + percent) * (changes that they share) >= (sum of both ``far``). If that
    sum is not above 0 for some member, the class links with the nearest one. Otherwise they share
    changes, and the first of these has enough others behind it in both.
    """
    def listed(rows: DataFrame, name: str) -> DataFrame:
        tokens = rows.select("other", "nearest", F.col("class").alias(name), F.col("far").alias(f"{name}_far"), F.size("changed").alias("all"), F.posexplode("changed").alias("at", "token"))
        return tokens.withColumn(f"{name}_share", 2 * (100 + percent) * (F.col("all") - F.col("at"))).drop("all", "at")

    nearest = changes.where("not asks").groupBy("other").agg(F.min(F.struct("far", "class")).alias("nearest"))
    changes = changes.join(nearest, "other")
    sure = F.col("far") + F.col("nearest.far") <= 0
    members = listed(changes.where("not asks"), "a").where("a_share > a_far - nearest.far").drop("nearest")
    asking = listed(changes.where(F.col("asks") & ~sure), "b").drop("nearest")
    pairs = asking.join(members, ["other", "token"]).where("least(a_share, b_share) >= a_far + b_far").select("a", "b").distinct()
    return pairs.unionByName(changes.where(F.col("asks") & sure).select(F.col("nearest.class").alias("a"), F.col("class").alias("b")))


def _group_links(docs: DataFrame, lists: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between different groups, at least one for each class and group that have any."""
    members = lists.select("group", "class", "size", "open").distinct()
    opened = stored(_open_groups(members, lists, percent), "similar-opened")
    pairs = stored(_member_pairs(opened.where(F.col("members") <= FEW), members, percent), "similar-pairs")
    asked = opened.where(F.col("members") > FEW)
    inside = members.select("class", F.col("group").alias("other")).join(asked.select("other", "members").distinct(), "other")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).unionByName(asked.select("class")).unionByName(inside.select("class"))
    sets = stored(_sets_of(docs, wanted, width), "similar-tokens")
    changes = stored(_changes(asked, inside, sets, percent), "similar-changes")
    return _similar(pairs.unionByName(stored(_changed_alike(changes, percent), "similar-alike")), sets, percent)


def link_similar(docs: DataFrame, keep: str = "doc_id", width: int = 5, percent: int = 80, rounds: int = 2) -> DataFrame:
    """``keep``, ``n_shingles`` and ``component_id``, the smallest ``keep`` that links lead to, for every row.

    Shingles are ``width`` lower-cased words in a row, or the whole text if it has fewer. Texts
    without words link with nothing, nor do rows without a ``keep``; repeated rows are alike.
    More ``rounds`` leave fewer pairs to the group matrix and change no result. Classes and
    shingles are told apart by 64-bit hashes.
    """
    described = stored(_describe(docs, keep, width), "similar-sets")
    counts = _shingle_counts(described)
    ends = Window.partitionBy("token")
    lists = _listed(docs, counts, width, percent).repartition("token").distinct()
    lists = lists.withColumn("_more", F.min("class").over(ends) < F.max("class").over(ends)).where("_more").drop("_more")
    lists = stored(lists, "similar-lists")

    links = None
    for round_ in range(rounds + 1):
        left = stored(_grouped(lists, links, percent), "similar-groups")
        found = _verified(docs, _star_pairs(left, round_, percent), width, percent) if round_ < rounds else _group_links(docs, left, width, percent)
        found = stored(found, "similar-links")
        links = found if links is None else links.unionByName(found)

    rows = described.where("part is null")
    groups = connected_components(links)
    joined = rows.join(groups, F.col("class") == F.col("node"), "left").withColumn("group", F.coalesce("component", "class"))
    linked = F.col("kept").isNotNull() & (F.col("size") > 0)
    smallest = joined.where(linked).groupBy("group").agg(F.min("kept").alias("smallest"))
    return joined.join(smallest, "group", "left").select(
        F.col("kept").alias(keep), F.col("size").alias("n_shingles"), F.when(linked, F.col("smallest")).otherwise(F.col("kept")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, keep: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar texts: the one with the smallest ``keep``.

    Of repeated rows with one ``keep``, one stays. Rows without a ``keep`` all stay.
    """
    first = link_similar(docs, keep, width, percent).where(F.col(keep) == F.col("component_id")).select(keep).distinct()
    kept = docs.where(F.col(keep).isNotNull()).join(first, keep, "left_semi").dropDuplicates([keep])
    return kept.unionByName(docs.where(F.col(keep).isNull())).select(docs.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the group of similar documents that it belongs to."""
    return link_similar(read_table(spark, folder, "documents"))
