"""Mixes the texts of several sources to target weights, in random order and without bias.

1. The words of a source's texts, laid end to end, are packed into blocks of equal length.
2. Each source's target gives the number of blocks it puts into the mix. Every one of them falls on
   an output shard at random, so the counts that shards get from the sources are multinomial draws
   with the targets as weights, while each source's total stays exact.
3. A source's slots are numbered through all shards. A pseudorandom permutation of its own turns each
   number into a block, and a new one starts when all blocks are used: none is used twice before all
   others were used once.
4. Slots and texts meet in a join on source and block number.

Everything follows from hashes of the rows, so reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.llm.storage import stored
from caisse.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
ROUNDS, CHUNK, STRETCHES = 16, 1 << 15, 4096


def cyclic_weights(*weights: float) -> Column:
    """Weights given to the sources in turn, in the order of their names."""
    return F.element_at(F.array(*map(F.lit, weights)), F.pmod("source_no", F.lit(len(weights))) + 1)


def source_targets(totals: DataFrame, weight: Column, most: int = 3) -> DataFrame:
    """``totals`` (``source``, ``source_size``) with ``source_no`` and ``target``, the words to take from the source.

    Targets are in proportion to ``weight`` (above 0; it may use ``source`` and ``source_no``) and add up to
    all words. None exceeds ``most`` times its source: what is over goes to the others by weight.
    The windows hold one row for each source.
    """
    named = totals.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    named = named.withColumn("_weight", weight.cast("double")).withColumn("_limit", most * F.col("source_size"))
    # Sources reach their limit in the order of limit to weight. With those before it at their limits, each
    # gives a level of words per weight; the highest is the one at which all targets add up.
    everyone = Window.partitionBy()
    earlier = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    words = F.sum("source_size").over(everyone) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0))
    weights = F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    levels = named.withColumn("_level", words / weights).withColumn("_level", F.max("_level").over(everyone))
    return levels.withColumn("target", F.least(F.col("_limit").cast("double"), F.col("_level") * F.col("_weight"))).drop("_weight", "_limit", "_level")


def shuffled(index: Column, size: Column, *key: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1 that ``key`` chooses.

    In each round the numbers are paired up by a random sum, and a hash of the pair tells whether it swaps.
    """
    def swap(at: Column, round_: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, round_), size) - at, size)
        return F.when(F.xxhash64(*key, round_, F.greatest(at, partner)) < 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def _with_begin(docs: DataFrame, keep: str) -> DataFrame:
    """Rows with ``begin``, the number of words before them in their source.

    Sums run within short stretches of a source first, so that a large source is no burden to one task.
    """
    placed = docs.withColumn("_stretch", F.pmod(F.xxhash64(keep), F.lit(STRETCHES)))
    sums = placed.groupBy("source_no", "_stretch").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source_no").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source_no", "_stretch", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("source_no", "_stretch").orderBy(keep, "size").rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.withColumn("_inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return inside.join(starts, ["source_no", "_stretch"]).withColumn("begin", F.col("_start") + F.col("_inside")).drop("_stretch", "_start", "_inside")


def _slots(sources: DataFrame, block_words: int, shard_blocks: int) -> DataFrame:
    """(``source_no``, ``block``, ``shard``, ``place``) for every block of the mix."""
    spark = sources.sparkSession
    blocks = F.ceil(F.col("source_size") / block_words)
    counted = sources.where("source_size > 0").select("source_no", blocks.alias("blocks"), F.round(F.col("target") / F.col("source_size") * blocks).cast("long").alias("slots"))
    counted = counted.withColumn("shards", F.greatest(F.lit(1), F.round(F.sum("slots").over(Window.partitionBy()) / shard_blocks).cast("long"))).where("slots > 0")
    chunks = counted.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {CHUNK}"))))
    chunks = chunks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source_no", "chunk")
    first = F.col("chunk") * CHUNK
    numbered = chunks.withColumn("slot", F.explode(F.sequence(first, F.least(first + CHUNK, "slots") - 1)))
    draw = F.xxhash64("source_no", "slot")
    return numbered.select("source_no", shuffled(F.pmod("slot", "blocks"), F.col("blocks"), F.col("source_no"), F.expr("slot div blocks")).alias("block"),
                           F.pmod(draw, "shards").alias("shard"), F.xxhash64(draw).alias("place"))


def measure(docs: DataFrame, keep: str = "doc_id") -> DataFrame:
    """The texts with their number of words as ``size``; null texts have none."""
    return docs.select(F.col(keep), "source", "text", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def lay_out(measured: DataFrame, weight: Column, most: int = 3, keep: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The rows with their place in their source and the source's numbers, and the table of sources."""
    sources = stored(source_targets(measured.groupBy("source").agg(F.sum("size").alias("source_size")), weight, most), "mix-sources")
    named = sources.withColumnRenamed("source", "_source")
    return _with_begin(measured.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), keep), sources


def mix_sources(laid: DataFrame, sources: DataFrame, block_words: int = 64, shard_blocks: int = 1 << 16) -> DataFrame:
    """The mix as pieces of texts: ``words`` words from number ``first`` (from 1) of a row, at ``offset`` in a block.

    ``shard`` and ``place`` say where the block goes: the blocks of a shard are in the order of ``place``. All
    columns of ``laid`` are kept. Rows without words have no pieces.
    """
    numbers = F.sequence(F.expr(f"begin div {block_words}"), F.expr(f"(begin + size - 1) div {block_words}"))
    pieces = laid.where("size > 0").withColumn("block", F.explode(numbers))
    start = F.greatest("begin", F.col("block") * block_words)
    cut = pieces.withColumns({"first": start - F.col("begin") + 1, "offset": start - F.col("block") * block_words,
                              "words": F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block_words) - start})
    # Both sides grow with the corpus, so neither may be broadcast, however well its file compresses.
    return cut.join(_slots(sources, block_words, shard_blocks).hint("merge"), ["source_no", "block"])


def mixed_texts(docs: DataFrame, weight: Column, most: int = 3, keep: str = "doc_id", block_words: int = 64, shard_blocks: int = 1 << 16) -> DataFrame:
    """The mixed corpus: ``shard``, ``place``, ``source`` and ``text`` of each block, its words joined by spaces.

    ``weight`` sets the targets, see ``source_targets``. Rows without a source are a source of their own, null
    texts are empty, repeated rows count each time, and other columns are ignored. Without words there are no blocks.
    """
    mixed = mix_sources(*lay_out(measure(docs, keep), weight, most, keep), block_words, shard_blocks)
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.col("first").cast("int"), F.col("words").cast("int"))
    pieces = F.array_sort(F.collect_list(F.struct("offset", F.array_join(words, " ").alias("piece"))))
    return mixed.groupBy("shard", "place", "source").agg(F.array_join(pieces["piece"], " ").alias("text"))


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents takes from each, with the sources weighing 5, 2 and 1 in turn."""
    measured = stored(measure(read_table(spark, folder, "documents")).drop("text"), "mix-sizes")
    laid, sources = lay_out(measured, cyclic_weights(5, 2, 1))
    taken = mix_sources(laid, sources).groupBy("source_no", "begin").agg(F.sum("words").alias("taken"))
    found = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
    return laid.join(taken.hint("merge"), ["source_no", "begin"], "left").select("doc_id", "size", "source_size", "target", found.alias("taken"))
