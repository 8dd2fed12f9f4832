"""Mixing text sources to target weights.

The words of each source are packed into blocks of fixed length. The output is
a row of slots, cut into shards, and each slot takes one block:

1. A pseudorandom permutation deals the slots to the sources in proportion to
   their targets. The number of slots of each source in a shard is thus a
   multinomial draw, under the condition that the totals meet the targets.
2. The slots of a source are numbered, and a second permutation, one for each
   source and pass over it, maps numbers to blocks. A block is used again only
   after all others of its source.
3. Slots and blocks are joined by source and block number.

Nothing depends on partitions or on the time of the run: reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.tasks import store
from tallyframe.sources.readers import read_table

#: Rounds of the permutation.
ROUNDS = 24
#: A source's documents are numbered in parts, so that no source lies in one task:
#: at least this many, and more where they would hold more documents than that.
PARTS, PART_ROWS = 256, 20_000


def permuted(index: Column, size: Column, *keys: Column) -> Column:
    """Place of ``index`` in a pseudorandom order of 0 to ``size`` - 1.

    Swap-or-not shuffle: each round pairs every place with a partner and a
    hash of the pair decides whether the two swap. It works for any size and
    needs no table of the order.
    """
    def turn(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*keys, r, F.lit("key")), size) - x, size)
        swap = F.pmod(F.xxhash64(*keys, r, F.greatest(x, partner)), F.lit(2)) == 1
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), turn)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``target`` words and number of each source from its ``source_size``.

    Sources in the order of their names, null last, weigh ``weights`` in turn
    and share the total. A target stops at ``most`` times the source's size;
    the excess is shared again by weight until none is above. One row is
    needed for each source, and only these few rows are ordered.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    ranked = sizes.select("source", "source_size", number.alias("number")).withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), F.pmod("number", F.lit(len(weights))) + 1).cast("double"))
    # Filling up by ascending size to weight: a source is full if its limit is
    # below its share of what the smaller ones leave.
    limit = F.col("source_size") * most
    by_ratio = Window.orderBy(limit / F.col("weight"), "number")
    total = F.sum("source_size").over(Window.partitionBy())
    filled = F.coalesce(F.sum(limit).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    heavy = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.select("*", F.row_number().over(by_ratio).alias("rank"), ((total - filled) / heavy).alias("level"))
    level = level.withColumn("full", limit <= F.col("weight") * F.col("level"))
    open_level = F.min(F.when(~F.col("full"), F.struct("rank", "level"))).over(Window.partitionBy())["level"]
    return level.select("source", "number", "source_size", F.when(F.col("full"), limit.cast("double")).otherwise(
        F.col("weight") * open_level).alias("target"))


def pack_blocks(documents: DataFrame, sizes: DataFrame, block_words: int) -> DataFrame:
    """Documents with the ``pieces`` that they fill of their source's blocks.

    ``documents`` has ``id``, ``number`` (of the source), ``size`` and any
    other columns; ``sizes`` has at least the first three for the same rows.
    Documents lie in their source in an order given by a hash of the id. A
    piece has the ``block``, the ``start`` in the document and its ``words``;
    an empty document has none. ``begin`` is the document's place in the
    source, and ``nth`` tells equal rows apart.
    """
    parts = max(PARTS, -(-sizes.count() // PART_ROWS))
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
    before = sizes.groupBy("number", part).agg(F.sum("size").alias("words"))
    before = before.select("number", "part", (F.sum("words").over(
        Window.partitionBy("number").orderBy("part")) - F.col("words")).alias("before"))
    inside = Window.partitionBy("number", "part").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = documents.select("*", part).select("*", F.sum("size").over(inside).alias("end"), F.count("*").over(inside).alias("nth"))
    placed = placed.join(before, ["number", "part"]).withColumn("begin", F.col("before") + F.col("end") - F.col("size"))
    begin, end = F.col("begin"), F.col("begin") + F.col("size")
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(begin / block_words), F.floor((end - 1) / block_words)))

    def piece(block: Column) -> Column:
        start = F.greatest(begin, block * block_words)
        return F.struct(block.alias("block"), (start - begin).alias("start"),
                        (F.least(end, (block + 1) * block_words) - start).alias("words"))

    return placed.withColumn("pieces", F.transform(blocks, piece)).drop("part", "before", "end")


def draw_slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """One row for each output slot: ``shard, slot, number, block``."""
    blocks = F.ceil(F.col("source_size") / block_words)
    counted = targets.where("source_size > 0").select(
        "number", blocks.alias("blocks"), F.round(F.col("target") * blocks / F.col("source_size")).cast("long").alias("slots"))
    counted = counted.select("*", (F.sum("slots").over(Window.orderBy("number")) - F.col("slots")).alias("first"),
                             F.sum("slots").over(Window.partitionBy()).alias("all"))
    # Long ranges are made in pieces, spread over a set number of tasks: by size
    # alone, the few rows that stand for all slots would go to one.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = counted.where("slots > 0").withColumn("range", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / 4096)))).repartition(tasks, "number", "range")
    slots = ranges.withColumn("nth", F.explode(F.sequence(
        F.col("range") * 4096, F.least((F.col("range") + 1) * 4096, F.col("slots")) - 1)))
    slots = slots.withColumn("place", permuted(F.col("first") + F.col("nth"), F.col("all"), F.lit(seed)))
    again = F.floor(F.col("nth") / F.col("blocks"))
    return slots.select(
        F.floor(F.col("place") / shard_slots).alias("shard"), F.pmod("place", F.lit(shard_slots)).alias("slot"), "number",
        permuted(F.pmod("nth", "blocks"), F.col("blocks"), F.lit(seed), F.col("number"), again).alias("block"))


def plan_mix(documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
             block_words: int = 128, shard_slots: int = 8192, seed: int = 1, texts: bool = False) -> tuple[DataFrame, DataFrame]:
    """Documents with their pieces of blocks, and the slots of the mix.

    Words are runs without ASCII white space. The documents have ``id, source,
    size, number, source_size, target``, the columns of :func:`pack_blocks`,
    and ``text`` if ``texts`` is set. A null text has size 0 and is never
    taken; a null source is a source of its own. Rows that share an id are
    separate documents. The last block of a source may be short. No block is
    taken more than three times.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), F.col(text_col).alias("text"))
    sized = store(rows.drop("text"), "mixing")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumnRenamed("source", "of")
    numbered = lambda df: df.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = pack_blocks(numbered(rows if texts else sized), numbered(sized), block_words)
    return placed, draw_slots(targets, block_words, shard_slots, seed)


def mix_texts(documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
              block_words: int = 128, **settings) -> DataFrame:
    """The mix itself: ``shard, slot, source, ids, text``, one row for each slot.

    ``text`` has the words of the block, joined by spaces, and ``ids`` the
    documents they come from, in order. See :func:`plan_mix` for the rest.
    """
    placed, slots = plan_mix(documents, id_col, source_col, text_col, block_words, texts=True, **settings)
    # Filler words before the text stand for the words that earlier documents put
    # in its first block, so one pass over the text cuts it where the blocks end.
    filler = F.pmod("begin", F.lit(block_words)).cast("int")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    cuts = F.regexp_extract_all(F.concat(F.repeat(F.lit("x "), filler), words),
                                F.lit(rf"[^ ]++(?: [^ ]++){{0,{block_words - 1}}}+"), F.lit(0))

    def piece(text: Column, nth: Column) -> Column:
        block = F.floor(F.col("begin") / block_words) + nth
        return F.struct(block.alias("block"), F.greatest("begin", block * block_words).alias("at"),
                        F.when(nth == 0, F.substring(text, filler * 2 + 1, F.length(text))).otherwise(text).alias("text"))

    cut = placed.where("size > 0").select("id", "source", "number", F.transform(cuts, piece).alias("pieces"))
    blocks = cut.select("id", "source", "number", F.inline("pieces")).groupBy("number", "block").agg(
        F.first("source").alias("source"), F.sort_array(F.collect_list(F.struct("at", "id", "text"))).alias("pieces"))
    return slots.join(blocks, ["number", "block"]).select(
        "shard", "slot", "source", F.col("pieces.id").alias("ids"), F.array_join("pieces.text", " ").alias("text"))


def mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of each document, and the first shard that has some."""
    placed, slots = plan_mix(read_table(spark, base_dir, "documents"))
    used = slots.groupBy("number", "block").agg(F.count("*").alias("times"), F.min("shard").alias("shard"))
    document = ["id", "size", "number", "source_size", "target", "nth"]
    return (placed.select(*document, F.inline_outer("pieces")).join(used, ["number", "block"], "left").groupBy(*document)
            .agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken"), F.min("shard").alias("first_shard"))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "first_shard"))
