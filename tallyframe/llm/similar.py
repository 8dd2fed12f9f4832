"""Exact Jaccard join of the word n-gram sets of documents.

Two documents link when their sets of distinct n-word shingles have a Jaccard
similarity of at least ``percent`` hundredths. The result is each document's
component and its number of links, not the links themselves, so a group of
copies costs one row for each copy.

How it works:

1. Equal sets are merged first; copies cost nothing after that.
2. Each set is a list of hashes in ascending order. The lists are indexed by
   *position blocks*: the hash range is cut into more blocks than two linked
   sets can differ in, so linked sets agree in a whole block. Sets with no
   equal block are skipped without looking at their shingles. Linked sets even
   agree in several blocks, so each set leaves out as many of its most frequent
   ones as it can spare. These are mostly blocks that hold nothing but a
   passage which many documents share.
3. Sets that share blocks, directly or through others, form a family. A
   family is compared inside tasks; a large one is dealt into chunks, one task
   for each pair of chunks.
4. Within a task the overlaps of a set with all others are derived from those
   of the most similar set done so far: only the shingles in which the two
   differ are looked up.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import textscan
from tallyframe.llm.components import connected_components
from tallyframe.llm.tasks import by_group, map_batches, split_by_ids, store
from tallyframe.sources.readers import read_table

#: Bounds of one chunk of a family: sets, and shingles of all its sets.
CHUNK_SETS, CHUNK_SHINGLES = 2000, 3_000_000

#: Low bits of a block key: the bin, and above it the number of blocks the set can spare.
BIN_BITS, KEY_BITS = 1, 6

#: From this many sets on, keys count as equally frequent.
FREQUENT = 20_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct shingle hashes of each text, and the text of each.

    A text of fewer than ``n`` words, but not none, has one shingle: all of it.
    """
    data = textscan.lower(data)
    starts, ends, first = textscan.words(data, offsets, textscan.NOT_SPACE)
    tokens = textscan.span_hashes(textscan.prefix_sums(data), starts, ends)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    grams = textscan.window_hashes(tokens, n)
    whole = text[:len(grams)] == text[n - 1:]
    grams, owner = grams[whole], text[:len(grams)][whole]
    few = np.flatnonzero((count > 0) & (count < n))
    if len(few):
        short = [textscan.window_hashes(tokens[first[i]:first[i + 1]], int(count[i]))[0] for i in few]
        grams, owner = np.r_[grams, np.array(short, np.uint64)], np.r_[owner, few]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.r_[True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])][:len(grams)]
    return grams[new], owner[new]


def _binary_lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Runs of 64-bit numbers as one binary value each."""
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32) * 8
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _contents(grams: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for the whole set of each text, and its size; equal sets have equal numbers."""
    size = np.bincount(owner, minlength=texts)
    sums = np.r_[np.uint64(0), np.cumsum(textscan.mix(grams))]
    edge = np.r_[0, np.cumsum(size)]
    return textscan.mix(sums[edge[1:]] - sums[edge[:-1]] + size.astype(np.uint64)).view(np.int64), size


def _measure_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in textscan.pieces(batch.column(1)):
                content, size = _contents(*shingle_sets(data, offsets, n), len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(size)), pa.array(size), pa.array(content)], ["id", "size", "content"])
    return run


def _chosen_sets(n: int):
    """The sets themselves, for documents that have a candidate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in textscan.pieces(batch.column(0)):
                grams, owner = shingle_sets(data, offsets, n)
                content, size = _contents(grams, owner, len(offsets) - 1)
                rest = batch.slice(row, len(size))
                # Of rows that share an id, only the one with the wanted set counts.
                shingles = _binary_lists(grams, size)
                out = pa.RecordBatch.from_arrays(rest.columns[1:] + [shingles], rest.schema.names[1:] + ["shingles"])
                yield out.filter(pa.array(content == rest.column("content").to_numpy()))
    return run


def position_blocks(grams: np.ndarray, owner: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the position blocks of each set: key, with the low bits of ``KEY_BITS``, and set.

    Sizes are binned so that linked sets lie in the same or neighbouring bins;
    a set gets the blocks of its own bin and of the one below, where the
    partner is the smaller set. In a bin, linked sets differ in at most
    ``differences`` blocks; a set can spare the rest of its blocks but one.
    """
    share = percent / 100
    level = np.floor(np.log(np.maximum(size, 1)) / -math.log(share) + 1e-9).astype(np.int64)
    keys, sets = [], []

    def add(key: np.ndarray, of: np.ndarray, below: int, spare: np.ndarray | int) -> None:
        low = below + (np.minimum(spare, (1 << (KEY_BITS - BIN_BITS)) - 1) << BIN_BITS)
        keys.append((textscan.mix(key) >> np.uint64(KEY_BITS) << np.uint64(KEY_BITS)) + np.asarray(low, np.uint64))
        sets.append(of)

    for below in (0, 1):
        bins = level - below
        largest = (1 / share) ** (bins + 1.0)
        differences = np.floor((1 - share) / (1 + share) * (largest + largest / share) + 1e-6).astype(np.int64)
        blocks = (differences + 6 + differences // 4).astype(np.uint64)
        block = ((grams >> np.uint64(32)) * blocks[owner]) >> np.uint64(32)
        begin = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (owner[1:] != owner[:-1])][:len(grams)])
        if not len(begin):
            continue
        of = owner[begin]
        key = np.add.reduceat(textscan.mix(grams), begin) + textscan.mix(block[begin] + np.uint64(1 << 32))
        filled = np.bincount(of, minlength=len(size))
        add(key + textscan.mix(bins[of].astype(np.uint64) + np.uint64(1 << 40)), of, below,
            np.maximum(filled - differences - 1, 0)[of])
        # With more filled blocks than differences, one of them is equal in every
        # linked set. The rare other sets also meet each other under one key.
        sparse = np.flatnonzero((size > 0) & (filled <= differences))
        add(bins[sparse].astype(np.uint64) + np.uint64(1 << 41), sparse, below, 0)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(sets)


def _index_blocks(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in textscan.pieces(batch.column(0)):
                grams, owner = shingle_sets(data, offsets, n)
                content, size = _contents(grams, owner, len(offsets) - 1)
                once = np.zeros(len(size), bool)
                once[np.unique(content, return_index=True)[1]] = True
                keep = once[owner]
                key, of = position_blocks(grams[keep], owner[keep], np.where(once, size, 0), percent)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(content[of])],
                                                 ["key", "content"])
    return run


def _run_lengths(values: np.ndarray) -> np.ndarray:
    """For each value, the length of the run of equal values that it is in."""
    begin = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])
    length = np.diff(np.r_[begin, len(values)])
    return np.repeat(length, length)


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key belongs to several sets, with the number of sets up to ``FREQUENT``.

    The input is sorted by key. The rows of the last key are held back until
    its number of sets is known, or known to be ``FREQUENT``; rows of frequent
    keys may repeat.
    """
    key = content = np.zeros(0, np.int64)
    frequent = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            key, content = np.r_[key, batch.column(0).to_numpy()], np.r_[content, batch.column(1).to_numpy()]
        if not len(key):
            continue
        block = key >> KEY_BITS
        last = block[-1] if batch is not None else None
        some = np.flatnonzero((_run_lengths(block) > 1) | (block == last) | (block == frequent))
        # Each set once under each key.
        order = some[np.lexsort((content[some], key[some]))]
        new = np.r_[True, (key[order][1:] != key[order][:-1]) | (content[order][1:] != content[order][:-1])][:len(order)]
        order = order[new]
        key, content, block = key[order], content[order], block[order]
        sets = np.where(block == frequent, FREQUENT, np.minimum(_run_lengths(block), FREQUENT))
        held = (block == last) & (sets < FREQUENT)
        if last is not None:
            frequent = None if held.any() else last
        out = ~held & (sets > 1)
        yield pa.RecordBatch.from_arrays([pa.array(key[out]), pa.array(content[out]), pa.array(sets[out])],
                                         ["key", "content", "sets"])
        key, content = key[held], content[held]


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each set to the first one under the same key; the input is sorted by key."""
    last_key = last_first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, content = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        begin = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        first = content[begin]
        if key[0] == last_key:
            first[0] = last_first
        last_key, last_first = key[-1], first[-1]
        first = np.repeat(first, np.diff(np.r_[begin, len(key)]))
        pairs = np.unique(np.stack([content, first], 1)[content != first], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def compare_sets(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray, within: bool, percent: int):
    """Components and numbers of links among ``sets`` (ascending distinct hashes).

    Unless ``within``, only pairs on different sides count.
    Returns the index of a set that stands for each set's component, and the
    links of each set, where a link to a set with copies counts for each copy.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, token, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of one set only is in no overlap.
    shared = df[token] > 1
    token, owner = token[shared], owner[shared]
    ids = np.split(token, np.searchsorted(owner, np.arange(1, len(sets))))
    order = np.argsort(token, kind="stable")
    posting, start = owner[order], np.searchsorted(token[order], np.arange(len(df) + 1))

    def count(tokens: np.ndarray) -> np.ndarray:
        """In how many of ``tokens`` each set has a part."""
        n = start[tokens + 1] - start[tokens]
        at = np.repeat(start[tokens] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(posting[at], minlength=len(sets))

    label, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    overlaps: list[np.ndarray] = []
    nearest, most = np.full(len(sets), -1), np.zeros(len(sets), np.int64)
    for i in range(len(sets)):
        if 2 * most[i] > len(ids[i]):
            near = nearest[i]
            overlap = (overlaps[near] + count(np.setdiff1d(ids[i], ids[near], assume_unique=True))
                       - count(np.setdiff1d(ids[near], ids[i], assume_unique=True)))
        else:
            overlap = count(ids[i])
        overlaps.append(overlap.astype(np.int32))
        closer = overlap > most
        nearest[closer], most[closer] = i, overlap[closer]
        linked = 100 * overlap >= percent * (size[i] + size - overlap)
        linked &= within | (side != side[i])
        linked[i] = False
        if linked.any():
            links[i] = copies[linked].sum()
            joined = np.unique(np.r_[label[linked], label[i]])
            label[np.isin(label, joined)] = joined[0]
    return label, links


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, "task", 1000):
            # Rows that repeat id and text bring the same set twice.
            pairs = np.stack([table["task"].to_numpy(), table["content"].to_numpy()], 1)
            table = table.take(np.sort(np.unique(pairs, axis=0, return_index=True)[1]))
            task, side, within = (table[c].to_numpy() for c in ("task", "side", "within"))
            content, copies = table["content"].to_numpy(), table["copies"].to_numpy()
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"].combine_chunks()]
            edge = np.flatnonzero(np.r_[True, task[1:] != task[:-1], True])
            root, links = content.copy(), np.zeros(len(content), np.int64)
            for a, b in zip(edge[:-1], edge[1:]):
                label, links[a:b] = compare_sets(sets[a:b], copies[a:b], side[a:b], within[a], percent)
                root[a:b] = content[a:b][label]
            yield pa.RecordBatch.from_arrays([pa.array(content), pa.array(root), pa.array(links)], ["a", "b", "links"])
    return run


def _needed_keys(index: DataFrame) -> DataFrame:
    """The keys that several sets have, without the most frequent ones that a set can spare.

    All sets rank keys alike. So of the keys that two linked sets have in
    common, neither leaves out the rarest.
    """
    block = F.shiftright("key", KEY_BITS)
    shared = map_batches(index.repartition(block).sortWithinPartitions("key"), _shared_keys,
                         "key long, content long, sets long")
    in_bin = Window.partitionBy("content", F.col("key").bitwiseAND((1 << BIN_BITS) - 1)).orderBy(F.desc("sets"), block)
    spare = F.shiftright(F.col("key").bitwiseAND((1 << KEY_BITS) - 1), BIN_BITS)
    return shared.withColumn("rank", F.dense_rank().over(in_bin)).where(F.col("rank") > spare).select(
        block.alias("key"), "content")


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                      percent: int = 80, chunk_sets: int = CHUNK_SETS) -> DataFrame:
    """Component and number of links of each document.

    Words are runs without ASCII white space, A-Z lower-cased. Returns one row
    for each input row: ``id``, ``n_shingles`` (size of its set),
    ``component`` (smallest id reachable over links, its own included) and
    ``n_links``. ``percent`` is the least Jaccard similarity of linked sets in
    hundredths, 50 to 99.

    A null or blank text has an empty set and links with nothing, not even
    another empty set. Rows with the same id are separate documents. A null id
    is never the smallest, unless a component has no other. Families of more
    than ``chunk_sets`` distinct sets are compared chunk by chunk; the result
    does not depend on it.
    """
    if not 50 <= percent <= 99:
        raise ValueError("percent must lie between 50 and 99")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    members = store(map_batches(texts, _measure_sets(n), "id long, size long, content long"), "similar-documents")
    contents = (members.where("size > 0").groupBy("content")
                .agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    index = map_batches(texts.select("text"), _index_blocks(n, percent), "key long, content long")
    met = map_batches(_needed_keys(index).repartition("key").sortWithinPartitions("key"), _meet, "a long, b long")
    family = connected_components(met).select(F.col("node").alias("content"), F.col("component").alias("family"))

    chosen = contents.join(family, "content")
    bounds = members.select("content", "size").where("size > 0").distinct().join(family, "content").groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / chunk_sets), F.ceil(F.sum("size") / CHUNK_SHINGLES)).cast("int").alias("chunks"))
    chosen = chosen.join(bounds, "family").select(
        "first", "content", "copies", "family", "chunks", F.pmod(F.xxhash64("content"), "chunks").cast("int").alias("chunk"))
    candidates, _ = split_by_ids(texts, "id", chosen.select(F.col("first").alias("id")))
    sets = map_batches(
        candidates.join(chosen, F.col("id").eqNullSafe(F.col("first")))
        .select("text", "content", "copies", "family", "chunks", "chunk"), _chosen_sets(n),
        "content long, copies long, family long, chunks int, chunk int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    tasks = sets.select("content", "copies", "family", "chunk", "shingles", other).select(
        F.xxhash64("family", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("task"),
        F.col("chunk").alias("side"), (F.col("chunk") == F.col("other")).alias("within"), "content", "copies", "shingles")
    compared = store(map_batches(tasks.repartition("task").sortWithinPartitions("task"), _compare(percent),
                                 "a long, b long, links long"), "similar-documents")

    component = connected_components(compared.select("a", "b"))
    links = compared.groupBy(F.col("a").alias("content")).agg(F.sum("links").alias("links"))
    placed = (contents.join(component.withColumnRenamed("node", "content"), "content", "left")
              .join(links, "content", "left")
              .select("content", "copies", "first", "links", F.coalesce("component", "content").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("first").alias("smallest"))
    placed = placed.join(smallest, "component").select(
        "content", "smallest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return members.join(placed, "content", "left").select(
        "id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("smallest", "id")).otherwise(F.col("id")).alias("component"),
        F.when(F.col("size") > 0, F.col("n_links")).otherwise(0).alias("n_links"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are 90% alike."""
    done = similar_documents(read_table(spark, base_dir, "documents"), n=3, percent=90)
    return done.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "n_links")
