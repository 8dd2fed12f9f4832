"""Removal of benchmark passages from training text.

The word windows of all benchmark items form a hash set that every executor
holds. Texts are scanned once: each run of words is looked up by hash, and
each hit is verified word by word. A benchmark with more windows than fit the
bound is taken in parts, one scan for each, and the hits add up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import textscan
from tallyframe.llm.tasks import map_batches, store
from tallyframe.sources.readers import read_table

SPANS = "array<struct<start:long,end:long>>"


def _tokens(data: np.ndarray, offsets: np.ndarray):
    data = textscan.lower(data)
    starts, ends, first = textscan.words(data, offsets, textscan.LETTERS)
    return data, starts, ends, first, textscan.span_hashes(textscan.prefix_sums(data), starts, ends)


def _phrase(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(raw[a:b] for a, b in zip(starts.tolist(), ends.tolist()))


def _item_windows(size: int):
    """Each window of each item: item, number of words, hash and the words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in textscan.pieces(batch.column(1)):
                data, starts, ends, first, tokens = _tokens(data, offsets)
                raw, out = data.tobytes(), []
                for i in range(len(first) - 1):
                    n = min(size, int(first[i + 1] - first[i]))
                    if n:
                        hashes = textscan.window_hashes(tokens[first[i]:first[i + 1]], n).view(np.int64)
                        out += [(row + i, n, h, _phrase(raw, starts[k:k + n], ends[k:k + n]))
                                for k, h in enumerate(hashes, first[i])]
                rows, counts, hashes, phrases = zip(*out) if out else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(counts, pa.int32()),
                     pa.array(hashes, pa.int64()), pa.array(phrases, pa.binary())], ["item", "n", "hash", "phrase"])
    return run


def _scan(windows: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, dict[int, dict[bytes, list]]] = defaultdict(lambda: defaultdict(dict))
        for n, value, phrase, items in windows.value:
            known[n][value][phrase] = items
        sets = {n: np.sort(np.array(list(by_hash), np.int64)) for n, by_hash in known.items()}
        for batch in batches:
            for row, data, offsets in textscan.pieces(batch.column("text")):
                data, starts, ends, first, tokens = _tokens(data, offsets)
                raw = data.tobytes()
                hit, items = np.zeros(len(starts) + 1, np.int32), defaultdict(set)
                for n, hashes in sets.items():
                    found = textscan.window_hashes(tokens, n).view(np.int64)
                    at = np.searchsorted(hashes, found)
                    at[at == len(hashes)] = 0
                    for k in np.flatnonzero(hashes[at] == found).tolist():
                        text = int(np.searchsorted(first, k, "right")) - 1
                        phrase = _phrase(raw, starts[k:k + n], ends[k:k + n])
                        if k + n <= first[text + 1] and (of := known[n][int(found[k])].get(phrase)) is not None:
                            hit[k] += 1
                            hit[k + n] -= 1
                            items[text].update(of)
                hit = np.cumsum(hit[:-1]) > 0
                out: dict[str, list] = {"words": np.diff(first).tolist(), "hits": [], "items": [], "spans": []}
                before_spans = batch.column("spans").slice(row, len(first) - 1)
                before_items = batch.column("items").slice(row, len(first) - 1)
                for i in range(len(first) - 1):
                    a, b = first[i], first[i + 1]
                    if before_items[i].values is not None:
                        items[i].update(before_items[i].as_py())
                    for span in before_spans[i].as_py() or ():
                        hit[a:b] |= (starts[a:b] - offsets[i] >= span["start"]) & (ends[a:b] - offsets[i] <= span["end"])
                    own = np.flatnonzero(hit[a:b]) + a
                    edge = np.flatnonzero(np.diff(own) > 1)
                    runs = zip(own[np.r_[0, edge + 1]], own[np.r_[edge, len(own) - 1]]) if len(own) else ()
                    out["spans"].append([{"start": int(starts[s] - offsets[i]), "end": int(ends[e] - offsets[i])}
                                         for s, e in runs])
                    out["hits"].append(len(own))
                    out["items"].append(sorted(items[i]) if i in items else [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(first) - 1), batch.column("text").slice(row, len(first) - 1),
                     pa.array(out["words"], pa.int64()), pa.array(out["hits"], pa.int64()),
                     pa.array(out["items"], pa.list_(pa.int64())),
                     pa.array(out["spans"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["id", "text", "n_words", "n_hit", "items", "spans"])
    return run


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", size: int = 10,
                            most_windows: int = 500_000) -> DataFrame:
    """Where texts hold ``size`` consecutive words of a benchmark item.

    Words are runs of ASCII letters and digits and all non-ASCII characters,
    A-Z lower-cased. An item with fewer words is one window of all of them.
    Returns one row for each document: ``id``, ``text``, ``n_words``,
    ``n_hit`` (words inside any hit), ``items`` (ascending ids) and ``spans``
    (byte ranges of the UTF-8 text from the first to the last word of each run
    of hit words).

    Null texts and items have no words. Items without an id hit words but are
    not listed; items that share an id count as one. At most ``most_windows``
    windows are held by executors at once.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    windows = store(map_batches(items, _item_windows(size), "item long, n int, hash long, phrase binary")
                    .groupBy("n", "hash", "phrase").agg(F.collect_set("item").alias("items")), "benchmark-windows")
    parts = max(1, -(-windows.count() // most_windows))
    found = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                             F.lit(None).cast("array<long>").alias("items"), F.lit(None).cast(SPANS).alias("spans"))
    kind = found.schema["id"].dataType.simpleString()
    for part in range(parts):
        rows = windows.where(F.pmod(F.xxhash64("hash"), F.lit(parts)) == part).collect()
        held = documents.sparkSession.sparkContext.broadcast(
            [(r["n"], r["hash"], bytes(r["phrase"]), list(r["items"])) for r in rows])
        found = map_batches(found, _scan(held), f"id {kind}, text string, n_words long, n_hit long, items array<long>, spans {SPANS}")
        if part < parts - 1:
            # Workers give up these windows before they get the next ones.
            found = store(found, "benchmark-passages")
            held.unpersist()
    return found


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = find_benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
