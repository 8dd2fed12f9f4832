"""Packing of tokenised documents into training windows of fixed length.

Each task keeps a small number of open windows. What is left of a document
after its full windows goes to the open window that it fills best. When none
has room, the fullest one takes the document's beginning up to the brim and is
emitted, so no window is emitted with padding. At its end a task merges its open
windows into full ones; the one partial window that stays goes to a last
step, which merges those of all tasks.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tasks import map_batches, store
from tallyframe.sources.readers import read_table

#: How byte-level BPE tokenizers split a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{1000}")
#: Finished pieces are handed on when they have about this many tokens.
TOKENS_HELD = 1 << 20
#: Partial windows merged by one task of the last step.
LEFTOVERS = 4096

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, open boolean"


def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text, as the byte-level BPE tokenizer ``tokenizer_json`` gives them.

    ``tiktoken`` gets the tokenizer's own vocabulary, whose ids it uses as merge
    ranks; it is about three times as fast as the library that the file is made
    for. That library takes the texts with very long runs of white space, on
    which ``tiktoken`` fails.
    """
    import tiktoken
    from tokenizers import Tokenizer

    parts = json.loads(tokenizer_json)
    before, vocabulary = parts.get("pre_tokenizer") or {}, parts["model"]["vocab"]
    merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in parts["model"]["merges"]]
    if (before.get("type") != "ByteLevel" or not before.get("use_regex", True) or before.get("add_prefix_space")
            or parts.get("normalizer") or merged != sorted(merged)):
        raise ValueError("packing needs a byte-level tokenizer whose ids follow the order of its merges")
    # The vocabulary writes printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in parts.get("added_tokens", [])}
    fast = tiktoken.Encoding("packing", pat_str=WORD_PATTERN, special_tokens={}, mergeable_ranks={
        bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special})
    slow = Tokenizer.from_str(tokenizer_json)
    slow.encode_special_tokens = True

    def encode(text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(fast.encode_ordinary(text), np.uint32)

    return encode


class Windows:
    """A bounded number of open windows, filled with pieces of documents."""

    def __init__(self, size: int, most_open: int, first_id: int):
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.open: list[tuple[int, int, list]] = []  # room left, id, pieces; sorted
        self.full: list[tuple[int, int, object]] = []

    def _put(self, at: int | None, piece: tuple, length: int) -> None:
        """Add a piece to the open window ``at``, or to a new one."""
        if at is None:
            room, number, pieces = self.size, self.next_id, []
            self.next_id += 1
        else:
            room, number, pieces = self.open.pop(at)
        pieces.append((number, self.size - room, *piece, length))
        if room == length:
            self.full.extend(pieces)
        else:
            insort(self.open, (room - length, number, pieces))

    def add(self, row: int, start: int, length: int) -> None:
        """Place ``length`` tokens of document ``row`` from ``start`` on."""
        while length >= self.size:
            self._put(None, (row, start), self.size)
            start, length = start + self.size, length - self.size
        while length:
            at = bisect_left(self.open, (length,))
            if at < len(self.open):
                return self._put(at, (row, start), length)
            if len(self.open) < self.most_open:
                return self._put(None, (row, start), length)
            room = self.open[0][0]
            self._put(0, (row, start), room)
            start, length = start + room, length - room

    def close(self) -> list[tuple]:
        """Merge the open windows; returns the pieces of the partial one that stays."""
        left, self.open = self.open, []
        self.most_open = 1
        for _, _, pieces in sorted(left, key=lambda w: w[0]):
            for _, _, row, start, length in pieces:
                self.add(row, start, length)
        return self.open[0][2] if self.open else []


def _pack(tokenizer_json: str, window: int, most_open: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json)
        windows = Windows(window, most_open, TaskContext.get().partitionId() << 40)
        held: dict[int, tuple] = {}  # id and tokens of each document with a piece that is not handed on yet
        row = tokens = 0

        def emit(pieces: list[tuple], still_open: bool, kind: pa.DataType) -> pa.RecordBatch:
            ids = [held[r][1][s:s + n] for _, _, r, s, n in pieces]
            columns = [pa.array([held[p[2]][0] for p in pieces], kind), pa.array([p[3] for p in pieces], pa.int64()),
                       pa.array([p[4] for p in pieces], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                       pa.array([len(held[p[2]][1]) for p in pieces], pa.int64()),
                       pa.array([p[0] for p in pieces], pa.int64()), pa.array([p[1] for p in pieces], pa.int64()),
                       pa.array([still_open] * len(pieces), pa.bool_())]
            names = ["id", *(c.split()[0] for c in PIECES.split(", "))]
            if keep_ids:
                flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.int32))))
                names.append("ids")
            return pa.RecordBatch.from_arrays(columns, names)

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for name, text in zip(batch.column(0), batch.column(1)):
                held[row] = (name.as_py(), np.append(encode(text.as_py() or ""), np.uint32(end_id)))
                windows.add(row, 0, len(held[row][1]))
                tokens += len(held[row][1])
                row += 1
                if tokens >= TOKENS_HELD:
                    yield emit(windows.full, False, kind)
                    windows.full, tokens = [], 0
                    held = {p[2]: held[p[2]] for _, _, pieces in windows.open for p in pieces}
        if kind is None:
            return
        rest = windows.close()
        yield emit(windows.full, False, kind)
        yield emit(rest, True, kind)

    return run


def _merge(window: int):
    """Put partial windows together without cutting: the longest first, each where it fits best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = sorted(((-n, s) for b in batches for s, n in zip(b.column("sequence_id").to_pylist(), b.column("tokens").to_pylist())))
        rooms: list[tuple[int, int]] = []
        out = []
        for length, number in parts:
            at = bisect_left(rooms, (-length,))
            room, target = rooms.pop(at) if at < len(rooms) else (window, number)
            out.append((number, target, window - room))
            insort(rooms, (room + length, target))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(3)],
                                         ["sequence_id", "target", "shift"])
    return run


def pack_documents(documents: DataFrame, tokenizer_json: str, window: int = 1024, most_open: int = 32, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``window`` tokens.

    Returns ``id, start, length, ids_crc32, doc_tokens, sequence_id, offset``
    and, with ``keep_ids``, the token ``ids`` of each piece. ``start`` counts
    the document's tokens before the piece, ``offset`` those before it in its
    sequence, without gaps. Each document ends in ``end_id``, which an empty or
    null text consists of. Every row counts as a document of its own, also one
    that repeats another. Strings of special tokens in a text are ordinary text.
    No documents give no rows.

    ``tokenizer_json`` is the content of the tokenizer's file. All sequences
    but the last of each task are full.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {PIECES}" + ", ids array<int>" * keep_ids
    packed = store(map_batches(texts, _pack(tokenizer_json, window, most_open, end_id, keep_ids), schema), "packing")
    partial = packed.where("open")
    sizes = partial.groupBy("sequence_id").agg(F.sum("length").alias("tokens"))
    tasks = sizes.count() // LEFTOVERS + 1
    moved = store(map_batches(sizes.repartition(tasks, "sequence_id"), _merge(window), "sequence_id long, target long, shift long"),
                  "packing-leftovers")
    merged = partial.join(moved, "sequence_id").withColumn("offset", F.col("offset") + F.col("shift")).withColumn(
        "sequence_id", F.col("target"))
    columns = [c for c in packed.columns if c != "open"]
    return packed.where("not open").select(*columns).unionByName(merged.select(*columns))


def packed_pieces(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in windows of 1,024 tokens.

    ``tokenizer`` is a file, by default ``byte_bpe_50k.json`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        content = f.read()
    return pack_documents(read_table(spark, base_dir, "documents"), content, keep_ids=False).withColumnRenamed("id", "doc_id")
