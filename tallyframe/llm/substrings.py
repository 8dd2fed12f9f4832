"""Removal of byte passages that occur earlier in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same document.

How it works:

1. Every text is cut into *blocks*: runs of neighbouring start positions whose
   ``length``-byte strings share one anchor, the smallest hash of a short byte
   string inside them. The anchor depends only on the string, so equal strings
   always meet under the same anchor. About one block stands for 30 starts.
2. Blocks of equal content are merged, which leaves the first occurrence. A
   block that is the only content under its anchor holds new strings only.
3. Under an anchor with several contents, the strings are compared by interval
   expansion on a Burrows-Wheeler ordering: the contents are sorted by what
   follows the anchor, then extended backwards one byte at a time, breadth
   first. Each step refines the intervals of equal left context; neighbours
   whose common prefix reaches ``length`` hold the same string, and the
   expansion stops there. Contents alone in their interval drop out early.
4. What remains per document are the starts of new strings. All other starts
   are repeats, and the bytes they cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import textscan
from tallyframe.llm.tasks import by_group, map_batches, store
from tallyframe.sources.readers import read_table

#: A start range as one number: first start (31 bits), mark of the text (18),
#: distance from the first start to the anchor (7), number of starts (7).
_START, _MARK, _BACK = 32, 14, 7
_LOW7, _LOW18 = 127, (1 << 18) - 1


def _pack(start, mark, back, count):
    return (start << _START) | (mark << _MARK) | (back << _BACK) | count


def _text_marks(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """18 bits of each text's hash: tells texts apart that share an id."""
    hashes = textscan.span_hashes(sums, offsets[:-1], offsets[1:])
    return (hashes >> np.uint64(46)).astype(np.int64)


def anchored_blocks(data: np.ndarray, offsets: np.ndarray, length: int, gram: int):
    """Blocks of one piece of texts: text index, packed range, anchor, content hash."""
    sums = textscan.prefix_sums(data)
    marks = _text_marks(data, offsets, sums)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    at = np.arange(len(data) - gram + 1)
    grams = textscan.span_hashes(sums, at, at + gram)
    # The low 30 bits hold the position, so the leftmost of equal hashes wins.
    place = np.uint64((1 << 30) - 1)
    least, width, reach = (grams & ~place) | at.astype(np.uint64), 1, length - gram + 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if rest := reach - width:
        least = np.minimum(least[:-rest], least[rest:])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + length <= offsets[1:][text])
    if not len(starts):
        return none, none, none, none
    anchors = (least[starts] & place).astype(np.int64)
    text = text[starts]
    new = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])])
    first, last = starts[new], starts[np.r_[new[1:] - 1, len(starts) - 1]]
    anchor, text = anchors[new], text[new]
    content = textscan.span_hashes(sums, first, last + length) ^ textscan.mix((anchor - first).astype(np.uint64))
    packed = _pack(first - offsets[text], marks[text], anchor - first, last - first + 1)
    return text, packed, grams[anchor].view(np.int64), content.view(np.int64)


def _find_blocks(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, data, offsets in textscan.pieces(batch.column(1)):
                text, packed, anchor, content = anchored_blocks(data, offsets, length, gram)
                ages = np.lexsort((packed, ids.slice(row, len(offsets) - 1).fill_null(np.iinfo(np.int64).min)
                                   .to_numpy(zero_copy_only=False)[text]))
                # One row for each content in a piece: passages that many texts share shrink here.
                keep = ages[np.unique(content[ages], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[keep]), pa.array(content[keep]), ids.take(pa.array(text[keep] + row)),
                     pa.array(packed[keep])], ["anchor", "content", "id", "span"])
    return run


def _cut_contents(length: int):
    """Bytes of the undecided blocks: text column, then the blocks of that text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("blocks")
            for row, data, offsets in textscan.pieces(batch.column("text")):
                here = blocks.slice(row, len(offsets) - 1)
                text = np.repeat(np.arange(len(here)), here.value_lengths().to_numpy(zero_copy_only=False))
                flat = here.flatten()
                span = flat.field("span").to_numpy()
                same = ((span >> _MARK) & _LOW18) == _text_marks(data, offsets, textscan.prefix_sums(data))[text]
                text, span = text[same], span[same]
                begin = offsets[text] + (span >> _START)
                stop = begin + (span & _LOW7) - 1 + length
                raw = data.tobytes()
                flat = flat.filter(pa.array(same))
                yield pa.RecordBatch.from_arrays(
                    [flat.field("anchor"), flat.field("contents"), batch.column("id").take(pa.array(text + row)),
                     pa.array(span), pa.array([raw[a:b] for a, b in zip(begin, stop)], pa.binary())],
                    ["anchor", "contents", "id", "span", "bytes"])
    return run


def expand_intervals(group: np.ndarray, age: np.ndarray, left: np.ndarray, right: np.ndarray,
                     nearest: np.ndarray, farthest: np.ndarray, length: int) -> np.ndarray:
    """Which strings repeat, for contents aligned at their anchors.

    ``right`` holds the bytes from the anchor on, ``left`` those before it,
    nearest first. Row ``i`` owns the strings that start ``nearest[i]`` to
    ``farthest[i]`` bytes before the anchor. Returns a matrix of row by
    distance: true where an older row of the same group has that string.
    """
    rows = len(group)
    repeats = np.zeros((rows, int(farthest.max(initial=0)) + 1), bool)
    order = np.argsort(np.ascontiguousarray(right).view(f"S{right.shape[1]}").ravel(), kind="stable")
    order = order[np.argsort(group[order], kind="stable")]
    # Common prefixes of neighbours in suffix order, and their minima over 2^k rows.
    differ = right[order[1:]] != right[order[:-1]]
    common = np.where(differ.any(1), differ.argmax(1), right.shape[1]).astype(np.uint8)
    minima = [np.r_[np.uint8(0), common]]
    while (1 << len(minima)) <= rows:
        half = 1 << (len(minima) - 1)
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
    table = np.zeros((len(minima), rows), np.uint8)
    for k, row in enumerate(minima):
        table[k, :len(row)] = row

    place = np.arange(rows)  # suffix order of the live rows, interval by interval
    interval = np.cumsum(np.r_[0, group[order[1:]] != group[order[:-1]]]) if rows else place
    for distance in range(repeats.shape[1]):
        own = (nearest[order[place]] <= distance) & (distance <= farthest[order[place]])
        at, within = place[own], interval[own]
        if len(at) > 1:
            gap = at[1:] - at[:-1]
            same = within[1:] == within[:-1]
            level = np.log2(np.where(same, gap, 1)).astype(np.int64)
            shared = np.minimum(table[level, np.where(same, at[:-1] + 1, 0)],
                                table[level, np.where(same, at[1:] + 1 - (1 << level), 0)])
            new = np.r_[True, ~same | (shared + distance < length)]
            begins = np.flatnonzero(new)
            oldest = np.minimum.reduceat(age[order[at]], begins)[np.cumsum(new) - 1]
            repeats[order[at], distance] = age[order[at]] != oldest
        # Backward extension: split each interval by the next byte to the left.
        live = farthest[order[place]] > distance
        place, interval = place[live], interval[live]
        if not len(place) or distance >= left.shape[1]:
            break
        key = interval * 256 + left[order[place], distance]
        move = np.argsort(key, kind="stable")
        place, key = place[move], key[move]
        edge = np.r_[True, key[1:] != key[:-1]]
        alone = edge & np.r_[edge[1:], True]
        place, interval = place[~alone], (np.cumsum(edge) - 1)[~alone]
    return repeats


def _new_starts(length: int, gram: int):
    reach = length - gram

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, "anchor"):
            span = table["span"].to_numpy()
            ids = table["id"].combine_chunks()
            back, count = (span >> _BACK) & _LOW7, span & _LOW7
            (_, data, offsets), = textscan.pieces(table["bytes"], 1 << 40)
            data = np.r_[data, np.zeros(length, np.uint8)]
            middle = offsets[:-1] + back
            right = data[np.minimum(middle[:, None] + np.arange(length), len(data) - 1)]
            right[np.arange(length) >= (offsets[1:] - middle)[:, None]] = 0
            left = data[np.maximum(middle[:, None] - 1 - np.arange(reach), 0)]
            age = np.empty(len(span), np.int64)
            age[np.lexsort((span + (back << _START), ids.fill_null(np.iinfo(np.int64).min)
                            .to_numpy(zero_copy_only=False)))] = np.arange(len(span))
            repeats = expand_intervals(table["anchor"].to_numpy(), age, left, right, back - count + 1, back, length)
            distance = np.arange(repeats.shape[1])
            row, far = np.nonzero(~repeats & (distance <= back[:, None]) & (distance > (back - count)[:, None]))
            begin = np.r_[True, (row[1:] != row[:-1]) | (far[1:] != far[:-1] + 1)] if len(row) else np.zeros(0, bool)
            begin = np.flatnonzero(begin)
            end = np.r_[begin[1:], len(row)] - 1
            row, far, runs = row[begin], far[end], end - begin + 1
            start = (span[row] >> _START) + back[row] - far
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row)), pa.array(_pack(start, (span[row] >> _MARK) & _LOW18, 0, runs))], ["id", "span"])
    return run


def _string_hashes(length: int):
    """One row for each string of a block, for anchors with too many contents for one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            span = batch.column("span").to_numpy()
            for row, data, offsets in textscan.pieces(batch.column("bytes")):
                here = span[row:row + len(offsets) - 1]
                count = here & _LOW7
                text = np.repeat(np.arange(len(here)), count)
                step = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
                begin = offsets[text] + step
                hashes = textscan.span_hashes(textscan.prefix_sums(data), begin, begin + length)
                packed = _pack((here[text] >> _START) + step, (here[text] >> _MARK) & _LOW18, 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column("id").take(pa.array(text + row)), pa.array(packed)],
                    ["string", "id", "span"])
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"removed": [], "kept": []}
            spans = batch.column("spans")
            for row, data, offsets in textscan.pieces(batch.column("text")):
                marks = _text_marks(data, offsets, textscan.prefix_sums(data))
                for i in range(len(offsets) - 1):
                    text = data[offsets[i]:offsets[i + 1]]
                    starts = len(text) - length + 1
                    cuts = np.zeros((0, 2), np.int64)
                    if starts > 0:
                        new = spans[row + i].values
                        new = new.to_numpy() if new is not None else np.zeros(0, np.int64)
                        new = new[((new >> _MARK) & _LOW18) == marks[i]]
                        edge = np.zeros(len(text) + 1, np.int32)
                        np.add.at(edge, new >> _START, 1)
                        np.add.at(edge, (new >> _START) + (new & _LOW7), -1)
                        repeated = np.flatnonzero(np.cumsum(edge[:starts]) == 0)
                        if len(repeated):
                            gap = np.flatnonzero(np.diff(repeated) > length)
                            cuts = np.stack([repeated[np.r_[0, gap + 1]],
                                             repeated[np.r_[gap, len(repeated) - 1]] + length], 1)
                    keep = np.ones(len(text), bool)
                    for a, b in cuts:
                        keep[a:b] = False
                    out["removed"].append([{"start": int(a), "end": int(b)} for a, b in cuts])
                    out["kept"].append(text[keep].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text"),
                 pa.array(out["removed"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(out["kept"], pa.binary())], ["id", "text", "removed", "kept"])
    return run


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 100, gram: int = 24, contents_per_task: int = 5000) -> DataFrame:
    """Texts without the passages of ``length`` bytes or more that occur earlier.

    Returns one row per input row: ``id``, ``text`` (the input as UTF-8
    bytes), ``removed`` (byte ranges, end exclusive) and ``kept`` (the other
    bytes). Strings are judged on the input, not on what is left of it.

    A null text is empty. A null id counts as the smallest. Rows that repeat
    id and text are one document listed twice: each gets the same result. Rows
    that share an id but not the text are separate documents, ordered by where
    the string starts. ``gram`` (at most ``length``, within 100 bytes of it)
    is the size of an anchor. An anchor with more than ``contents_per_task``
    contents is resolved by grouping the hashes of its strings instead of in
    one task; the result is the same. Texts are at most 1 GB.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    blocks = map_batches(texts, _find_blocks(length, gram), "anchor long, content long, id long, span long")
    firsts = store(
        blocks.repartition("anchor").groupBy("anchor", "content").agg(F.min(F.struct("id", "span")).alias("first"))
        .withColumn("contents", F.count("*").over(Window.partitionBy("anchor")))
        .select("first.id", "first.span", F.when(F.col("contents") > 1, F.col("anchor")).alias("anchor"), "contents"),
        "repeated-passages")
    open_blocks = (firsts.where("anchor is not null").groupBy("id")
                   .agg(F.collect_list(F.struct("anchor", "contents", "span")).alias("blocks")))
    contents = map_batches(
        texts.join(open_blocks.withColumnRenamed("id", "of"), F.col("id").eqNullSafe(F.col("of")))
        .select("id", "text", "blocks"),
        _cut_contents(length), "anchor long, contents long, id long, span long, bytes binary")
    few = F.col("contents") <= contents_per_task
    expanded = map_batches(contents.where(few).repartition("anchor").sortWithinPartitions("anchor"),
                           _new_starts(length, gram), "id long, span long")
    hashed = (map_batches(contents.where(~few), _string_hashes(length), "string long, id long, span long")
              .groupBy("string").agg(F.min(F.struct("id", "span")).alias("first")).select("first.*"))
    new = (firsts.where("anchor is null").select("id", "span").unionByName(expanded).unionByName(hashed)
           .groupBy(F.col("id").alias("of")).agg(F.collect_list("span").alias("spans")))
    return map_batches(
        texts.join(new, F.col("id").eqNullSafe(F.col("of")), "left").select("id", "text", "spans"), _remove(length),
        "id long, text binary, removed array<struct<start:long,end:long>>, kept binary")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the removal of repeated 100-byte passages leaves of each document."""
    done = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return done.select(
        F.col("id").alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
