"""Scoring of texts by a bigram model held in a log-frequency Bloom filter.

The counts of all words and word pairs of the training texts are quantised to
powers of two and kept in a Bloom filter: an n-gram of level 3 is entered as
(n-gram, 1), (n-gram, 2) and (n-gram, 3). Its level is found by probing level
after level until one is missing. This takes a few bits for each n-gram and
errs only upwards, rarely and by little.

The filter is built in segments, by hash of the n-gram, and sent to the workers.
If it is larger than the bound, it is sent in parts, one after the other: each
scan of the texts fills in the levels of the n-grams of its part and stores them.

Pairs give a word the share that it has of what follows the word before it. A
level stands for the smallest count it can mean, and for the largest one where
it divides. The filter also finds one in ``2 ** PROBES`` pairs that never
occurred, which would be many in a large vocabulary. So a pair can only raise a
word's plain probability by a factor that fits how rarely its level is found by
mistake. Thus the probabilities of all words that may follow add up to less than
one, as far as chance in the filter allows.

Next to it, the plain unigram score uses exact counts: the most frequent words
are held by the workers, and the few occurrences of all other words are joined
with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import textscan
from tallyframe.llm.tasks import by_group, map_batches, store
from tallyframe.sources.readers import read_table

SEGMENTS = 1024
PROBES = 4
#: N-grams counted in one task before they are passed on.
HELD = 1 << 21
#: Token that ends a text, and that precedes the next one.
END = np.uint64(0x5BD1E9955BD1E995)
#: Weight of the bigram estimate, and how much the pairs that the filter finds
#: by mistake may add to it. The unigram estimate has the rest.
BIGRAM_SHARE, MISTAKES = 0.3, 0.25


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by ``END``, and where texts begin."""
    data = textscan.lower(data)
    starts, ends, first = textscan.words(data, offsets, textscan.NOT_SPACE)
    words = textscan.span_hashes(textscan.prefix_sums(data), starts, ends)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; the first one follows an ``END``."""
    before = np.r_[END, tokens[:-1]][:len(tokens)]
    return textscan.mix(before * np.uint64(3) + textscan.mix(tokens))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[begin], np.add.reduceat(counts, begin) if len(begin) else counts


def _packed(order: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and counts as one row for each segment."""
    segment = (keys >> np.uint64(54)).astype(np.int64)
    edge = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1], True][:len(keys) + 1]) if len(keys) else np.zeros(1, int)
    cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:])], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(segment[edge[:-1]] + order * SEGMENTS), cut(keys), cut(counts)],
                                      ["segment", "keys", "counts"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: tuple[list, list] = ([], [])
    size = 0
    for batch in batches:
        for _, data, offsets in textscan.pieces(batch.column(0)):
            tokens, _ = tokens_of(data, offsets)
            held[0].append(tokens)
            held[1].append(pairs_of(tokens))
            size += len(tokens)
            if size >= HELD:
                for order in (0, 1):
                    yield _packed(order, *np.unique(np.concatenate(held[order]), return_counts=True))
                held, size = ([], []), 0
    if size:
        for order in (0, 1):
            yield _packed(order, *np.unique(np.concatenate(held[order]), return_counts=True))


def levels(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts.astype(np.float64))[1].astype(np.uint8)


def _hashes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of (n-gram, level), from which all its probes are made."""
    one = textscan.mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    return one, textscan.mix(one) | np.uint64(1)


def build_segment(keys: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Bloom filter of all levels up to each key's own; half of its bits are set."""
    bits = max(64, int(np.ceil(level.sum(dtype=np.int64) * PROBES / np.log(2) / 8)) * 8)
    out = np.zeros(bits, bool)
    for n in range(1, int(level.max(initial=0)) + 1):
        one, two = _hashes(keys[level >= n], n)
        for k in range(PROBES):
            out[(one + np.uint64(k) * two) % np.uint64(bits)] = True
    return np.packbits(out, bitorder="little")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact word counts, and the filter, of each segment."""
    for table in by_group(batches, "segment", 1):
        segments = table["segment"].to_numpy()
        for segment in np.unique(segments):
            rows = table.filter(pa.array(segments == segment))
            read = lambda name, kind: np.concatenate([np.frombuffer(b.as_buffer(), kind) for b in rows[name].combine_chunks()])
            keys, counts = _summed(read("keys", np.uint64), read("counts", np.int64))
            words = segment < SEGMENTS
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment]), pa.array([keys.tobytes() if words else None], pa.binary()),
                 pa.array([counts.tobytes() if words else None], pa.binary()),
                 pa.array([build_segment(keys, levels(counts)).tobytes()], pa.binary())],
                ["segment", "words", "counts", "filter"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, counts in zip(*batch.columns):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(words.as_buffer(), np.int64)),
                                              pa.array(np.frombuffer(counts.as_buffer(), np.int64))], ["word", "count"])


def find_levels(keys: np.ndarray, order: int, held: dict) -> np.ndarray:
    """Level of each n-gram, 0 if it is new or if its segment is in another part."""
    segment = (keys >> np.uint64(54)).astype(np.int64) + order * SEGMENTS
    start, bits, filters = held["start"][segment], held["bits"][segment], held["filter"]
    out, live, level = np.zeros(len(keys), np.uint8), np.flatnonzero(bits), 1
    while len(live):
        one, two = _hashes(keys[live], level)
        for k in range(PROBES):
            at = start[live] + (one + np.uint64(k) * two) % bits[live]
            found = filters[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
            live, one, two = live[found], one[found], two[found]
        out[live] = level
        level += 1
    return out


def _probe(part: Broadcast):
    """Fill in the levels of this part: two bytes for each token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = part.value
        for batch in batches:
            for row, data, offsets in textscan.pieces(batch.column("text")):
                tokens, first = tokens_of(data, offsets)
                here = batch.slice(row, len(first) - 1)
                found = np.zeros((len(tokens), 2), np.uint8)
                for order, keys in enumerate((tokens, pairs_of(tokens))):
                    # Frequent n-grams have the most levels, so each is probed once for all its places.
                    distinct, back = np.unique(keys, return_inverse=True)
                    found[:, order] = find_levels(distinct, order, held)[back]
                if here.column("levels").null_count < len(here):
                    found |= np.concatenate([np.frombuffer(b.as_buffer(), np.uint8) for b in here.column("levels")]).reshape(-1, 2)
                out = pa.Array.from_buffers(pa.binary(), len(here), [
                    None, pa.py_buffer((first * 2).astype(np.int32)), pa.py_buffer(found.tobytes())])
                yield pa.RecordBatch.from_arrays([*here.columns[:-1], out], here.schema.names)
    return run


def token_probabilities(word: np.ndarray, pair: np.ndarray, before: np.ndarray, total: int) -> np.ndarray:
    """Probability of each token from its level, that of its pair and that of the token before.

    ``total`` is the sum over all words of the smallest count that their level
    can mean, plus one for each word and one for all unknown words.
    """
    mistaken = 2.0 ** -PROBES
    # Levels come out too high by chance; the factor makes up for it on average.
    least = np.r_[0.0, 2.0 ** np.arange(63)] * (1 - 2 * mistaken) / (1 - mistaken)
    most = np.r_[1.0, 2.0 ** np.arange(1, 64) - 1]
    alone = (least[word] + 1) / total
    # No pair occurs more often than either of its words.
    pair = np.minimum(pair, np.minimum(word, before))
    follow = np.minimum(least[pair] / most[before], MISTAKES * (0.5 / mistaken) ** pair.astype(np.float64) * alone)
    return np.where(before > 0, BIGRAM_SHARE * follow + (1 - BIGRAM_SHARE * (1 + MISTAKES)) * alone, alone)


def model_probability(found: np.ndarray, total: int) -> float:
    """Log10 probability of a text from the levels of its tokens and pairs."""
    word, pair = found[:, 0], found[:, 1]
    # The last token is the end, which also precedes the first one.
    return float(np.log10(token_probabilities(word, pair, np.r_[word[-1], word[:-1]], total)).sum())


def _score(frequent: Broadcast, total: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        logs = np.log10(counts + 1.0)
        for batch in batches:
            for row, data, offsets in textscan.pieces(batch.column("text")):
                found, first = tokens_of(data, offsets)
                at = np.searchsorted(known, found)
                at[at == len(known)] = 0
                common = known[at] == found if len(known) else np.zeros(len(found), bool)
                log = np.r_[0.0, np.cumsum(np.where(common, logs[at] if len(known) else 0.0, 0.0))]
                number = np.r_[0, np.cumsum(common)]
                here = batch.slice(row, len(first) - 1)
                rare = pa.ListArray.from_arrays(pa.array((first - number[first]).astype(np.int32)),
                                                pa.array(found[~common].view(np.int64)))
                scores = [model_probability(np.frombuffer(b.as_buffer(), np.uint8).reshape(-1, 2), total)
                          for b in here.column("levels")]
                yield pa.RecordBatch.from_arrays(
                    [here.column("id"), here.column("row"), pa.array(np.diff(first)), pa.array(np.diff(number[first])),
                     pa.array(np.diff(log[first])), rare, pa.array(scores, pa.float64())],
                    ["id", "row", "n_tokens", "n_common", "log_common", "rare", "score"])
    return run


def count_ngrams(training: DataFrame, text_col: str = "text") -> DataFrame:
    """Exact word counts and the filter, one row for each segment: ``segment, words, counts, filter``."""
    counted = map_batches(training.select(F.col(text_col).cast("string")), _count, "segment long, keys binary, counts binary")
    return store(map_batches(counted.repartition("segment").sortWithinPartitions("segment"), _merge,
                             "segment long, words binary, counts binary, filter binary"), "language-model")


def score_texts(documents: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                most_frequent: int = 250_000, part_bytes: int = 256 << 20) -> DataFrame:
    """Log10 probabilities of texts under models of the ``training`` texts.

    Tokens are words without ASCII white space, A-Z lower-cased, and an end for
    each text, so an empty or null text has one token. Returns for each row
    ``id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (exact unigram counts, one added to each)
    and ``score`` (the bigram model). Rows that repeat get equal results. With
    no training texts at all, every token is unknown.

    ``most_frequent`` words and ``part_bytes`` of the filter bound what is sent
    to the workers at once; neither changes a result.
    """
    spark = documents.sparkSession
    model = count_ngrams(training, text_col)
    counts = store(map_batches(model.where("words is not null").select("words", "counts"), _unpack, "word long, count long"),
                   "language-model")
    power = F.expr("shiftleft(1L, length(bin(count)) - 1)")
    tokens, words, least = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.coalesce(F.sum(power), F.lit(0))).first()
    common = counts.orderBy(F.desc("count"), "word").limit(most_frequent).toArrow()
    known, number = common["word"].to_numpy().view(np.uint64), common["count"].to_numpy()
    order = np.argsort(known)
    frequent = spark.sparkContext.broadcast((known[order], number[order]))

    rows = documents.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"),
                            F.col(text_col).cast("string").alias("text"), F.lit(None).cast("binary").alias("levels"))
    kind = rows.schema["id"].dataType.simpleString()
    sizes = {r["segment"]: r["n"] for r in model.select("segment", F.octet_length("filter").alias("n")).collect()}
    parts, room = [[]], part_bytes
    for segment, size in sorted(sizes.items()):
        if size > room and parts[-1]:
            parts.append([])
            room = part_bytes
        parts[-1].append(segment)
        room -= size
    for part in parts:
        sent = _send(model, part)
        rows = map_batches(rows, _probe(sent), f"id {kind}, row long, text string, levels binary")
        if part is not parts[-1]:
            # Workers give up this part before they get the next one.
            rows = store(rows, "language-model")
            sent.unpersist()
    scored = store(map_batches(rows, _score(frequent, least + words + 1), f"id {kind}, row long, n_tokens long, n_common long, "
                               "log_common double, rare array<long>, score double"), "language-model")

    rare = (scored.where(F.size("rare") > 0).dropDuplicates(["row"]).select("row", F.explode("rare").alias("word"))
            .join(counts, "word").groupBy(F.col("row").alias("of"))
            .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("log_rare")))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    return scored.join(rare, F.col("row") == F.col("of"), "left").select(
        "id", "n_tokens", (F.col("n_common") + zero("n_rare")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_common") + zero("log_rare") - F.col("n_tokens") * F.log10(F.lit(float(tokens + words + 1)))).alias("base_score"),
        "score")


def _send(model: DataFrame, part: list[int]) -> Broadcast:
    """Broadcast the filters of some segments as one array, with where each begins."""
    low, high = (part[0], part[-1]) if part else (0, -1)
    rows = model.where(F.col("segment").between(low, high)).select("segment", "filter").toArrow().sort_by("segment")
    start, bits = np.zeros(2 * SEGMENTS, np.uint64), np.zeros(2 * SEGMENTS, np.uint64)
    filters = [np.frombuffer(b.as_buffer(), np.uint8) for b in rows["filter"]]
    sizes = np.array([len(f) for f in filters], np.uint64) * np.uint64(8)
    segments = rows["segment"].to_numpy()
    bits[segments] = sizes
    start[segments] = np.cumsum(sizes) - sizes
    return model.sparkSession.sparkContext.broadcast(
        {"start": start, "bits": bits, "filter": np.concatenate(filters) if filters else np.zeros(1, np.uint8)})


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh is held out of training."""
    documents = read_table(spark, base_dir, "documents")
    held_out = lambda name: F.coalesce(F.crc32(F.col(name).cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(documents, documents.where(~held_out("doc_id")))
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
