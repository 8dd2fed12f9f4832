"""Toxicity scores from a weighted pattern grammar.

Small transducers turn words into symbols: an insult, a threatening verb, a target,
a negation, or a verb of reported speech. Their composition reads a clause from
left to right. Each symbol governs only so many of the words that follow, so what
counts is the order: "not an idiot" is a negated insult, "you are not alone, idiot"
is one that is aimed at a target. A clause is scored by the pattern that it ends
in, and not a word on its own:

* An insult has a weight, the share of toxic documents among the labelled ones that
  have it. Insults are learned from the labels alone.
* A threat is a threatening verb with the one who is threatened.
* A pattern has a weight, learned the same way from clauses that match it.
* A document's score is the chance that at least one of its matched clauses is
  toxic, taking each clause as independent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import textscan
from tallyframe.llm.tasks import map_batches, store
from tallyframe.sources.readers import read_table

THREATS = ("kill", "murder", "destroy", "hurt", "shoot", "stab", "strangle", "töten", "umbringen", "erschießen", "verletzen",
           "tuer", "tuerai", "détruire", "frapper", "matar", "mataré", "destruir", "golpear")
#: Who is threatened stands after the verb or before it.
AFTER, BEFORE = ("you", "vous", "toi"), ("dich", "euch", "te", "vous", "os")
TARGETS = ("you", "your", "he", "she", "they", "them", "du", "ihr", "sie", "tu", "vous", "toi", "vosotros", "usted")
NEGATIONS = ("not", "no", "never", "nicht", "kein", "nie", "ne", "pas", "jamais", "nunca")
REPORTS = ("said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "dit", "dijo")

WORD_OR_STOP = re.compile(r"[^\W_]+|[.!?;\n,]")
#: Stems have this many UTF-8 bytes. One that ends in a blank is a whole word.
STEM_BYTES = range(4, 10)
#: A stem stands for unknown words, too, if toxic texts go on from it in so many ways.
WAYS_ON = 3
#: So many words after it are governed by a negation (up to a comma), a target and a threat.
NEGATED, AIMED, THREATENED = 3, 4, 2
#: Labelled documents that the grammar is fitted on, at most.
SAMPLE = 20_000
#: Labelled texts that agree in so many of their smallest five-word hashes count as copies.
SMALLEST = 1

#: What a clause can end in.
PATTERNS = tuple(a + b + c for a in ("", "negated ") for b in ("", "reported ") for c in ("plain", "aimed", "threat"))


def word_symbols() -> dict[str, str]:
    """The symbols of whole words. A pronoun that can be threatened counts as a target as well."""
    return ({w: "target" for w in (*TARGETS, *AFTER, *BEFORE)} | {w: "negation" for w in NEGATIONS}
            | {w: "report" for w in REPORTS} | {w: "threat" for w in THREATS})


def heaviest_stem(word: bytes, stems: dict[bytes, float]) -> float:
    """Weight of the heaviest stem that ``word`` starts with or equals, or 0."""
    word += b" "
    return max((stems.get(word[:n], 0.0) for n in STEM_BYTES if n <= len(word)), default=0.0)


def matched_clauses(text: str, stems: dict[bytes, float], symbols: dict[str, str]) -> list[tuple[str, float]]:
    """Pattern and weight of the heaviest insult or threat of each clause that has one."""
    found: list[tuple[str, float]] = []
    clause: list[list] = []  # weight, whether negated and reported, kind
    negated = aimed = threat = insulted = 0  # words that each symbol still governs
    reported, threat_denied, last = False, False, ""

    def close():
        if clause:
            # Of equal weights, one that nothing excuses counts.
            weight, denied, told, kind = max(clause, key=lambda m: (m[0], not m[1], not m[2]))
            found.append((("negated " if denied else "") + ("reported " if told else "") + kind, weight))

    for word in [*WORD_OR_STOP.findall(text.lower()), "."]:
        if word == ",":
            negated = 0
            continue
        if word in ".!?;\n":
            close()
            clause, negated, aimed, threat, insulted, reported, last = [], 0, 0, 0, 0, False, ""
            continue
        symbol, weight = symbols.get(word), heaviest_stem(word.encode(), stems)
        if weight:
            clause.append([weight, negated > 0, reported, "aimed" if aimed else "plain"])
            insulted = AIMED + 1
        if symbol == "target":
            if insulted:
                clause[-1][3] = "aimed" if clause[-1][3] == "plain" else clause[-1][3]
            if threat and word in AFTER:
                clause.append([0.9, threat_denied, reported, "threat"])
        elif symbol == "threat":
            threat, threat_denied = THREATENED + 1, negated > 0
            if last in BEFORE:
                clause.append([0.9, threat_denied, reported, "threat"])
        reported = reported or symbol == "report"
        negated = NEGATED if symbol == "negation" else max(negated - 1, 0)
        aimed = AIMED if symbol == "target" else max(aimed - 1, 0)
        threat, insulted, last = max(threat - 1, 0), max(insulted - 1, 0), word
    return found


def _stem_hashes(stems) -> dict[int, np.ndarray]:
    """Sorted hashes of the stems of each length. Whole words count as stems here."""
    stems, out = {s.rstrip(b" ") for s in stems}, {}
    for n in {len(s) for s in stems}:
        same = b"".join(s for s in stems if len(s) == n)
        if same:
            data = np.frombuffer(same, np.uint8)
            at = np.arange(0, len(same), n)
            out[n] = np.sort(textscan.span_hashes(textscan.prefix_sums(data), at, at + n))
    return out


def _lowered(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a piece in lower case, as :func:`matched_clauses` reads them."""
    texts = [data[a:b].tobytes().decode("utf-8", "replace").lower().encode() for a, b in zip(offsets[:-1], offsets[1:])]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _texts_with(column: pa.Array, hashes: dict[int, np.ndarray]) -> np.ndarray:
    """Which texts may have a word that starts with a stem: all that do, and a few others."""
    out = np.zeros(len(column), bool)
    for row, data, offsets in textscan.pieces(column):
        data, offsets = _lowered(data, offsets)
        runs, stops, _ = textscan.words(data, offsets, textscan.LETTERS)
        # A non-ASCII character can be a quotation mark or a dash, so a word may start after each.
        inner = np.flatnonzero((data[:-1] >= 0x80) & textscan.LETTERS[data[1:]] & (data[1:] & 0xC0 != 0x80)) + 1
        starts = np.union1d(runs, inner)
        ends = stops[np.searchsorted(runs, starts, "right") - 1]
        sums = textscan.prefix_sums(data)
        hit = np.zeros(len(starts), bool)
        for n, known in hashes.items():
            long = np.flatnonzero(ends - starts >= n)
            found = textscan.span_hashes(sums, starts[long], starts[long] + n)
            at = np.searchsorted(known, found)
            at[at == len(known)] = 0
            hit[long[known[at] == found]] = True
        out[row + np.searchsorted(offsets, starts[hit], "right") - 1] = True
    return out


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a hash of each text's smallest five-word hashes, which copies mostly share.

    A text of under five words is hashed whole.
    """
    for batch in batches:
        for row, data, offsets in textscan.pieces(batch.column(0)):
            starts, ends, first = textscan.words(data, offsets, textscan.LETTERS)
            tokens = textscan.span_hashes(textscan.prefix_sums(data), starts, ends)
            grams = textscan.window_hashes(tokens, 5)
            least = [np.unique(grams[a:b - 4])[:SMALLEST] if b - a >= 5 else tokens[a:b] for a, b in zip(first[:-1], first[1:])]
            family = [int(textscan.window_hashes(h, len(h))[0] >> np.uint64(1)) for h in least]
            part = batch.slice(row, len(least))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(family, pa.int64())], ["text", "toxic", "family"])


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts with each stem."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = {w.encode() + b" " for w in WORD_OR_STOP.findall((text or "").lower())}
            counts[toxic].update({w[:n] for w in words if len(w) > STEM_BYTES[0] for n in STEM_BYTES if n <= len(w)})
        stems = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.binary()), pa.array([counts[1][s] for s in stems], pa.int64()),
             pa.array([counts[0][s] for s in stems], pa.int64())], ["stem", "toxic", "other"])


def _count_patterns(stems: dict[bytes, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = word_symbols()
        for batch in batches:
            rows = [(p, toxic) for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for p in {p for p, _ in matched_clauses(text or "", stems, symbols)} or {"none"}]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in rows], pa.string()),
                                              pa.array([t for _, t in rows], pa.int64())], ["pattern", "toxic"])
    return run


def fit_grammar(labelled: DataFrame) -> dict:
    """Weights of stems and patterns from labelled texts (``id``, ``text``, ``toxic``).

    Rows without a label are ignored, and of near copies mostly one counts. A
    stem is taken if nine in ten texts that have it are toxic, if chance would not
    bring forth such a stem among all those tried, and if it is a whole word or toxic
    texts go on from it in several ways. So "pathetic" says nothing about "path".
    """
    rows = labelled.where("toxic is not null").select("text", (F.col("toxic") > 0).cast("int").alias("toxic"))
    rows = store(map_batches(rows, _families, "text string, toxic int, family long")
                 .dropDuplicates(["family", "toxic"]).select("text", "toxic"), "toxicity-sample")
    share = rows.agg(F.avg("toxic")).first()[0] or 0.5
    share = min(max(share, 0.01), 0.99)
    toxic, other = F.col("toxic"), F.col("other")
    own = toxic / (toxic + other)
    # Log-likelihood ratio of the stem's own share of toxic texts against the overall one.
    surprise = toxic * F.ln(own / share) + F.when(other > 0, other * F.ln((1 - own) / (1 - share))).otherwise(0)
    counted = store(map_batches(rows, _count_stems, "stem binary, toxic long, other long").groupBy("stem")
                    .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "toxicity-stems")
    ways = counted.where("toxic > 0").groupBy(F.expr("substring(stem, 1, length(stem) - 1)").alias("stem")).agg(
        F.count("*").alias("ways"))
    whole = (F.expr("right(hex(stem), 2)") == "20") | (F.length("stem") == STEM_BYTES[-1])
    taken = (counted.where((toxic >= 9 * other) & (surprise > 18)).join(ways, "stem", "left")
             .where(whole | (F.col("ways") >= WAYS_ON)).collect())
    stems: dict[bytes, float] = {}
    for r in sorted(taken, key=lambda r: len(r["stem"])):
        stem = bytes(r["stem"])
        # A longer stem adds nothing to a shorter one that is in already.
        if not any(stem[:n] in stems for n in STEM_BYTES if n < len(stem)):
            stems[stem] = (r["toxic"] + 0.5) / (r["toxic"] + r["other"] + 1)
    seen = {r["pattern"]: r for r in map_batches(rows, _count_patterns(stems), "pattern string, toxic long")
            .groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}
    # Until labels say otherwise, denied and reported insults count for half.
    expected = {p: 0.45 if "negated" in p or "reported" in p else 0.9 for p in PATTERNS}
    patterns = {p: ((seen[p]["toxic"] if p in seen else 0) + 4 * w) / ((seen[p]["n"] if p in seen else 0) + 4)
                for p, w in expected.items()}
    rest = seen.get("none")
    return {"stems": stems, "patterns": patterns,
            "none": min(0.4, (rest["toxic"] + 0.5) / (rest["n"] + 5) if rest else 0.1)}


def _score(grammar: Broadcast, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = grammar.value
        hashes = _stem_hashes({*model["stems"], *(t.encode() for t in THREATS)})
        symbols = word_symbols()
        for batch in batches:
            scores = np.full(batch.num_rows, model["none"])
            for i in np.flatnonzero(_texts_with(batch.column(1), hashes)).tolist():
                clean = 1.0
                for pattern, weight in matched_clauses(batch.column(1)[i].as_py(), model["stems"], symbols):
                    clean *= 1 - min(0.999, weight * model["patterns"][pattern])
                scores[i] = max(scores[i], 1 - clean)
            kept = batch.select(["id", "text"] if keep_text else ["id"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(scores)], [*kept.schema.names, "score"])
    return run


def score_toxicity(documents: DataFrame, grammar: dict, id_col: str = "doc_id", text_col: str = "text",
                   keep_text: bool = False) -> DataFrame:
    """``id`` and ``score`` (0 to 1) of each row; from 0.5 on a text counts as toxic.

    With ``keep_text`` the column ``text`` stands between them.

    A null or empty text has the score of texts without any match, which is
    below 0.5. Each row is scored by its text alone, so repeated rows agree.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    held = documents.sparkSession.sparkContext.broadcast(grammar)
    kept = f"id {texts.schema['id'].dataType.simpleString()}" + ", text string" * keep_text
    return map_batches(texts, _score(held, keep_text), f"{kept}, score double")


def is_held_out(id_col: str = "doc_id"):
    """A fifth of all documents, by checksum of the id, is never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Texts and labels to learn from: at most ``sample`` documents that are not held out."""
    chosen = (labels.where(~is_held_out()).where("toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(sample))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").alias("id"), "text", "toxic")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    documents = read_table(spark, base_dir, "documents")
    grammar = fit_grammar(labelled_sample(documents, read_table(spark, base_dir, "labels")))
    scored = score_toxicity(documents, grammar)
    return scored.select(F.col("id").alias("doc_id"), F.coalesce(is_held_out("id"), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
