"""Search for credentials in text.

Three patterns find credentials by their form: an assignment to a name such as
``password``, an access key id, and a long hexadecimal string. Other long
strings are judged by how random they look:

1. The encoding is inferred from the characters: hexadecimal, base32, or
   base64 in either of its alphabets. Strings without digits have encodings of
   their own, with the same alphabets less the digits, as most are long words.
2. Three tests compare the string with uniform random characters of that
   encoding: a chi-squared test of the alphabet, a test of the number of runs
   above and below the middle of the alphabet, and a test of the correlation of
   neighbours. Fisher's method combines them.
3. Random strings have evenly spread p-values, words and paths have tiny ones.
   From the p-values of the whole corpus, each encoding and length gets the
   smallest cutoff whose expected share of false discoveries stays in bounds.
   Lengths at which the tests cannot tell the two apart get none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tasks import map_batches, store
from tallyframe.sources.readers import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
#: The longest run is found first, so this equals all runs of 24 characters or more.
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
#: Other strings worth testing.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
ALPHABETS |= {f"{name} letters": "".join(c for c in alphabet if not c.isdigit()) for name, alphabet in ALPHABETS.items()}
#: P-values are counted in this many steps; cutoffs are steps.
STEPS = 50
#: Strings of this length and more share one class of lengths.
LONGEST = 64

SPANS = "array<struct<start:int,end:int,kind:string>>"
CANDIDATES = "array<struct<start:int,end:int,encoding:string,length:int,step:int>>"


def infer_encoding(text: str) -> tuple[str, np.ndarray]:
    """The smallest alphabet that has all characters, and their places in it."""
    text = text.rstrip("=")
    lowered = text.lower() if text.upper() == text else text
    for name, raw in (("hex", lowered), ("base32", text), ("base64", text.replace("-", "+").replace("_", "/"))):
        if not set(raw) - set(ALPHABETS[name]):
            name += "" if any(c.isdigit() for c in raw) else " letters"
            return name, np.array([ALPHABETS[name].index(c) for c in raw])
    raise ValueError("not a candidate")


def randomness(places: np.ndarray, size: int) -> float:
    """Combined p-value of the three tests: near 0 for text, uniform for random strings."""
    from math import erfc, exp, log, sqrt

    n, bins = len(places), min(8, size)
    counts = np.bincount(places * bins // size, minlength=bins)
    # Bins differ in size if the alphabet can't be dealt evenly.
    expected = np.bincount(np.arange(size) * bins // size) * n / size
    chi = float(((counts - expected) ** 2 / expected).sum())
    # Wilson-Hilferty: the cube root of a chi-squared value is nearly normal.
    spread = 2 / (9 * (bins - 1))
    p_chi = erfc(((chi / (bins - 1)) ** (1 / 3) - 1 + spread) / sqrt(spread) / sqrt(2)) / 2
    high = places >= size / 2
    above, below = int(high.sum()), int(n - high.sum())
    if above and below:
        mean = 2 * above * below / n + 1
        deviation = sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        p_runs = erfc(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / deviation / sqrt(2))
    else:
        p_runs = 0.0
    centred = places - places.mean()
    power = float((centred ** 2).sum())
    p_serial = erfc(abs(float((centred[1:] * centred[:-1]).sum())) / power * sqrt(n) / sqrt(2)) if power else 0.0
    half = -sum(log(max(p, 1e-300)) for p in (p_chi, p_runs, p_serial))
    return min(1.0, exp(-half) * (1 + half + half * half / 2))


def find_patterns(text: str) -> list[tuple[int, int, str]]:
    """Spans with a credential's form, by start, then by kind as listed in ``KINDS``."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ("passw", "secret", "token", "api")):
        found += [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEXADECIMAL.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, candidates = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                found = find_patterns(text)
                spans.append([{"start": a, "end": b, "kind": k} for a, b, k in found])
                others = []
                for m in CANDIDATE.finditer(text):
                    if any(a < m.end() and m.start() < b for a, b, _ in found):
                        continue
                    encoding, places = infer_encoding(m[0])
                    p = randomness(places, len(ALPHABETS[encoding]))
                    others.append({"start": m.start(), "end": m.end(), "encoding": encoding,
                                   "length": min(LONGEST, len(places) // 8 * 8), "step": min(STEPS - 1, int(p * STEPS))})
                candidates.append(others)
            schema = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
            other = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("encoding", pa.string()),
                               ("length", pa.int32()), ("step", pa.int32())])
            kept = batch.select(["row", "text"] if keep_text else ["row"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(spans, pa.list_(schema)), pa.array(candidates, pa.list_(other))],
                [*kept.schema.names, "spans", "candidates"])
    return run


def cutoffs(counts: dict[int, int], false_share: float) -> int | None:
    """Smallest step from which at most ``false_share`` of strings are not random.

    Random strings fill all steps alike, so the upper half of the steps tells
    how many there are. None if no step keeps the bound.
    """
    random = 2 * sum(n for step, n in counts.items() if 2 * step >= STEPS)
    for first in range(1, STEPS // 2 + 1):
        taken = sum(n for step, n in counts.items() if step >= first)
        if taken and taken - random * (1 - first / STEPS) <= false_share * taken:
            return first
    return None


def find_credentials(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     false_share: float = 0.05, keep_text: bool = False) -> DataFrame:
    """Spans of credentials in each text: ``id`` and ``spans`` (start, end, kind).

    With ``keep_text`` the column ``text`` stands between them.

    Positions count characters; the end is exclusive. Spans are ordered by
    start, then by kind as in ``KINDS``; only spans of different patterns can
    overlap. A null text has none. Every row is judged by itself, so repeated
    ids and rows each give a row. ``false_share`` bounds the expected share of
    ordinary strings among those found by the randomness tests alone. It does
    not hold for words of 20 and more capitals, which can look random.
    """
    texts = documents.select(F.col(id_col).alias("row"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["row"].dataType.simpleString()
    kept = f"row {kind}" + ", text string" * keep_text
    scanned = store(map_batches(texts, _scan(keep_text), f"{kept}, spans {SPANS}, candidates {CANDIDATES}"), "credentials")
    return scanned.select(F.col("row").alias("id"), *["text"] * keep_text, _with_random(scanned, false_share).alias("spans"))


def _with_random(scanned: DataFrame, false_share: float) -> Column:
    """The spans of the patterns and the candidates that pass their cutoff."""
    # At most one row for each encoding, class of lengths and step.
    counts: dict[tuple[str, int], dict[int, int]] = {}
    for r in (scanned.select(F.explode("candidates").alias("c")).groupBy("c.encoding", "c.length", "c.step")
              .count().collect()):
        counts.setdefault((r["encoding"], r["length"]), {})[r["step"]] = r["count"]
    found = {k: first for k, n in counts.items() if (first := cutoffs(n, false_share)) is not None}

    def is_random(c: Column) -> Column:
        out = F.lit(False)
        for (encoding, length), first in sorted(found.items()):
            out = out | ((c["encoding"] == encoding) & (c["length"] == length) & (c["step"] >= first))
        return out

    extra = F.transform(F.filter("candidates", is_random), lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), F.lit("random").alias("kind")))
    return F.array_sort(F.concat("spans", extra), lambda a, b: F.coalesce(
        F.nullif(F.signum(a["start"] - b["start"]).cast("int"), F.lit(0)),
        F.array_position(F.array(*map(F.lit, KINDS)), a["kind"]).cast("int")
        - F.array_position(F.array(*map(F.lit, KINDS)), b["kind"]).cast("int")))


def redact(text: str | None, spans: list[dict], mark: str = "[credential]") -> str | None:
    """``text`` with ``mark`` in place of each span; overlapping spans become one."""
    if not spans:
        return text
    out, at = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] >= at:
            out += [text[at:span["start"]], mark]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document: counts by pattern, and all spans."""
    found = find_credentials(read_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(F.col("id").alias("doc_id"), count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
