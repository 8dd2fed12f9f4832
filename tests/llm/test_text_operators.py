"""Each text operator against a plain version of its rule, on small made-up rows.

The texts, credentials and insults below are invented for these tests.
"""

import gzip
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import (benchmarks, credentials, hosts, language_model, mixing, quality, similar, stages, substrings,
                            toxicity, warc)

SCHEMA = "doc_id bigint, text string, source string, n_words string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts() -> dict:
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(150)]
    out = {1: " ".join(base), 2: " ".join(base), 3: " ".join(base[:148]), 4: "", 5: None, 6: " \n\t", 7: "one two",
           8: "One  two", 9: "x" * 350, 10: " ".join(rng.choice(words) for _ in range(30_000))}
    for i in range(11, 40):
        copy = list(base)
        for _ in range(i % 6):
            copy[rng.randrange(150)] = rng.choice(words)
        out[i] = " ".join(copy[i % 3:]) + "\n" + " ".join(rng.choice(words) for _ in range(i % 4 * 20))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    # An extra column is named like an output column.
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "extra") for i, t in texts().items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("contents_per_task", [1, 5000])
def test_repeated_passages(docs, empty, contents_per_task):
    seen, want = set(), {}
    for i, t in sorted(texts().items()):
        raw = (t or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(raw[p:p + 100])
        want[i] = bytes(b for b, g in zip(raw, gone) if not g)
    got = substrings.remove_repeated_passages(docs, contents_per_task=contents_per_task)
    assert {r["id"]: bytes(r["kept"]) for r in got.collect()} == want
    assert substrings.remove_repeated_passages(empty).count() == 0
    twice = substrings.remove_repeated_passages(docs.union(docs))
    assert sorted((r["id"], bytes(r["kept"])) for r in twice.collect()) == sorted([*want.items()] * 2)


def _sets(n):
    out = {}
    for i, t in texts().items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        out[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    return out


@pytest.mark.parametrize("n,percent,chunk", [(3, 90, 2000), (5, 80, 2000), (5, 80, 3)])
def test_similar_documents(docs, empty, n, percent, chunk):
    sets = _sets(n)
    root, links = {i: i for i in sets}, Counter()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links.update((a, b))
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    got = similar.similar_documents(docs, n=n, percent=percent, chunk_sets=chunk)
    assert {r["id"]: tuple(r)[1:] for r in got.collect()} == {i: (len(s), root[i], links[i]) for i, s in sets.items()}
    if chunk == 3:
        assert similar.similar_documents(empty).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_keep_a_common_key(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 5, 20, 60, 200, 1000] * 20:
        union = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
        # As many differences as the limit allows, dealt to both sets.
        differ = rng.permutation(len(union))[:len(union) * (100 - percent) // 100]
        cut = rng.integers(len(differ) + 1)
        sets = [np.delete(union, differ[:cut]), np.delete(union, differ[cut:])]
        owner = np.repeat([0, 1], [len(s) for s in sets])
        key, of = similar.position_blocks(np.concatenate(sets), owner, np.array([len(s) for s in sets]), percent)
        # The worst order: keys that both sets have are the most frequent.
        block, below = key >> np.uint64(6), key & np.uint64(1)
        common = np.isin(block, block[of == 0]) & np.isin(block, block[of == 1])
        kept = []
        for i in (0, 1):
            kept.append(set())
            for b in (0, 1):
                mine = np.flatnonzero((of == i) & (below == b))
                mine = mine[np.lexsort((block[mine], ~common[mine]))]
                kept[i].update(block[j] for rank, j in enumerate(mine) if rank >= int(key[j] & np.uint64(63)) >> 1)
        assert kept[0] & kept[1]


@pytest.mark.parametrize("frequent", [5, 30, 1000])
def test_keys_of_several_sets(monkeypatch, frequent):
    monkeypatch.setattr(similar, "FREQUENT", frequent)
    rng = np.random.default_rng(1)
    key, content = np.sort(rng.integers(-40, 40, 3000) << similar.KEY_BITS), rng.integers(0, 60, 3000)
    sets = {k: set(content[key == k].tolist()) for k in key.tolist()}
    want = {(k, c, min(len(v), frequent)) for k, v in sets.items() if len(v) > 1 for c in v}
    for rows in (1, 7, 100, 5000):
        batches = pa.Table.from_arrays([pa.array(key), pa.array(content)], ["key", "content"]).to_batches(rows)
        got = [tuple(r.values()) for b in similar._shared_keys(iter(batches)) for r in b.to_pylist()]
        assert set(got) == want
        # Only rows of frequent keys may repeat, as they aren't held back.
        assert len([r for r in got if r[2] < frequent]) == len([r for r in want if r[2] < frequent])


def test_benchmark_passages(spark, docs, empty):
    t = texts()
    items = {10: " ".join(t[1].split()[20:45]), 9: "ONE two", 7: None, 8: "!?"}
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda s: word.findall((s or "").translate(LOWER))
    want = {}
    for i, text in t.items():
        w, hit, found = split(text), set(), set()
        for item, content in items.items():
            q = split(content)
            n = min(10, len(q))
            for k in range(len(q) - n + 1 if n else 0):
                for p in range(len(w) - n + 1):
                    if w[p:p + n] == q[k:k + n]:
                        hit |= set(range(p, p + n))
                        found.add(item)
        want[i] = (len(w), len(hit), sorted(found))
    for most in (500_000, 4):
        got = benchmarks.find_benchmark_passages(docs, table, most_windows=most).collect()
        assert {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == want
    assert benchmarks.find_benchmark_passages(docs, table.limit(0)).where("n_hit > 0").count() == 0
    assert benchmarks.find_benchmark_passages(empty, table).count() == 0


def test_credentials(spark):
    rng = random.Random(1)
    secret = lambda: "".join(rng.choice(credentials.ALPHABETS["base64"]) for _ in range(48)) + "7"
    rows = [(0, 'é PassWord = "abc/def" token: x1'), (1, None), (2, "AKIA" + "Q" * 16 + " " + "0a" * 12), (3, "API_KEY:" + "ab" * 15)]
    rows += [(i, f"see {secret()} here") for i in range(4, 60)] + [(i, "a/path/of-plain-words/page-1/index") for i in range(60, 200)]
    got = {r["id"]: [tuple(s) for s in r["spans"]] for r in credentials.find_credentials(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[0] == [(2, 21, "assign")] and got[1] == []
    assert got[2] == [(0, 20, "access"), (21, 45, "hex")] and got[3] == [(0, 38, "assign"), (8, 38, "hex")]
    assert sum(bool(got[i]) for i in range(4, 60)) >= 45
    assert not any(got[i] for i in range(60, 200))
    assert credentials.redact("ab secret=123456 c", [{"start": 3, "end": 16}, {"start": 10, "end": 16}]) == "ab [credential] c"


def test_credentials_without_digits(spark):
    # Made-up keys, some of letters only, among long words of the same lengths.
    rng = random.Random(7)
    letters = credentials.ALPHABETS["base64"].translate(str.maketrans("", "", "0123456789"))
    key = lambda alphabet: "".join(rng.choice(alphabet) for _ in range(40))
    word = lambda: "".join(rng.choice(["keit", "lich", "ver", "schaft", "ungen"]) for _ in range(12))[:40]
    # With few keys, chance moves the cutoff a lot.
    rows = [key(letters) for _ in range(500)] + [key(letters + "0123456789") + "7" for _ in range(500)]
    rows += [word() for _ in range(600)]
    found = {r["id"] for r in credentials.find_credentials(
        spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(rows)], "doc_id bigint, text string")).collect() if r["spans"]}
    assert len(found & {*range(500)}) >= 450 and len(found & {*range(500, 1000)}) >= 450 and max(found) < 1000


def test_language_model(docs, empty):
    train = docs.where("doc_id % 2 = 0")
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [""] for i, t in texts().items()}
    count = Counter(w for i, ws in tokens.items() if i % 2 == 0 for w in ws)
    total, size = sum(count.values()), len(count)
    runs = [{r["id"]: r for r in language_model.score_texts(docs, train, **k).collect()}
            for k in ({}, {"most_frequent": 3, "part_bytes": 2000})]
    for i, ws in tokens.items():
        r, s = runs[0][i], runs[1][i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in count for w in ws), total)
        assert math.isclose(r["base_score"], sum(math.log10((count[w] + 1) / (total + size + 1)) for w in ws))
        assert r["score"] == s["score"] < 0 and math.isclose(r["base_score"], s["base_score"])
    assert language_model.score_texts(docs, empty).where("n_known > 0").count() == 0


def test_next_words_have_at_most_probability_one(spark):
    rng = random.Random(2)
    rows = [(" ".join(f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(60)),) for _ in range(300)] + [("a b a b a c a",)]
    model = language_model.count_ngrams(spark.createDataFrame(rows, "text string"))
    held = language_model._send(model, list(range(2 * language_model.SEGMENTS))).value
    tokens, _ = language_model.tokens_of(np.frombuffer("\n".join(r[0] for r in rows).encode(), np.uint8),
                                         np.array([0, sum(len(r[0]) + 1 for r in rows) - 1]))
    count = Counter(tokens.tolist())
    count[int(language_model.END)] = len(rows)
    words = np.array([*count, 12345], np.uint64)  # the last one stands for all unknown words
    total = sum((1 << n.bit_length() - 1) + 1 for n in count.values()) + 1
    level = language_model.find_levels(words, 0, held)
    level[-1] = 0
    sums = []
    for before, known in zip(words, level):
        pair = language_model.find_levels(language_model.pairs_of(np.ravel(np.column_stack(
            [np.full(len(words), before), words])))[1::2], 1, held)
        pair[-1] = 0
        sums.append(language_model.token_probabilities(level, pair, np.full(len(words), known), total).sum())
    assert 0.4 < min(sums) and max(sums) <= 1


def test_source_mix(docs, empty):
    placed, slots = mixing.plan_mix(docs, block_words=16)
    used = {(r["number"], r["block"]): r["count"] for r in slots.groupBy("number", "block").count().collect()}
    taken, target, blocks = Counter(), {}, {}
    for r in placed.collect():
        words = (texts()[r["id"]] or "").split()
        for p in r["pieces"] or []:
            blocks.setdefault((r["number"], p["block"]), []).append(
                (r["begin"] + p["start"], words[p["start"]:p["start"] + p["words"]]))
        own = sum(p["words"] * used.get((r["number"], p["block"]), 0) for p in r["pieces"] or [])
        assert own <= 3 * r["size"] and sum(p["words"] for p in r["pieces"] or []) == r["size"]
        taken[r["source"]] += own
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 32 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(len((t or "").split()) for t in texts().values()))
    mixed = mixing.mix_texts(docs, block_words=16).collect()
    assert sum(len(r["text"].split()) for r in mixed) == sum(taken.values())
    cut = {key: " ".join(w for _, part in sorted(parts) for w in part) for key, parts in blocks.items()}
    expected = Counter()
    for key, times in used.items():
        expected[cut[key]] += times
    assert Counter(r["text"] for r in mixed) == expected
    assert mixing.mix_texts(empty).count() == 0


def test_permutation_is_one(spark):
    from pyspark.sql import functions as F
    for n in (1, 2, 97):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3)).alias("p")).collect()
        assert sorted(r["p"] for r in got) == list(range(n))


def test_quality_measures_and_bounds(spark, docs):
    got = {r["id"]: r for r in quality.text_statistics(docs, "doc_id", "text", "source", 5).collect()}
    for i, t in texts().items():
        w = (t or "").split()
        count = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {p for k in range(len(w) - 4) if count[tuple(w[k:k + 5])] > 1 for p in range(k, k + 5)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(again))
    from pyspark.sql import functions as F
    for k, n, p in ((0, 50, 0.1), (3, 100, 0.1), (12, 1000, 0.02)):
        tail = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert tail == pytest.approx(sum(math.comb(n, j) * p ** j * (1 - p) ** (n - j) for j in range(k + 1)), rel=1e-9)


def test_hosts(spark):
    urls = ["https://A.Example.org/es/1?x", "http://example.org/en/12", "x://org", "no url", None, "http://fr.com/fr/#a"]
    df = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    split = df.select(hosts.url_host(df.url).alias("h"), hosts.url_path(df.url).alias("p"))
    got = split.select("h", "p", hosts.longest_rule(split.h, split.p, hosts.RULES)["rule"]).collect()
    assert [tuple(r) for r in got] == [("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"),
                                       ("org", "", None), ("", "", None), ("", "", None), ("fr.com", "/fr/", "com/fr/")]
    rows = [("bad.a.com", False)] * 60 + [("new.a.com", None)] + [(f"h{i}.b.com", True) for i in range(200)]
    rep = {r["host"]: r for r in hosts.host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert rep["bad.a.com"]["upper"] < 0.5 < rep["h1.b.com"]["mean"] and rep["new.a.com"]["n"] == 0


def test_host_levels(spark):
    want = {"a.b.com.mx": ("com.mx", "b.com.mx"), "x.y.co.in": ("co.in", "y.co.in"), "www.example.com": ("com", "example.com"),
            "a.b.c.ck": ("c.ck", "b.c.ck"), "a.www.ck": ("ck", "www.ck"), "me.github.io": ("github.io", "me.github.io"),
            "a.b.unlisted": ("unlisted", "b.unlisted"), "com": ("com", "com"), "": ("", ""), "a.xn--p1ai": ("xn--p1ai", "a.xn--p1ai"),
            "www.shop.com:8080": ("com", "shop.com"), "me:pw@shop.com": ("com", "shop.com"), "10.0.0.1": ("10.0.0.1", "10.0.0.1"),
            "10.0.0.1:80": ("10.0.0.1", "10.0.0.1"), "[::1]:80": ("[::1]", "[::1]")}
    rows = spark.createDataFrame([(h,) for h in want], "host string")
    assert {r["host"]: (r["suffix"], r["domain"]) for r in hosts.with_levels(rows).collect()} == want
    own = hosts.with_levels(rows, ("b.unlisted",)).where("host = 'a.b.unlisted'").first()
    assert tuple(own) == ("a.b.unlisted", "b.unlisted", "a.b.unlisted")


def test_toxicity(spark):
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") * 3 + str(rng.randrange(50)) for _ in range(30))
    rows = [(i, plain() + (f". you zorgle{i % 9} ." if i % 4 == 0 else "."), int(i % 4 == 0)) for i in range(400)]
    grammar = toxicity.fit_grammar(spark.createDataFrame(rows, "id bigint, text string, toxic int"))
    tests = spark.createDataFrame([(1, "aaa1 Zorglement bbb2"), (2, plain()), (3, None), (4, "")], "doc_id bigint, text string")
    score = {r["id"]: r["score"] for r in toxicity.score_toxicity(tests, grammar).collect()}
    assert score[1] >= 0.5 > max(score[2], score[3], score[4]) and all(0 <= s <= 1 for s in score.values())
    # Nothing but the labels says which words are insults.
    assert all(s.startswith(b"zorg") for s in grammar["stems"])


def test_toxicity_reads_words_after_any_sign(spark):
    # Made-up insults and threats.
    offences = ["¡idiota!", "“moron”", "«idiot»", "so—stupid", "I will kill  you", "kill, you", "kill-you", "ÉTRONX"]
    grammar = {"stems": {s.encode(): 0.9 for s in ("idiot", "moron", "stupid", "étron")},
               "patterns": dict.fromkeys(toxicity.PATTERNS, 0.9), "none": 0.1}
    rows = [*enumerate(offences), (20, "“good” — évident"), (21, "kill. you")]
    score = {r["id"]: r["score"] for r in toxicity.score_toxicity(
        spark.createDataFrame(rows, "doc_id bigint, text string"), grammar).collect()}
    assert sorted(i for i, s in score.items() if s >= 0.5) == [*range(len(offences))] and score[20] == score[21] == 0.1


def test_toxicity_passes_over_no_match():
    rng = random.Random(3)
    parts = ["idiot", "IDIOT", "étron", "ÉTRON", "ΣΑΣΣ", "kill", "you", "İdiot", "a", "7", "_", " ", ",", ".", "“", "—", "é", "日", "\u0301", "ß"]
    column = pa.array(["".join(rng.choice(parts) for _ in range(rng.randrange(6))) for _ in range(20_000)] + [None])
    stems = {s.encode(): 0.9 for s in ("idiot", "étron", "σασς")}
    read = toxicity._texts_with(column, toxicity._stem_hashes({*stems, b"kill"}))
    match = np.array([bool(toxicity.matched_clauses(t or "", stems, {})) for t in column.to_pylist()])
    assert match.any() and not (match & ~read).any() and not read.all()


def test_toxicity_learns_from_short_texts(spark):
    # Made-up messages of under five words, and longer ones that share a passage.
    short = [(f"hi zorgle{i}" if i % 4 == 0 else f"hi friend{i}", int(i % 4 == 0)) for i in range(400)]
    shared = " ".join(f"word{i}" for i in range(12))
    long = [(f"{shared} " + " ".join(f"{'blarg' if i % 4 == 0 else 'kind'}{i}x{k}" for k in range(12)), int(i % 4 == 0))
            for i in range(400)]
    for rows in (short, long):
        grammar = toxicity.fit_grammar(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id bigint, text string, toxic int"))
        assert {b"zorgle", b"blarg"} & grammar["stems"].keys()


def test_toxicity_spares_words_that_begin_like_insults(spark):
    # Made-up labels: each insult is toxic, and nothing else is told apart.
    insults = ["pathetic", "disgusting", "disgraceful", "trash", "wortlos"]
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(9)) + (f" {insults[i % 5]}" if i % 2 else ""), i % 2) for i in range(1000)]
    grammar = toxicity.fit_grammar(spark.createDataFrame(rows, "id bigint, text string, toxic int"))
    texts = ["The path leads home.", "Das Wort steht im Text.", "Tras la lluvia sale el sol.", "A clever disguise.",
             "Pathetic!", "you disgusting thing"]
    score = {r["id"]: r["score"] for r in toxicity.score_toxicity(
        spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string"), grammar).collect()}
    assert [score[i] >= 0.5 for i in range(6)] == [False] * 4 + [True] * 2


@pytest.mark.parametrize("text,patterns", [
    ("You are not alone, idiot", ["aimed"]), ("He never came, you idiot", ["aimed"]), ("She is not an idiot", ["negated aimed"]),
    ("Not an idiot. What an idiot!", ["negated plain", "plain"]), ("He said you are an idiot", ["reported aimed"]),
    ("The idiot came home long before he said it", ["plain"]), ("idiot, you", ["aimed"]), ("I will murder you", ["threat"]),
    ("Ich werde dich töten", ["threat"]), ("I will not hurt you", ["negated threat"]), ("you kill time", []), ("kill. you", []),
])
def test_toxicity_reads_clauses_in_order(text, patterns):
    found = toxicity.matched_clauses(text, {b"idiot": 0.9}, toxicity.word_symbols())
    assert [p for p, _ in found] == patterns


def test_toxicity_merges_copies():
    text = " ".join(f"w{i}" for i in range(50))
    batch = pa.RecordBatch.from_arrays([pa.array([text, text, "one two", "one two", "one three", "", None]), pa.array([1] * 7)], ["text", "toxic"])
    family = next(toxicity._families(iter([batch]))).column(2).to_pylist()
    assert [family.index(f) for f in family] == [0, 0, 2, 2, 4, 5, 5]


def test_warc_derivatives(spark):
    body = b"<html><head><title>A &amp; B</title></head><!-- x --><p>One<br>two</p><script>no()</script></html>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    rows = spark.createDataFrame([(1, record), (2, None), (3, b"junk")], "id bigint, record binary")
    meta, text = sorted(warc.derivatives(rows, "id").collect(), key=lambda r: r["type"], reverse=True)
    meta, text = (text, meta) if meta["type"] == "conversion" else (meta, text)
    for r in (meta, text):
        _, fields, rest = warc.split_headers(bytes(r["record"]))
        new = rest[:int(warc.field(fields, "content-length"))]
        assert warc.field(fields, "WARC-Refers-To") == "<urn:x>" and warc.digest(new) == r["block_digest"]
        assert r["source_digest"] == warc.digest(body)
    assert new == b"One\ntwo" and text["record_id"].encode() in bytes(meta["record"])


@pytest.mark.parametrize("page", [
    "<head><title>T</title><body><p>Whole article text</p>",
    "<head><meta charset=utf-8><style>p {}</style><title>T</title><p>Whole article text",
    "<title>T</title>Whole article text",
    "<html><head><title>T</title><script>no()</script></head><body>Whole article text</body></html>",
])
def test_visible_text_of_pages_with_any_head(page):
    assert warc.visible_text(page) == "Whole article text"


def _chunked(data, size=100):
    parts = [data[i:i + size] for i in range(0, len(data), size)]
    return b"".join(b"%x;x=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


PAGE = "<p>Größe " + " ".join(f"word{i * i}" for i in range(3000))
RAW = PAGE.encode()


@pytest.mark.parametrize("fields,body", [
    ("", RAW),
    ("Content-Encoding: gzip", gzip.compress(RAW)),
    ("Content-Encoding: GZIP", gzip.compress(RAW[:500]) + gzip.compress(RAW[500:])),
    ("Content-Encoding: deflate", zlib.compress(RAW)),
    ("Content-Encoding: deflate", zlib.compress(RAW, wbits=-15)),
    ("Content-Encoding: br", pa.compress(RAW, "brotli", asbytes=True)),
    ("Content-Encoding: zstd", pa.compress(RAW, "zstd", asbytes=True)),
    ("Transfer-Encoding: chunked", _chunked(RAW)),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", _chunked(gzip.compress(RAW))),
    # Already decoded, though the headers still name the codings.
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", RAW),
    ("Content-Encoding: deflate", RAW),
    ("Content-Encoding: br", RAW),
])
def test_conversion_of_coded_responses(fields, body):
    block = f"HTTP/1.1 200 OK\r\nContent-Type: TEXT/HTML; Charset=UTF-8\r\n{fields}".strip().encode() + b"\r\n\r\n" + body
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    meta, text = warc.derive_records(record)
    assert warc.split_headers(text["record"])[2].strip().decode() == PAGE[3:]
    assert meta["source_digest"] == warc.digest(body)


def test_damaged_body_is_read_up_to_the_damage():
    body = gzip.compress(RAW)
    for part in (body[:-2000], body[:-2000] + b"\xff" * 2000):
        got = warc.decoded_body([("Content-Encoding", "gzip")], part)
        assert len(got) > len(RAW) // 2 and got[:len(RAW) // 2] == RAW[:len(RAW) // 2]
    assert warc.decoded_body([("Content-Encoding", "gzip")], gzip.compress(b"")) == b""


def test_near_copy_stage_keeps_one_row(spark, docs):
    kept = stages.drop_near_copies(spark, docs.union(docs), "")
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {1, 4, 5, 6, 7, 9, 10} <= set(ids) and not {2, 3, 8} & set(ids)


@pytest.mark.parametrize("end", [b"\r\n", b"\n"])
def test_pages_that_name_their_own_charset(end):
    page = "<html><head><meta charset='iso-8859-1'></head><p>Größe</p>".encode("latin-1")
    record = end.join([b"WARC/1.0", b"WARC-Type: response", b"", b"HTTP/1.1 200 OK", b"Content-Type: text/html", b"", page])
    assert "Größe".encode() in next(r["record"] for r in warc.derive_records(record) if r["type"] == "conversion")
