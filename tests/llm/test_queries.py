"""The queries on training text, column by column, against plain versions.

All texts, credentials and pages are made up for these tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tallyframe.llm import benchmarks, credentials, hosts, language_model, mixing, quality, similar, substrings

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def make_texts() -> dict:
    rng = random.Random(4)
    words = [f"{rng.choice(['Wind', 'ähre', 'tal', 'see'])}{i}" for i in range(120)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, exam = say(40), "What is the tallest hill of the small island in the north sea"
    out = {1: None, 2: "", 3: " \n ", 4: "Two words", 5: "two\twords", 6: shared, 7: shared, 8: say(30) + "\n" + shared,
           9: f"{say(12)}, {exam}! {say(5)}", 10: exam.upper(), 11: "line one\nline one\n\nline # one | " + say(9),
           12: 'Api-Key token="abc123def" PASSWORD: hunter22 secret=abc', 13: "AKIA" + "Q7" * 10 + " and " + "0f" * 14 + " AKIA12",
           14: "a b c d e " * 8, 15: "short quiz"}
    return out | {i: say(rng.randrange(5, 80)) for i in range(16, 60)}


TEXTS = make_texts()
ITEMS = {1: "what is the tallest hill of the small island in the north", 2: "Short quiz", 3: None, 10: "tallest hill of the small island in the north sea"}
URLS = {1: "https://A.org/x?y", 2: "http://www.example.org/es/1", 3: "http://example.org/en/12", 4: "http://b.com/fr/3#z", 5: "http://b.com/de/4",
        6: "http://b.net/5", 7: None, 8: "no address", 9: "http://b.com", 10: "http://notexample.org/es/1"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    save([(i, t, [None, "web", "books"][i % 3], "en") for i, t in TEXTS.items()], "doc_id long, text string, source string, lang string", "documents")
    save(list(ITEMS.items()), "item_id long, text string", "benchmark")
    save(list(URLS.items()), "page_id long, url string", "pages")
    save([(i, i % 2, 0 if i % 5 else 1) for i in TEXTS], "doc_id long, quality int, toxic int", "labels")
    return folder


def answers(df, key="doc_id") -> dict:
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_page_verdicts(spark, tables):
    want = {1: ("a.org", "/x", "org/", "allow"), 2: ("www.example.org", "/es/1", "example.org/es/", "block"),
            3: ("example.org", "/en/12", "example.org/en/1", "block"), 4: ("b.com", "/fr/3", "com/fr/", "allow"),
            5: ("b.com", "/de/4", "com/de/", "block"), 6: ("b.net", "/5", None, None), 7: ("", "", None, None),
            8: ("", "", None, None), 9: ("b.com", "", None, None), 10: ("notexample.org", "/es/1", "org/", "allow")}
    got = answers(hosts.page_verdicts(spark, tables), "page_id")
    assert got.keys() == want.keys()
    for i, (host, path, rule, verdict) in want.items():
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] in ([verdict] if verdict else ["allow", "block"])


def test_repeated_passages(spark, tables):
    seen, got = set(), answers(substrings.repeated_passages(spark, tables))
    for i, text in sorted(TEXTS.items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(raw[p:p + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        assert tuple(got[i])[:5] == (i, len(raw), sum(gone), len(re.findall(b"\1+", gone)), sha(kept))


def test_contaminated_documents(spark, tables):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    got = answers(benchmarks.contaminated_documents(spark, tables))
    for i, text in TEXTS.items():
        words, hit, items = cut(text), set(), set()
        for item, wanted in ((k, cut(t)) for k, t in ITEMS.items()):
            n = min(10, len(wanted))
            windows = {tuple(wanted[p:p + n]) for p in range(len(wanted) - n + 1)} if n else set()
            for p in range(len(words) - n + 1):
                if tuple(words[p:p + n]) in windows:
                    hit.update(range(p, p + n))
                    items.add(str(item))
        assert tuple(got[i])[:6] == (i, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))


def test_credentials(spark, tables):
    forms = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    got = answers(credentials.credentials(spark, tables))
    for i, text in TEXTS.items():
        # A span covers the whole match, with the name that the value is given to.
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, form, g, least) in enumerate(forms)
                       for m in re.finditer(form, text or "") if len(m[g]) >= least)
        count = Counter(kind for *_, kind in spans)
        listed = [f"{kind}:{a}:{b}" for a, _, b, kind in spans]
        assert (got[i]["n_assign"], got[i]["n_access"], got[i]["n_hex"]) == (count["assign"], count["access"], count["hex"])
        assert got[i]["base_sha256"] == sha(",".join(listed)) and set(listed) <= set(got[i]["spans"].split(","))


def test_quality_verdicts(spark, tables):
    got = answers(quality.quality_verdicts(spark, tables))
    for i, text in TEXTS.items():
        words = SPACED.findall(text or "")
        windows = [tuple(words[p:p + 5]) for p in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {q for p, w in enumerate(windows) if count[w] > 1 for q in range(p, p + 5)}
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_symbols"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert got[i]["base_failed"] == failed and not (failed and got[i]["kept"])


def test_text_probabilities(spark, tables):
    held_out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = {i: [*SPACED.findall((t or "").translate(LOWER)), ""] for i, t in TEXTS.items()}
    count = Counter(w for i, ws in tokens.items() if not held_out(i) for w in ws)
    total = sum(count.values())
    got = answers(language_model.text_probabilities(spark, tables))
    for i, ws in tokens.items():
        assert tuple(got[i])[:5] == (i, held_out(i), len(ws), sum(w in count for w in ws), total)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in ws))
        assert got[i]["score"] < 0


def test_mixture(spark, tables):
    size = {i: len(SPACED.findall(t or "")) for i, t in TEXTS.items()}
    of = lambda i: [None, "web", "books"][i % 3]
    sizes = Counter()
    for i, n in size.items():
        sizes[of(i)] += n
    # No source reaches three times its size here.
    target = {s: sum(sizes.values()) * w / 8 for s, w in (("books", 5), ("web", 2), (None, 1))}
    assert all(target[s] < 3 * sizes[s] for s in sizes)
    got, taken = answers(mixing.mixture(spark, tables)), Counter()
    for i, n in size.items():
        assert tuple(got[i])[:3] == (i, n, sizes[of(i)]) and got[i]["target"] == pytest.approx(target[of(i)])
        assert 0 <= got[i]["taken"] <= 3 * n
        taken[of(i)] += got[i]["taken"]
    assert all(abs(taken[s] - target[s]) <= 128 for s in sizes)


def test_near_copies(spark, tables):
    sets = {}
    for i, t in TEXTS.items():
        ws = SPACED.findall((t or "").translate(LOWER))
        sets[i] = {tuple(ws[p:p + 3]) for p in range(max(1, len(ws) - 2))} if ws else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = answers(similar.near_copies(spark, tables))
    assert {i: tuple(r)[:3] for i, r in got.items()} == {i: (i, len(sets[i]), group[i]) for i in sets}
