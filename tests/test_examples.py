"""Worked examples for each operator, built from small rows in the test.
The texts, logs and link lists below are made up for the tests."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from conftest import rows_of
from tallyframe.operators import eventlog, films, graph, kmers, ledger, linalg, text


def test_tokenizer_profiles_differ(spark):
    df = spark.createDataFrame([("Don't re-use 221B café!",)], "t string")
    from tallyframe.functions.text import words
    got = {p: df.select(words(F.col("t"), p).alias("w")).first().w
           for p in ("letters", "no_punct", "message", "title")}
    assert got["letters"] == ["dont", "reuse", "b", "caf"]
    assert got["no_punct"] == ["dont", "reuse", "b", "café"]
    assert got["message"] == ["dont", "reuse", "b", "caf"]
    assert got["title"] == ["don't", "re-use", "221b", "café!"]


def test_numeronyms(spark):
    df = spark.createDataFrame([("Shorten, SHORTEN! an it's localization",), (None,)], "t string")
    got = dict(rows_of(text.numeronym_counts(df, "t")))
    assert got == {"s5n": 2, "i1s": 1, "l10n": 1}
    assert dict(rows_of(text.numeronym_counts(df, "t", min_count=2))) == {"s5n": 2}


def test_word_length_orders_by_unrounded_mean(spark):
    df = spark.createDataFrame([("Apple an 221B bee, été",)], "t string")
    rows = [tuple(r) for r in text.avg_word_length(df, "t").collect()]
    assert rows == [("a", 3.5), ("é", 3.0), ("b", 2.0)]


def test_round_half_up(spark):
    from tallyframe.functions.numbers import round_half_up
    v = spark.range(1).select(round_half_up(F.lit(201 / 200)).alias("v")).first().v
    assert v == 1.0


FEEDBACK = [
    ("A", "negative", "Late", 0.9, "Late, late!"),
    ("A", "negative", "Late", 0.5, "@air late"),
    ("A", "negative", "Bag", 0.6, None),
    ("B", "positive", None, None, "Thanks crew"),
]


def test_top_words_and_reasons(spark):
    df = spark.createDataFrame(FEEDBACK, "g string, label string, reason string, conf double, text string")
    top = rows_of(text.top_words_by_label(df, "text", "label", ["positive", "negative", "neutral"], k=1))
    assert top == [("negative", "late", 3), ("positive", "crew", 1)]
    assert rows_of(text.top_reason_by_group(df, "g", "reason", "conf")) == [("A", "Bag", 1)]
    shares = rows_of(text.reason_counts(df, "g", "reason", "conf"))
    assert shares == [("A", "Bag", 1, 0.5), ("A", "Late", 1, 0.5)]


def test_kmers_with_and_without_last_window(spark):
    df = spark.createDataFrame([("ACGT",), ("A",), ("",), ("ACGT\r",)], "s string")
    full = dict(rows_of(kmers.kmer_counts(df, "s")))
    assert full == {k: 2 for k in ["AC", "CG", "GT", "ACG", "CGT", "ACGT"]}
    short = dict(rows_of(kmers.kmer_counts(df, "s", include_last=False)))
    assert short == {"AC": 2, "CG": 2, "ACG": 2}


def test_kmer_total_law(spark, small):
    from tallyframe.sources.readers import read_table
    frags = read_table(spark, small, "dna_fragments").select("sequence")
    counts = kmers.kmer_counts_with_length(frags, "sequence")
    got = dict(rows_of(counts.groupBy("k").agg(F.sum("count"))))
    seqs = [r.sequence[:-1] if r.sequence.endswith("\r") else r.sequence for r in frags.collect()]
    for k in (2, 3, 4):
        assert got[k] == sum(max(len(s) - k + 1, 0) for s in seqs)


MOVIE_LINES = [
    (0, "id,title,year,duration,genres,premiere,score,extra,countries"),
    (1, 't1,"One, Two",2001,100 min,"Drama, War",x,9,x,"USA, UK"'),
    (2, "t2,Three,2001,50 min,Drama,x,8.5,x,USA"),
    (3, "t3,Four,2002,N/A,Comedy,x,8,x,France"),
    (4, "t4,too,short"),
    (5, ""),
]


def test_film_records(spark):
    lines = spark.createDataFrame(MOVIE_LINES, "line_no bigint, line string")
    typed = films.clean_film_records(lines)
    assert rows_of(films.duration_by_country(typed)) == [("UK", 100), ("USA", 150)]
    assert rows_of(films.top_rated_by_year_genre(typed)) == [(2001, "Drama", "2001_Drama", 2),
                                                             (2001, "War", "2001_War", 1)]
    ints = films.clean_film_records(lines, integer_scores=True)
    assert rows_of(films.top_rated_by_year_genre(ints)) == [(2001, "Drama", "2001_Drama", 1),
                                                            (2001, "War", "2001_War", 1)]
    assert rows_of(films.film_record_rejects(lines)) == [(4, 3, "t4,too,short"), (5, 1, "")]
    first = typed.filter("line_no = 1").first()
    assert first.title == "One, Two" and first.genres == ["Drama", "War"] and first.countries == ["USA", "UK"]


def test_directed_degrees(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "c"), ("c", "c"), ("a", "d")], "src string, dst string")
    deg = graph.total_degree(edges)
    assert {r.node: r.degree for r in deg.collect()} == {"a": 3, "b": 3, "c": 3, "d": 1}
    assert rows_of(graph.high_degree_count(deg)) == [(2.5, 3)]
    cycle = spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")
    assert sorted(r.node for r in graph.at_or_above_mean(graph.total_degree(cycle)).collect()) == ["a", "b"]
    empty = spark.createDataFrame([], "src string, dst string")
    assert rows_of(graph.degree_stats(graph.total_degree(empty))) == [(0, 0, None)]
    assert rows_of(graph.high_degree_count(graph.total_degree(empty))) == [(None, 0)]


def test_link_line_parsing(spark):
    lines = spark.createDataFrame([(1, "# comment"), (2, "1\t2\r"), (3, "5"), (4, ""), (5, "3\t4\t9")],
                                  "line_no bigint, line string")
    assert rows_of(graph.link_edges(lines, keep=["line_no"])) == [(2, "1", "2", 0), (5, "3", "4", 1)]
    assert rows_of(graph.malformed_link_lines(lines, keep=["line_no"])) == [(3, "5"), (4, "")]


PROB_EDGES = [("1", "2", 0.6), ("1", "3", 0.9), ("2", "3", 0.2), ("3", "4", 0.75), ("2", "5", 0.2), ("4", "5", 0.8),
              ("6", "7", None), ("6", "7", float("nan"))]


@pytest.mark.parametrize("threshold,expected,high", [
    (0.0, {"1": 1.5, "2": 1.0, "3": 1.85, "4": 1.55, "5": 1.0}, {"1", "3", "4"}),
    (0.8, {"1": 0.9, "3": 0.9, "4": 0.8, "5": 0.8}, {"1", "3"}),
    (0.95, {}, set()),
])
def test_expected_degree(spark, threshold, expected, high):
    links = spark.createDataFrame(PROB_EDGES, "protein_a string, protein_b string, p double")
    deg = graph.expected_degree(links, threshold)
    got = {r.node: round(r.expected_degree, 9) for r in deg.collect()}
    assert got == expected
    assert {r.node for r in graph.at_or_above_mean(deg, "expected_degree").collect()} == high


def test_matvec_both_layouts(spark):
    rows = spark.createDataFrame([(0, [1, 0, 2, 0]), (1, [0, 3, 0, 4]), (2, [0, 0, 5, 0]), (3, [6, 0, 0, 7])],
                                 "i bigint, vals array<bigint>")
    x = spark.createDataFrame([(0, [2, 5, 1, 8])], "i bigint, vals array<bigint>")
    want = [(0, 4), (1, 47), (2, 5), (3, 68)]
    assert rows_of(linalg.matvec_dense(rows, x)) == want
    cells = linalg.dense_to_cells(rows)
    vec = linalg.dense_to_cells(x).select("j", "value")
    assert rows_of(linalg.matvec(cells, vec, row_ids=rows.select("i"))) == want


def test_matvec_dense_fails_on_length_mismatch(spark):
    rows = spark.createDataFrame([(0, [1, 2, 3])], "i bigint, vals array<bigint>")
    x = spark.createDataFrame([(0, [1, 2])], "i bigint, vals array<bigint>")
    with pytest.raises(Exception):
        linalg.matvec_dense(rows, x).collect()


# The request log of the key-value store example: put 22=23, put 105=100,
# put 34908=99, get, delete, get, get 22, delete 105, get 105, end.
KV_LOG = [(1, 1, 22, 23), (2, 1, 105, 100), (3, 1, 34908, 99), (4, 3, 34908, None), (5, 2, 34908, None),
          (6, 3, 34908, None), (7, 3, 22, None), (8, 2, 105, None), (9, 3, 105, None), (10, 0, None, None),
          (11, 1, 7, 7)]


def _kv_frame(spark):
    rows = [("s", seq, seq, op, key, val) for seq, op, key, val in KV_LOG]
    rows.append(("s", 3, 3, 1, 34908, 99))  # an exact copy of request 3
    return spark.createDataFrame(rows, "store_id string, seq bigint, request_id bigint, op int, key int, value int")


@pytest.mark.parametrize("span", [1 << 22, 2, 3])
def test_kv_replay(spark, span):
    log = _kv_frame(spark)
    got = [r.response for r in eventlog.kv_responses(log, bucket_span=span).orderBy("seq").collect()]
    assert got == [1, 1, 1, 99, 1, 0, 23, 1, 0, 0]
    assert rows_of(eventlog.kv_snapshot(log)) == [("s", 22, 23)]
    stats = eventlog.kv_store_stats(eventlog.kv_replay_detail(log, bucket_span=span), eventlog.kv_snapshot(log))
    assert rows_of(stats) == [("s", 10, 3, 2, 4, 2, 1, 1)]


def test_ledger_example(spark):
    cmds = spark.createDataFrame(
        [(7, 1, 1, "ADD", 60), (7, 2, 2, "ADD", 50), (7, 3, 3, "REMOVE", 1000), (7, 4, 4, "REMOVE", 999),
         (7, 5, 5, "NOOP", 5), (7, 5, 5, "NOOP", 5), (8, 1, 9, "ADD", 10)],
        "account_id bigint, seq bigint, command_id bigint, command string, amount bigint")
    opening = spark.createDataFrame([(7, 950), (9, 5)], "account_id bigint, balance bigint")
    out = ledger.bounded_ledger(cmds, opening)
    got = [(r.reason, r.balance) for r in out.orderBy("seq").collect()]
    assert got == [("overflow", 950), ("ok", 1000), ("underflow", 1000), ("ok", 1), ("unknown", 1)]
    assert rows_of(ledger.ledger_balances(out, opening)) == [(7, 1), (9, 5)]
    assert rows_of(ledger.ledger_outcome_counts(out, opening)) == [(7, 5, 2, 1, 1, 1), (9, 0, 0, 0, 0, 0)]


OCCUPANCY = [(1, False, 2), (2, True, 3), (3, True, 9), (4, False, 8), (5, False, 4), (6, False, 9)]
OCCUPANCY_STATES = [(0, 0, 0, 0), (3, 0, 0, 3), (5, 7, 0, 12), (5, 2, 5, 12), (3, 0, 9, 12), (0, 0, 12, 12)]


@pytest.mark.parametrize("span", [1 << 22, 1, 2, 4])
def test_occupancy_example(spark, span):
    import datetime
    t0 = datetime.datetime(2024, 3, 1)
    rows = [(10, seq, seq, t0 + datetime.timedelta(seconds=seq), arr, n) for seq, arr, n in OCCUPANCY]
    rows.append(rows[2])  # an exact copy
    ev = spark.createDataFrame(rows, "unit_id bigint, seq bigint, event_id bigint, ts timestamp, "
                                     "is_arrival boolean, n bigint")
    tl = eventlog.occupancy_timeline(ev, 5, bucket_span=span)
    got = [(r.occupied, r.waiting, r.served, r.arrived) for r in tl.orderBy("seq").collect()]
    assert got == OCCUPANCY_STATES
    assert rows_of(eventlog.occupancy_summary(tl)) == [(10, 6, 0, 0, 12, 12, True)]
    assert rows_of(eventlog.occupancy_peaks(tl)) == [(10, 6, 5, 7, 3)]


def test_bucketed_scans_match_single_bucket(spark, medium):
    from tallyframe.plans import kvstore, wards
    assert rows_of(wards.ward_occupancy_report(spark, medium, bucket_span=5000)) == rows_of(
        wards.ward_occupancy_report(spark, medium))
    assert rows_of(kvstore.kv_store_replay(spark, medium, bucket_span=5000)) == rows_of(
        kvstore.kv_store_replay(spark, medium))


def test_heavy_hitters_error_bound(spark, medium):
    from tallyframe.operators.sketches import heavy_hitters
    from tallyframe.plans import books
    occ = text.numeronyms(spark.read.parquet(f"{medium}/book_lines.parquet"), "text").repartition(8)
    exact = dict(rows_of(occ.groupBy("numeronym").count()))
    n = sum(exact.values())
    k = 20
    # A small sketch makes the bound bite; its error is at most 3.5 n / size.
    size = 512
    bound = 3.5 * n / size
    est = dict(rows_of(heavy_hitters(occ, "numeronym", k, max_items_tracked=size)))
    kth = sorted(exact.values(), reverse=True)[k - 1]
    assert len(est) == k
    for item, e in est.items():
        assert abs(e - exact[item]) <= bound
        assert exact[item] >= kth - 2 * bound
    for item, c in exact.items():
        if c > kth + 2 * bound:
            assert item in est
    top = dict(rows_of(books.approx_top_numeronyms(spark, medium, k=10)))
    tenth = sorted(exact.values(), reverse=True)[9]
    assert len(top) == 10
    assert all(abs(top[i] - exact[i]) <= 0.001 * n and exact[i] >= tenth - 0.002 * n for i in top)


def test_approx_distinct_and_quantiles(spark, medium):
    from tallyframe.plans import kvstore, web
    exact = web.edges(spark, medium).select(F.explode(F.array("src", "dst")).alias("n")).distinct().count()
    est = web.approx_distinct_pages(spark, medium).first().distinct_nodes
    assert abs(est - exact) <= 0.02 * exact
    keys = dict(rows_of(spark.read.parquet(f"{medium}/kv_requests.parquet").groupBy("store_id")
                        .agg(F.countDistinct("key"))))
    for store, approx in rows_of(kvstore.approx_kv_distinct_keys(spark, medium)):
        assert abs(approx - keys[store]) <= 0.02 * keys[store]
    degrees = sorted(r.degree for r in web.total_degree(spark, medium).collect())
    n = len(degrees)
    for q, v in rows_of(web.approx_degree_quantiles(spark, medium)):
        assert sum(d < v for d in degrees) <= (q + 0.01) * n
        assert sum(d <= v for d in degrees) >= (q - 0.01) * n


def test_approx_distinct_of_only_nulls(spark):
    from tallyframe.operators.sketches import approx_distinct
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1), ("b", 2), ("b", 2)], "g string, k int")
    assert rows_of(df.groupBy("g").agg(approx_distinct(F.col("k")))) == [("a", 0.0), ("b", 2.0)]
