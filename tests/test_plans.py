"""Physical-plan checks: Python runs only in the jobs whose rule needs it,
no window runs without a partition key, and scans read only what they need."""

import pytest

from tallyframe.operators import eventlog, linalg
from tallyframe.plans import  films, matrix, wards, web

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark, small):
    plan = _plan(films.film_duration_by_country_report(spark, small))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(matrix.matvec_dense_report(spark, small))
    assert "PushedFilters: [IsNotNull(matrix_name), EqualTo(matrix_name,A)]" in plan
    plan = _plan(web.in_degree(spark, small))
    assert "ReadSchema: struct<line:string>" in plan


def test_degree_report_reads_the_links_once(spark, scratch):
    # Made-up lines: repeats, a self-link, an empty page name, and lines that hold no link.
    lines = ["# pages", "a\tb", "a\tb", "b\tb\r", "\tc", None, "", "x"]
    spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string").write.parquet(f"{scratch}/links/web_links.parquet")
    report = web.web_degree_report(spark, f"{scratch}/links")
    assert sorted(tuple(r) for r in report.collect()) == [
        ("high_degree", "a", 2), ("high_degree", "b", 4), ("top_in", "b", 3), ("top_in", "c", 1),
        ("top_out", "", 1), ("top_out", "a", 2), ("top_out", "b", 1)]
    final = _plan(report).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1, final


def test_waiting_times_read_the_events_once(spark, small):
    times = wards.ward_waiting_times(spark, small)
    times.collect()
    final = _plan(times).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1, final


@pytest.mark.parametrize("patients_span", [2, 1 << 16])
def test_waiting_times_of_odd_events(spark, patients_span):
    # Made-up events: copies, one of them without its number, and rows without unit, seq or number.
    events = spark.sql("""
        SELECT event_id, unit_id, seq, timestamp_seconds(10 * event_id) AS ts, is_arrival, n FROM VALUES
        (1, 1L, 1L, true, 3L), (1, 1L, 1L, true, null), (2, 1L, 2L, true, 9L), (2, 1L, 2L, true, 9L), (3, 1L, 3L, false, 5L),
        (4, 1L, 4L, false, 2L), (5, 1L, 5L, true, null), (6, 1L, 6L, true, 4L), (7, null, 1L, true, 2L), (8, 2L, null, true, 1L),
        (9, 2L, 1L, false, 3L), (10, 2L, 2L, true, 5L) AS t(event_id, unit_id, seq, is_arrival, n)""").coalesce(1)
    times = eventlog.waiting_times(events, 5, patients_span=patients_span)
    assert sorted(tuple(r) for r in times.collect()) == [
        (1, 1, 3, 1, 0.0), (1, 2, 9, 4, 20.0), (1, 6, 4, None, None), (2, 2, 5, 2, 0.0)]


def test_cells_stay_where_they_are_if_the_vector_is_small(spark):
    # The vector's 100 entries are below this limit, but its unfiltered source is above it.
    cells = spark.range(100_000).selectExpr("id div 100 AS i", "id % 100 AS j", "1L AS value")
    vector = spark.range(100_000).where("id < 100").selectExpr("id AS j", "2L AS value")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        product = linalg.matvec(cells, vector)
        assert {r.value for r in product.collect()} == {200}
        final = _plan(product).split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert final.count("Exchange hashpartitioning(j") == 1, final  # the vector's own


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_product_of_odd_cells(spark, limit):
    # Made-up cells: missing parts, a repeated one, and some before and after the vector's entries.
    cells = spark.createDataFrame([(1, 2, 3), (1, 2, 3), (1, 0, 5), (2, 9, 4), (2, None, 4), (3, 3, None), (None, 3, 2), (4, 3, -2), (4, 4, 7)],
                                  "i bigint, j bigint, value bigint")
    vector = spark.createDataFrame([(2, 10), (3, 1), (4, 0), (5, 6), (None, 8), (6, None)], "j bigint, value bigint")
    rows = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "i bigint")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        found = [sorted(map(tuple, linalg.matvec(cells, x, row_ids=ids).collect()), key=str)
                 for x, ids in ((vector, rows), (vector, None), (vector.limit(0), rows))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == [[(1, 60), (1, 60), (2, 0), (3, 0), (4, -2), (None, 0)], [(1, 60), (4, -2), (None, 2)],
                     [(1, 0), (1, 0), (2, 0), (3, 0), (4, 0), (None, 0)]]
