"""Writers: round trips through new temporary folders and report formats."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from tallyframe.plans import books, proteins
from tallyframe.sources.readers import read_key_values


def _out():
    return tempfile.mkdtemp(prefix="sink-", dir="/tmp")


def test_numeronym_report_file(spark, small):
    out = os.path.join(_out(), "num")
    books.write_numeronym_report(spark, small, out, min_count=10)
    back = read_key_values(spark, out, "numeronym string, count bigint")
    assert rows_of(back) == rows_of(books.numeronym_report(spark, small, 10))


def test_protein_three_phase_job_cleans_up(spark, small):
    out = _out()
    proteins.write_protein_expected_degree_report(spark, small, out)
    assert sorted(os.listdir(out)) == ["mean", "result"]
    back = read_key_values(spark, f"{out}/result", "node string, expected_degree double")
    want = proteins.protein_expected_degree_report(spark, small)
    assert rows_of(back) == rows_of(want)


def test_text_readers(spark):
    from tallyframe.operators import eventlog
    from tallyframe.sources.readers import read_command_log, read_csv, read_weighted_edges, weighted_edge_rejects
    folder = _out()
    # A made-up request log: one store per file, one "op [key [value]]" per line.
    with open(os.path.join(folder, "store-a.txt"), "w") as f:
        f.write("1 22 23\n1 105 100\n3 22\n2 105\n3 105\n0\n3 22\n")
    log = read_command_log(spark, os.path.join(folder, "store-a.txt"))
    rows = [(r.seq, r.op, r.key, r.value) for r in log.orderBy("seq").collect()]
    assert rows[0] == (1, 1, 22, 23) and rows[5] == (6, 0, -1, -1)
    answers = eventlog.kv_responses(log.withColumn("request_id", F.col("seq")))
    assert [r.response for r in answers.orderBy("seq").collect()] == [1, 1, 23, 1, 0, 0]
    for name in ("a", "b"):  # files of one name in two folders are two stores
        os.makedirs(os.path.join(folder, "logs", name))
        with open(os.path.join(folder, "logs", name, "log.txt"), "w") as f:
            f.write("1 2 3\n")
    assert {r.store_id for r in read_command_log(spark, os.path.join(folder, "logs")).collect()} == {"a/log", "b/log"}
    edges_path = os.path.join(folder, "edges.txt")
    with open(edges_path, "w") as f:
        f.write("1 2 0.6\n1 3 0.9 more\n1 4\n1 5 \n1 6 x\n")
    assert rows_of(read_weighted_edges(spark, edges_path)) == [("1", "2", 0.6), ("1", "3", 0.9)]
    assert [r.line for r in weighted_edge_rejects(spark, edges_path).collect()] == ["1 4", "1 5 ", "1 6 x"]
    csv_path = os.path.join(folder, "posts.csv")
    with open(csv_path, "w") as f:
        f.write("tweet_id,airline,text\n1,Aerova,\"late, again\"\n")
    assert [tuple(r) for r in read_csv(spark, csv_path).collect()] == [(1, "Aerova", "late, again")]


def test_ship_package_once(spark):
    from tallyframe.session import ship_package
    ship_package(spark)
    ship_package(spark)

    def probe(batches):
        import pandas as pd

        import tallyframe.operators.eventlog as eventlog  # comes from the shipped package
        for _ in batches:
            yield pd.DataFrame({"ok": [eventlog.KV_PUT == 1]})

    assert spark.range(4).mapInPandas(probe, "ok boolean").first().ok
