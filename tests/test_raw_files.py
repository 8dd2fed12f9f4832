"""Raw files as tables, and a job that reads them. The posts are made up."""

import os
import tempfile

from tallyframe.jobs import main
from tallyframe.sources.rawfiles import read_whole_csv


def test_csv_cells_stay_whole(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="raw-", dir="/tmp"), "posts.csv")
    with open(path, "w", newline="") as f:
        f.write('id,text,reason\n1," a, ""b""\nc ",\n,"",x\nbad,\\,"y"\n')
    rows = read_whole_csv(spark, path, {"id": "bigint"}).collect()
    assert [tuple(r) for r in rows] == [(1, ' a, "b"\nc ', ""), (None, "", "x"), (None, "\\", "y")]


def test_job_reads_raw_lines(spark):
    base = tempfile.mkdtemp(prefix="raw-", dir="/tmp")
    with open(f"{base}/links.txt", "w", newline="") as f:
        f.write("a b 0.5\r\nb c 1\rc a\na c 0.75\n")
    main(["protein_expected_degree_report", f"{base}/tables", f"{base}/out", "--raw", f"protein_links={base}/links.txt"])
    assert sorted(r.value for r in spark.read.text(f"{base}/out/result").collect()) == ["b\t1.5", "c\t1.75"]
    aside = spark.read.parquet(f"{base}/tables/protein_link_lines_set_aside.parquet")
    assert [r.line for r in aside.collect()] == ["c a"]
