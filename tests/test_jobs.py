"""Every report job of the command-line runner writes its output, and a
second run replaces the first."""

import os
import tempfile

import pytest

from tallyframe.jobs import JOBS, main


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_writes_output(spark, small, job):
    out = os.path.join(tempfile.mkdtemp(prefix="job-", dir="/tmp"), job)
    JOBS[job](spark, small, out)
    JOBS[job](spark, small, out)
    written = [f for _, _, files in os.walk(out) for f in files if not f.startswith((".", "_"))]
    assert written


def test_kmer_report_lines_are_sorted(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="job-", dir="/tmp"), "kmers")
    main(["kmer_report", small, out, "--master", "local[2]"])
    lines = [r.value for r in spark.read.text(out).collect()]
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys) and all(len(line.split("\t")) == 2 for line in lines)
