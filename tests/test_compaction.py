"""Folding an update log, against taking each key's newest entry. All entries are made up."""

import random
import tempfile

import pytest

from conftest import rows_of
from tallyframe.streaming.compaction import ENTRIES, ChangeTable


def entries(batches):
    rng = random.Random(2)
    return [(b * 100 + k, b, f"s{k % 3}", k, rng.choice([None, 1, 2, 3]), rng.random() < 0.3)
            for b in batches for k in rng.sample(range(12), 6)]


def newest(rows):
    last = {}
    for row in sorted(rows, key=lambda r: (r[1], r[0])):
        last[row[2], row[3]] = row
    return sorted([(s, k, r[4], r[1]) for (s, k), r in last.items() if not r[5]], key=repr)


@pytest.fixture
def table(spark):
    return ChangeTable(spark, tempfile.mkdtemp(prefix="changes-", dir="/tmp"))


def test_folding_changes_no_contents(spark, table):
    make = lambda rows: spark.createDataFrame(rows, ENTRIES)
    assert table.read().collect() == [] and table.fold() == {"rows_before": 0, "rows_after": 0}
    rows = entries(range(2, 20, 2))
    table.land(make(rows[30:]))
    table.land(make(rows[:35]))  # out of order, partly written again
    assert rows_of(table.read()) == newest(rows)
    # Batches after the cut stay in the log.
    left = sum(r[1] > 11 for r in rows[30:] + rows[:35])
    report = table.fold(through=11)
    assert rows_of(table.read()) == newest(rows)
    assert report["rows_before"] == len(rows) + 5 and report["rows_after"] == len(newest([r for r in rows if r[1] <= 11])) + left
    report = table.fold()
    assert rows_of(table.read()) == newest(rows) and report["rows_after"] == len(newest(rows))
    # A folded batch lands again: removed keys stay removed.
    table.land(make(rows[:12]))
    assert rows_of(table.read()) == newest(rows)
    more = entries(range(30, 33))
    table.land(make(more))
    assert rows_of(table.read()) == newest(rows + more)
    before = table.read()
    table.fold()
    assert table.clean() == []
    assert rows_of(before) == rows_of(table.read()) == newest(rows + more)


def test_a_stopped_fold_is_repeated(spark, table, monkeypatch):
    rows = entries(range(5))
    table.land(spark.createDataFrame(rows, ENTRIES))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tallyframe.streaming.compaction.write_text_file", stop)
        table.fold()
    assert table.manifest()[0] == 0 and rows_of(table.read()) == newest(rows)
    other = ChangeTable(spark, table.folder)
    other.fold()
    other.land(spark.createDataFrame(entries([9]), ENTRIES))
    other.fold()
    assert rows_of(table.read()) == newest(rows + entries([9]))
    # What another run wrote is named, not removed.
    assert len(other.clean()) == 2 and rows_of(table.read()) == newest(rows + entries([9]))
