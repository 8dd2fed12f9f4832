"""Streaming jobs: input lands as several files in two rounds with a
restart in between; after everything has arrived each result table must
equal its batch form. Files are cut in event-time order, so later files
hold requests whose seq is lower than ones already applied."""

import os
import tempfile
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import TABLES, rows_of, sql_rows
from tallyframe.plans import airline, books, dna, kvstore, ledger, proteins, streams, wards, web
from tallyframe.session import job_folder


def _land(src_table: str, folder: str, parts: range, pieces: int = 6, order: str | None = None):
    table = pq.read_table(src_table)
    if order:
        table = table.sort_by(order)
    bounds = np.linspace(0, table.num_rows, pieces + 1).astype(int)
    for i in parts:
        chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))


def _run_twice(spark, base, name, fn, order=None, **kwargs):
    src = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    run_id = os.path.basename(src)
    path = os.path.join(base, f"{name}.parquet")
    _land(path, src, range(0, 3), order=order)
    fn(spark, base, run_id=run_id, source=src, max_files_per_trigger=1, **kwargs)
    _land(path, src, range(3, 6), order=order)
    return fn(spark, base, run_id=run_id, source=src, max_files_per_trigger=1, **kwargs)


CASES = [
    ("airline_posts", streams.complaint_counts_stream,
     lambda s, d: airline.complaint_reason_counts(s, d).drop("share"), None),
    ("dna_fragments", streams.kmer_counts_stream, dna.kmer_report, None),
    ("book_lines", streams.numeronym_counts_stream, books.numeronym_report, None),
    ("web_links", streams.in_degree_stream, web.in_degree, None),
    ("protein_links", streams.expected_degree_stream, proteins.expected_degree, None),
    ("ward_events", streams.ward_occupancy_stream, wards.ward_occupancy_report, "ts"),
    ("stock_commands", streams.stock_ledger_stream, ledger.stock_ledger_replay, "ts"),
]


@pytest.mark.parametrize("table,stream,batch,order", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch_after_restart(spark, small, table, stream, batch, order):
    got = _run_twice(spark, small, table, stream, order=order)
    assert rows_of(got) == rows_of(batch(spark, small))


# The batch answer of the stream rules (op 0 ends nothing), from DuckDB.
KV_STREAM_ORACLE = """
WITH a AS (SELECT DISTINCT request_id, store_id, seq, op, coalesce(key, -1) AS key, coalesce(value, -1) AS value
           FROM kv_requests),
w AS (SELECT store_id, key, seq AS wseq, op AS wop, value AS wval FROM a WHERE op IN (1, 2))
SELECT a.store_id, a.seq, a.op, a.key,
  CAST(CASE WHEN op IN (1, 2) THEN 1 WHEN op = 3 AND wop = 1 THEN wval ELSE 0 END AS INTEGER) AS response
FROM a ASOF LEFT JOIN w ON a.store_id = w.store_id AND a.key = w.key AND a.seq > w.wseq
"""


def test_kv_stream_corrects_late_requests(spark, small):
    got = _run_twice(spark, small, "kv_requests", streams.kv_responses_stream, order="ts")
    assert rows_of(got) == sql_rows(small, KV_STREAM_ORACLE)


@pytest.mark.parametrize("order", [[5, 4, 3, 2, 1, 0], [2, 5, 0, 3, 1, 4]], ids=["newest first", "shuffled"])
def test_ledger_stream_keeps_late_commands(spark, small, order):
    """Files land out of order, hours apart in event time, with a restart between."""
    path, src = os.path.join(small, "stock_commands.parquet"), tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    for half in (order[:3], order[3:]):
        for i in half:
            _land(path, src, range(i, i + 1), order="ts")
            got = streams.stock_ledger_stream(spark, small, run_id=os.path.basename(src), source=src)
    assert rows_of(got) == rows_of(ledger.stock_ledger_replay(spark, small))


def _ledger_input(spark, folder, rows):
    """Commands (made up for the test): id, account, seq, minute, command, amount."""
    spark.createDataFrame([(i, a, s, datetime(2024, 3, 1, m // 60, m % 60), c, n) for i, a, s, m, c, n in rows],
                          "command_id bigint, account_id bigint, seq bigint, ts timestamp, command string, amount bigint"
                          ).coalesce(1).write.mode("append").parquet(folder)


def test_ledger_stream_reports_silences(spark):
    base = tempfile.mkdtemp(prefix="ledger-", dir="/tmp")
    spark.createDataFrame([(1, 500), (2, 100)], "account_id bigint, balance bigint").write.parquet(f"{base}/opening_stock.parquet")
    source = f"{base}/stock_commands.parquet"
    big = 2 ** 53
    # Account 1 is silent for three hours inside one batch; account 2 has one command.
    _ledger_input(spark, source, [(big, 1, 1, 0, "ADD", 10), (big + 1, 1, 2, 180, "ADD", 20), (big + 3, 2, 1, 0, "REMOVE", 5)])

    def run():
        got = streams.stock_ledger_stream(spark, base, run_id=os.path.basename(base), source=source)
        table = os.path.join(job_folder(spark, "stock_ledger_stream", os.path.basename(base)), "table")
        idle = streams.read_idle_reports(spark, table).selectExpr(
            "account_id", "hour(since) * 60 + minute(since)", "hour(until) * 60 + minute(until)", "balance")
        return {r["command_id"] for r in got.collect()}, sorted(map(tuple, idle.collect()))

    assert run() == ({big, big + 1, big + 3}, [(1, 0, 180, 510), (2, 0, None, 95)])
    # A late command splits the silence, and the next one follows hours later.
    _ledger_input(spark, source, [(7, 1, 3, 60, "REMOVE", 30), (8, 1, 4, 400, "ADD", 1)])
    assert run()[1] == [(1, 0, 60, 510), (1, 60, 180, 500), (1, 180, 400, 530), (2, 0, None, 95)]


@pytest.mark.parametrize("table,upsert,batch", [
    ("kv_requests", streams.kv_snapshot_upsert, kvstore.kv_snapshot),
    ("stock_commands", streams.ledger_balance_upsert, ledger.ledger_balances),
], ids=["kv_snapshot", "ledger_balances"])
def test_upserts_equal_batch_after_restart(spark, small, table, upsert, batch):
    got = _run_twice(spark, small, table, upsert, order="ts")
    assert rows_of(got) == rows_of(batch(spark, small))


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark):
    from tallyframe.operators import eventlog
    from tallyframe.streaming import upserts

    table = tempfile.mkdtemp(prefix="stored-", dir="/tmp")
    merge = upserts.kv_snapshot_merger(table)
    rows = [(i, f"s{i % 40}", i, 1, i % 7, i) for i in range(400)]
    late = [(900, "s3", 2, 1, 3, -1), (901, "s3", 950, 1, 99, -2), (902, "new", 1, 1, 1, 5)]
    merge(spark.createDataFrame(rows, upserts.KV_LOG), 0)
    before = upserts.current_versions(spark, table)
    merge(spark.createDataFrame(late, upserts.KV_LOG), 1)
    merge(spark.createDataFrame(late, upserts.KV_LOG), 1)  # as after a restart
    merge(spark.createDataFrame([], upserts.KV_LOG), 2)
    after = upserts.current_versions(spark, table)
    assert len(before) > 20 and sum(v > 0 for v in after.values()) == 2
    assert rows_of(upserts.read_snapshot(spark, table, upserts.KV_SNAPSHOT)) == rows_of(
        eventlog.kv_snapshot(spark.createDataFrame(rows + late, upserts.KV_LOG)).select("store_id", "key", "value"))


def test_state_values_do_not_grow_with_a_busy_key(spark):
    """One unit has nearly all events, which land out of order in six batches."""
    from tallyframe.operators import eventlog
    from tallyframe.streaming import aggregates, results, sequential

    schema = "unit_id bigint, seq bigint, event_id bigint, ts timestamp, is_arrival boolean, n bigint"
    rows = [(2 if i % 50 == 0 else 1, i * 3, i, datetime(2024, 3, 1, i // 60, i % 60), i % 3 > 0, i % 7) for i in range(300)]
    base = tempfile.mkdtemp(prefix="busy-", dir="/tmp")
    for part in (rows[100:150], rows[:40], rows[250:], rows[30:100], rows[150:200] + rows[:5], rows[200:250]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{base}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{base}/in")
    aggregates.run_stream(sequential.occupancy_stream(stream, 5, page=8), f"{base}/table", f"{base}/checkpoint", "append")
    got = results.read_latest(spark, f"{base}/table", ["unit_id", "seq"], sequential.WARD_OUTPUT)
    assert rows_of(got) == rows_of(eventlog.occupancy_timeline(spark.createDataFrame(rows, schema), 5))
    state = spark.read.format("statestore").option("stateVarName", "pages").load(f"{base}/checkpoint")
    sizes = [len(r["value"]["seq"]) for r in state.selectExpr("user_map_value AS value").collect()]
    assert sum(sizes) == 300 and max(sizes) <= 8


def test_many_keys_share_the_pages_of_a_group(spark):
    """Keys with few requests each, which land out of order in three batches."""
    from tallyframe.streaming import aggregates, results, sequential

    schema = "store_id string, seq bigint, request_id bigint, op int, key int, value int"
    rows = [(f"s{i % 3}" if i % 7 else None, i, i, 1 + i * 5 % 3, i * 11 % 1700, i) for i in range(6000)]
    base = tempfile.mkdtemp(prefix="keys-", dir="/tmp")
    for part in (rows[1::3], rows[::3] + rows[1:90:3], rows[2::3]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{base}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{base}/in")
    aggregates.run_stream(sequential.kv_responses_stream(stream, page=4), f"{base}/table", f"{base}/checkpoint", "append")
    values, want = {}, []
    for store, seq, _, op, key, value in rows:
        want.append((store, seq, op, key, values.get((store, key), 0) if op == 3 else 1))
        values[store, key] = {1: value, 2: 0}.get(op, values.get((store, key), 0))
    assert rows_of(results.read_latest(spark, f"{base}/table", ["store_id", "seq"], sequential.KV_OUTPUT)) == sorted(want, key=repr)
    state = spark.read.format("statestore").option("stateVarName", "pages").load(f"{base}/checkpoint")
    sizes = [len(r["value"]["seq"]) for r in state.selectExpr("user_map_value AS value").collect()]
    assert sum(sizes) == 6000 and max(sizes) <= 4 and len(sizes) < len(values)


def test_events_of_a_busy_key_are_not_held_together():
    """All events of one key arrive in one batch, last ones first."""
    import pandas as pd

    from tallyframe.streaming.sequential import OrderedLog

    class Pages(dict):
        getValue, updateValue = dict.get, dict.__setitem__

    log = OrderedLog("seq bigint, event_id bigint", "total bigint", "unit_id bigint, seq bigint, total bigint",
                     lambda row: (0,), lambda state, event: ((state[0] + event[0],), (event[0], state[0] + event[0])))
    log.pages, n = Pages(), 300_000
    log._write = lambda first, events, state: log.pages.updateValue(first, ([], [], *state))
    frames = (pd.DataFrame({"seq": range(i, i + 10_000), "event_id": range(i, i + 10_000)}) for i in range(n - 10_000, -1, -10_000))
    seen = 0
    for frame in log.handleInputRows((1,), frames, None):
        assert len(frame) <= 20_000 and frame["seq"].tolist() == list(range(seen, seen + len(frame)))
        seen += len(frame)
        last = frame["total"].iloc[-1]
    assert seen == n and last == n * (n - 1) // 2
