"""Jobs over ``depot_commands`` (command_id, depot_id, seq, ts, command, amount)
and ``depot_stock`` (depot_id, balance): stock ledgers of which one is far busier
than the rest."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.ledger import DEFAULT_BUCKET_SPAN, bounded_ledger
from tallyframe.sources.readers import read_table


def ledger_hot_account_replay(spark: SparkSession, base_dir: str, low: int = 1, high: int = 1000,
                              bucket_span: int | None = DEFAULT_BUCKET_SPAN) -> DataFrame:
    """Outcome of every distinct depot command: depot_id, seq, command_id,
    accepted, reason, balance. The busiest depot is spread over many tasks; a
    ``bucket_span`` of None replays each depot in one piece."""
    commands = read_table(spark, base_dir, "depot_commands").select("command_id", "depot_id", "seq", "command", "amount")
    opening = read_table(spark, base_dir, "depot_stock").select("depot_id", "balance")
    found = bounded_ledger(commands, opening, low, high, account="depot_id", bucket_span=bucket_span)
    return found.withColumnRenamed("account_id", "depot_id")


def write_ledger_hot_account_replay(spark: SparkSession, input_dir: str, output_dir: str, low: int = 1, high: int = 1000,
                                    bucket_span: int = DEFAULT_BUCKET_SPAN) -> None:
    """Replay the depots in one piece and in parallel, and write both outcomes as
    Parquet (``sequential``, ``outcomes``) with the seconds each took (``run_times``).
    Fails if they differ."""
    seconds = {}
    for name, span in (("sequential", None), ("outcomes", bucket_span)):
        begin = time.monotonic()
        ledger_hot_account_replay(spark, input_dir, low, high, span).write.mode("overwrite").parquet(f"{output_dir}/{name}")
        seconds[name] = time.monotonic() - begin
    spark.createDataFrame([("sequential", seconds["sequential"]), ("parallel", seconds["outcomes"])],
                          "replay string, seconds double").coalesce(1).write.mode("overwrite").option("header", "true").csv(
        f"{output_dir}/run_times")
    one, other = spark.read.parquet(f"{output_dir}/sequential"), spark.read.parquet(f"{output_dir}/outcomes")
    if not (one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()):
        raise RuntimeError(f"the sequential and the parallel replay differ; see {output_dir}")


# A recursive query steps through each depot's commands.
LEDGER_HOT_ACCOUNT_REPLAY_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT command_id, depot_id, seq, command, amount FROM depot_commands),
o AS (SELECT c.*, row_number() OVER (PARTITION BY depot_id ORDER BY seq) AS rn FROM c JOIN depot_stock USING (depot_id)),
rec(depot_id, rn, seq, command_id, reason, balance) AS (
  SELECT depot_id, 0, NULL::BIGINT, NULL::BIGINT, NULL::VARCHAR, balance FROM depot_stock
  UNION ALL
  SELECT depot_id, rn, seq, command_id, reason,
    balance + CASE WHEN reason <> 'ok' THEN 0 WHEN command = 'ADD' THEN amount ELSE -amount END
  FROM (SELECT o.*, rec.balance, CASE
          WHEN command = 'ADD' THEN CASE WHEN rec.balance + amount <= 1000 THEN 'ok' ELSE 'overflow' END
          WHEN command = 'REMOVE' THEN CASE WHEN rec.balance - amount >= 1 THEN 'ok' ELSE 'underflow' END
          ELSE 'unknown' END AS reason
        FROM rec JOIN o ON o.depot_id = rec.depot_id AND o.rn = rec.rn + 1)
)
SELECT depot_id, seq, command_id, reason = 'ok' AS accepted, reason, balance FROM rec WHERE rn > 0"""
