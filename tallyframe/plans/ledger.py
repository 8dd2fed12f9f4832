"""Jobs over ``stock_commands`` (command_id, account_id, seq, ts, command,
amount) and ``opening_stock`` (account_id, balance): bounded stock counters
that accept or reject ``ADD`` and ``REMOVE`` commands in seq order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import ledger
from tallyframe.sources.readers import read_table

COMMANDS = "stock_commands"
OPENING = "opening_stock"


def _commands(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, COMMANDS).select("command_id", "account_id", "seq", "command", "amount")


def _opening(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, OPENING).select("account_id", "balance")


def stock_ledger_replay(spark: SparkSession, base_dir: str, low: int = 1, high: int = 1000) -> DataFrame:
    """Outcome of every distinct command: account_id, seq, command_id,
    accepted, reason, balance."""
    return ledger.bounded_ledger(_commands(spark, base_dir), _opening(spark, base_dir), low, high)


def ledger_balances(spark: SparkSession, base_dir: str, low: int = 1, high: int = 1000) -> DataFrame:
    """Closing balance of every opening account."""
    return ledger.ledger_balances(stock_ledger_replay(spark, base_dir, low, high), _opening(spark, base_dir))


def ledger_outcome_counts(spark: SparkSession, base_dir: str, low: int = 1, high: int = 1000) -> DataFrame:
    """Per account: commands, ok, overflow, underflow, unknown."""
    return ledger.ledger_outcome_counts(stock_ledger_replay(spark, base_dir, low, high),
                                          _opening(spark, base_dir))


def write_stock_ledger_replay(spark: SparkSession, input_dir: str, output_dir: str,
                              low: int = 1, high: int = 1000) -> None:
    """Write the outcomes and the closing balances as Parquet; the outcomes
    are computed once and read back for the balances."""
    stock_ledger_replay(spark, input_dir, low, high).write.mode("overwrite").parquet(f"{output_dir}/outcomes")
    outcomes = spark.read.parquet(f"{output_dir}/outcomes")
    ledger.ledger_balances(outcomes, _opening(spark, input_dir)).write.mode("overwrite").parquet(
        f"{output_dir}/balances")


# DuckDB oracle: a recursive query steps through each account's commands.
_REPLAY = """
WITH RECURSIVE c AS (SELECT DISTINCT command_id, account_id, seq, command, amount FROM stock_commands),
o AS (SELECT c.*, row_number() OVER (PARTITION BY c.account_id ORDER BY c.seq) AS rn
      FROM c JOIN opening_stock s ON c.account_id = s.account_id),
rec(account_id, rn, seq, command_id, accepted, reason, balance) AS (
  SELECT account_id, 0, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN),
         CAST(NULL AS VARCHAR), balance FROM opening_stock
  UNION ALL
  SELECT o.account_id, o.rn, o.seq, o.command_id,
    CASE WHEN o.command = 'ADD' THEN rec.balance + o.amount <= 1000
         WHEN o.command = 'REMOVE' THEN rec.balance - o.amount >= 1 ELSE false END,
    CASE WHEN o.command = 'ADD' THEN CASE WHEN rec.balance + o.amount <= 1000 THEN 'ok' ELSE 'overflow' END
         WHEN o.command = 'REMOVE' THEN CASE WHEN rec.balance - o.amount >= 1 THEN 'ok' ELSE 'underflow' END
         ELSE 'unknown' END,
    CASE WHEN o.command = 'ADD' AND rec.balance + o.amount <= 1000 THEN rec.balance + o.amount
         WHEN o.command = 'REMOVE' AND rec.balance - o.amount >= 1 THEN rec.balance - o.amount
         ELSE rec.balance END
  FROM rec JOIN o ON o.account_id = rec.account_id AND o.rn = rec.rn + 1
)
"""
STOCK_LEDGER_REPLAY_SQL = _REPLAY + """
SELECT account_id, seq, command_id, accepted, reason, balance FROM rec WHERE rn > 0"""
LEDGER_BALANCES_SQL = _REPLAY + """
SELECT account_id, arg_max(balance, rn) AS balance FROM rec GROUP BY 1"""
LEDGER_OUTCOME_COUNTS_SQL = _REPLAY + """
SELECT account_id, count(*) FILTER (rn > 0) AS commands, count(*) FILTER (reason = 'ok') AS ok,
  count(*) FILTER (reason = 'overflow') AS overflow, count(*) FILTER (reason = 'underflow') AS underflow,
  count(*) FILTER (reason = 'unknown') AS unknown
FROM rec GROUP BY 1"""
