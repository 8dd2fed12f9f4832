"""Balance maps and parallel replays against applying one command after the other."""

import random

import pytest

from conftest import rows_of
from tallyframe.operators import ledger


def commands(rng, n):
    return [(rng.choice(["ADD", "REMOVE", "REMOVE", "add", None]), rng.choice([1, 10, 55, 100, 900])) for _ in range(n)]


def closing(balance, cmds):
    for command, amount in cmds:
        balance, _ = ledger.apply_command(balance, command, amount, 1, 1000)
    return balance


@pytest.mark.parametrize("n", [0, 1, 15, 16, 17, 200])
def test_balance_map_holds_for_every_balance(n):
    for seed in range(10):
        cmds = commands(random.Random(seed), n)
        pieces = ledger.balance_map(iter(cmds), 1, 1000, -50, 1500)
        found = {balance: balance + by for first, last, by in pieces for balance in range(first, last + 1)}
        assert found == {balance: closing(balance, cmds) for balance in range(-50, 1501)}


@pytest.mark.parametrize("span", [None, 3, 50, 10_000])
def test_replay_is_the_same_at_every_bucket_width(spark, span):
    rng, rows, want = random.Random(6), [], []
    opening = {1: 500, 2: 1200, 3: -40, 4: 10_000, 5: 1000}
    for account, balance in opening.items():
        for seq, (command, amount) in enumerate(commands(rng, 400 if account == 4 else 60)):
            amount = -amount if account == 5 and seq % 9 == 0 else amount
            rows += [(account * 1000 + seq, account, seq * 2, command, amount)] * (1 + (seq % 10 == 0))
            balance, reason = ledger.apply_command(balance, command, amount, 1, 1000)
            want.append((account, seq * 2, account * 1000 + seq, reason == "ok", reason, balance))
    rows.append((1, 77, 0, "ADD", 5))  # has no opening balance
    cmds = spark.createDataFrame(rows, "command_id long, account_id long, seq long, command string, amount long").repartition(5)
    opens = spark.createDataFrame([*opening.items(), (6, 3)], "account_id long, balance long")
    assert rows_of(ledger.bounded_ledger(cmds, opens, bucket_span=span)) == sorted(want, key=repr)
