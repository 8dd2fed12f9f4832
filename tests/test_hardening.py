"""Inputs that are rare but legal: huge ids, lines full of quotes, stray line ends."""

from tallyframe.functions.numbers import decimal_number, whole_number
from tallyframe.operators import films, ledger


def test_ledger_keeps_neighbouring_large_ids(spark):
    ids = [2 ** 53, 2 ** 53 + 1, 2 ** 53 + 3, 2 ** 62 + 1]
    commands = spark.createDataFrame([(c, 1, s, "ADD", 1) for s, c in enumerate(ids, 2 ** 53)],
                                     "command_id bigint, account_id bigint, seq bigint, command string, amount bigint")
    opening = spark.createDataFrame([(1, 10)], "account_id bigint, balance bigint")
    got = ledger.bounded_ledger(commands, opening)
    assert sorted((r["seq"], r["command_id"]) for r in got.collect()) == list(enumerate(ids, 2 ** 53))
    assert ledger.ledger_balances(got, opening).first()["balance"] == 14


def _cut(line: str) -> list[str]:
    """Cut at commas with an even number of quotes after them, one by one."""
    fields, after = [""], line.count('"')
    for c in line:
        after -= c == '"'
        if c == "," and after % 2 == 0:
            fields.append("")
        else:
            fields[-1] += c
    return fields


def test_film_lines_are_cut_like_one_by_one(spark):
    lines = ["", ",", 'a,"b,c",d', '"a,b', 'a","b,c', '"",,""', 'x\x01,"\x01b,\x01a",\x01', '"' * 200_000 + ",a", '",' * 1001]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    got = {r["line_no"]: r["_fields"] for r in films.film_fields(df).collect()}
    assert got == {i: _cut(line) for i, line in enumerate(lines)}


def test_film_plan_cuts_each_line_once(spark):
    df = spark.createDataFrame([(1, "a")], "line_no bigint, line string")
    plan = films.duration_by_country(films.clean_film_records(df))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_join") == 1


def test_numbers_end_with_the_text(spark):
    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("-1",)], "t string")
    assert [tuple(r) for r in df.select(whole_number(df.t), decimal_number(df.t)).collect()] == [
        (12, 12.0), (None, None), (None, None), (None, None)]
