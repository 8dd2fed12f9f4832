"""Ordered event logs applied continuously with ``transformWithStateInPandas``.

Spark does not order the rows of a group inside a micro-batch, and events can
arrive after events with a higher seq. Each group's events are therefore kept as
pages sorted by key and seq, each with the state after its last event. A page is
one entry of a state map and holds at most ``PAGE`` events, so no state value
grows with a key's history. New events go into the pages where they belong, copies
(an id already seen) are dropped, and a page is applied again from the state that
the page before it left. Later pages follow only as long as the state they start
with has changed. Every row whose result can change is emitted again, so the
result table (newest row per key and seq) always equals the batch replay of
everything that has arrived.

A task holds one page and a bounded number of new events at a time, however many
events of a key arrive together. Where most keys have few events, many keys share a
group and its pages, since each group and page costs several calls to the state store.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from heapq import merge
from itertools import chain, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tallyframe.operators.ledger import apply_command
from tallyframe.session import ship_package

#: Most events of one state value.
PAGE = 4096
#: Place of a group's first page, which takes all events before the second one.
FIRST = -(1 << 63)
#: New events that a task sorts in memory, and those it reads back at a time from each sorted part.
SORTED, READ = 200_000, 500
#: Result rows handed back at a time.
ROWS_OUT = 20_000
#: Groups that share the keys of all key-value stores.
KV_GROUPS = 1024

KV_OUTPUT = "store_id string, seq bigint, op int, key int, response int"
LEDGER_OUTPUT = ("account_id bigint, seq bigint, command_id bigint, accepted boolean, reason string, balance bigint, "
                 "ts_us bigint")
WARD_OUTPUT = ("unit_id bigint, seq bigint, ts timestamp, capacity bigint, occupied bigint, waiting bigint, "
               "served bigint, arrived bigint")


def in_order(rows: Iterable[tuple], width: int, part: int = SORTED) -> Iterator[tuple]:
    """``rows`` sorted by their first ``width`` values. Beyond ``part`` rows, sorted
    parts wait in a temporary file and are merged."""
    def order(row):
        return row[:width]

    def read(at: int, end: int) -> Iterator[tuple]:
        while at < end:
            file.seek(at)
            some = pickle.load(file)
            at = file.tell()
            yield from some

    rows = iter(rows)
    held = sorted(islice(rows, part), key=order)
    more = next(rows, None)
    if more is None:
        yield from held
        return
    rows = chain([more], rows)
    with tempfile.TemporaryFile() as file:
        parts = []
        while held:
            begin = file.tell()
            for i in range(0, len(held), READ):
                pickle.dump(held[i:i + READ], file, pickle.HIGHEST_PROTOCOL)
            parts.append((begin, file.tell()))
            held = sorted(islice(rows, part), key=order)
        yield from merge(*(read(*p) for p in parts), key=order)


class OrderedLog(StatefulProcessor):
    """Applies each key's events in seq order. No two events of a key share a seq, but for copies.

    ``events`` names and types the event columns: the key within the group, if
    groups hold several keys, then the seq and the id. ``places`` names and types
    the key and seq at which a page begins, and ``lowest`` comes before all of them.
    ``step(state, event)`` gives the next state and the result of an event, both as
    tuples; ``begin(row)`` gives the state before a key's first event from an input
    row with the columns ``events`` and ``constants``.
    """

    def __init__(self, events: str, state: str, output: str, begin: Callable[[tuple], tuple],
                 step: Callable[[tuple, tuple], tuple[tuple, tuple]], constants: tuple[str, ...] = (), page: int = PAGE,
                 places: str = "first bigint", lowest: tuple = (FIRST,)):
        self.columns = [c.split()[0] for c in events.split(", ")]
        self.schema = ", ".join(f"{c.split()[0]} array<{c.split()[1]}>" for c in events.split(", ")) + ", " + state
        self.output = [c.split()[0] for c in output.split(", ")]
        self.begin, self.step, self.constants, self.page = begin, step, constants, page
        self.places, self.lowest = places, lowest

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pages = handle.getMapState("pages", self.places, self.schema)

    def close(self) -> None:
        pass

    def _load(self, first: tuple) -> tuple[list[tuple], tuple]:
        """Events of a page, and the state after them."""
        value = self.pages.getValue(first)
        width = len(self.columns)
        return list(zip(*value[:width])), tuple(value[width:])

    def _write(self, first: tuple, events: list[tuple], state: tuple) -> None:
        self.pages.updateValue(first, (*(list(c) for c in zip(*events)), *state))

    def handleInputRows(self, key, rows, timerValues):
        out: list[tuple] = []
        for result in self._results(row for pdf in rows for row in zip(*(pdf[c].tolist() for c in [*self.columns, *self.constants]))):
            out.append((*key, *result))
            if len(out) == ROWS_OUT:
                yield self._frame(out)
                out = []
        if out:
            yield self._frame(out)

    def _frame(self, out: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(out, columns=self.output)
        if "ts" in frame:
            frame["ts"] = pd.to_datetime(frame["ts"], unit="us", utc=True)
        return frame

    def _results(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """Keep new events and give all results that they can change."""
        width, at_seq = len(self.columns), len(self.lowest)
        new = in_order(rows, at_seq + 1)
        row = next(new, None)
        if row is None:
            return
        opening = self.begin(row)

        def fresh(end: tuple | None) -> Iterator[tuple]:
            nonlocal row
            while row is not None and (end is None or row[:at_seq] < end):
                yield row[:width], True
                row = next(new, None)

        firsts = sorted(tuple(k) for k in self.pages.keys())
        stored = bool(firsts)
        firsts = firsts or [self.lowest]
        before = None  # last event of the page before and the state after it, where known
        changed = False  # whether that state differs from the one applied before
        for at, first in enumerate(firsts):
            end = firsts[at + 1] if at + 1 < len(firsts) else None
            if not changed and (row is None or end is not None and row[:at_seq] >= end):
                before = None
                continue
            if before is None and at:
                events, state = self._load(firsts[at - 1])
                before = events[-1], state
            last, state = before or (None, opening)
            held, after = self._load(first) if stored else ([], None)
            tail = held[-1][:at_seq] if held else None
            events = merge(((e, False) for e in held), fresh(end), key=lambda e: e[0][:at_seq + 1])
            emit, place, part = changed, first, []
            touched = changed
            while True:
                for event, is_new in events:
                    if last is not None and event[:at_seq + 1] == last[:at_seq + 1]:
                        continue  # a copy
                    if last is None or event[:at_seq - 1] != last[:at_seq - 1]:
                        state, emit = opening, False
                    emit, touched = emit or is_new, touched or is_new
                    state, result = self.step(state, event)
                    part.append((event, state))
                    last = event
                    if emit:
                        yield result
                    if len(part) > self.page:
                        break
                else:
                    break
                half = part[:self.page // 2]
                self._write(place, [e for e, _ in half], half[-1][1])
                part = part[len(half):]
                place = part[0][0][:at_seq]
            if touched:
                self._write(place, [e for e, _ in part], state)
            changed = touched and (state != after or last[:at_seq - 1] != tail[:at_seq - 1])
            before = last, state


def _applied(events: DataFrame, keys: list[str], processor: OrderedLog, output: str) -> DataFrame:
    ship_package(events.sparkSession)
    return events.groupBy(*keys).transformWithStateInPandas(processor, output, "append", "None")


def _kv_step(state: tuple, event: tuple) -> tuple[tuple, tuple]:
    store, key, seq, _, op, value = event
    present, current = state
    if op == 1:
        return (True, value), (store, seq, op, key, 1)
    if op == 2:
        return (False, 0), (store, seq, op, key, 1)
    return state, (store, seq, op, key, current if op == 3 and present else 0)


def kv_responses_stream(requests: DataFrame, page: int = PAGE) -> DataFrame:
    """Answers of key-value requests, per store and key in seq order. Null
    keys and values count as -1; op 0 answers 0 and ends nothing."""
    key = F.coalesce(F.col("key"), F.lit(-1))
    store = F.coalesce(F.concat(F.lit("="), "store_id"), F.lit(""))  # a null name has a place in the order too
    reqs = requests.select(
        F.pmod(F.xxhash64("store_id", key), F.lit(KV_GROUPS)).cast("int").alias("keys"),
        store.alias("store_id"), key.alias("key"), "seq", "request_id", "op", F.coalesce(F.col("value"), F.lit(-1)).alias("value"))
    output = "keys int, " + KV_OUTPUT
    log = OrderedLog("store_id string, key int, seq bigint, request_id bigint, op int, value int", "present boolean, current int",
                     output, lambda row: (False, 0), _kv_step, page=page,
                     places="store_id string, key int, first bigint", lowest=("", -(1 << 31), FIRST))
    return _applied(reqs, ["keys"], log, output).drop("keys").withColumn(
        "store_id", F.when(F.col("store_id") != "", F.expr("substring(store_id, 2)")))


def bounded_ledger_stream(commands: DataFrame, opening: DataFrame, low: int = 1, high: int = 1000,
                          page: int = PAGE) -> DataFrame:
    """Ledger outcomes as commands arrive, with the event time of each.

    ``opening`` is a static table joined to the stream (accounts missing
    from it are ignored). There is no watermark: no command is too late to take
    its seq place.
    """
    def step(state: tuple, event: tuple) -> tuple[tuple, tuple]:
        seq, command_id, command, amount, ts_us = event
        balance, reason = apply_command(state[0], command, amount, low, high)
        return (balance,), (seq, command_id, reason == "ok", reason, balance, ts_us)

    cmds = commands.join(opening.withColumnRenamed("balance", "opening"), "account_id")
    cmds = cmds.select("account_id", "seq", "command_id", F.coalesce("command", F.lit("")).alias("command"),
                       F.col("amount").cast("bigint").alias("amount"), F.col("opening").cast("bigint").alias("opening"),
                       F.unix_micros("ts").alias("ts_us"))
    log = OrderedLog("seq bigint, command_id bigint, command string, amount bigint, ts_us bigint", "balance bigint",
                     LEDGER_OUTPUT, lambda row: (row[5],), step, ("opening",), page)
    return _applied(cmds, ["account_id"], log, LEDGER_OUTPUT)


def occupancy_stream(events: DataFrame, capacity: int = 20, page: int = PAGE) -> DataFrame:
    """Occupancy snapshots as events arrive; a null ``n`` counts as 0."""
    def step(state: tuple, event: tuple) -> tuple[tuple, tuple]:
        seq, _, ts_us, is_arrival, n = event
        occupied, waiting, served, arrived = state
        if is_arrival:
            arrived, inside = arrived + n, occupied + waiting + n
        else:
            freed = min(n, occupied)
            served, inside = served + freed, occupied + waiting - freed
        occupied = min(inside, capacity)
        state = (occupied, inside - occupied, served, arrived)
        return state, (seq, ts_us, capacity, *state)

    ev = events.select("unit_id", "seq", "event_id", F.unix_micros("ts").alias("ts_us"), "is_arrival",
                       F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    log = OrderedLog("seq bigint, event_id bigint, ts_us bigint, is_arrival boolean, n bigint",
                     "occupied bigint, waiting bigint, served bigint, arrived bigint", WARD_OUTPUT,
                     lambda row: (0, 0, 0, 0), step, page=page)
    return _applied(ev, ["unit_id"], log, WARD_OUTPUT)
