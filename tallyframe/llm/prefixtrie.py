"""Trie of the beginnings that conversations share.

A node stands for a distinct sequence of first turns. It is told by the smallest
id among the conversations that start with it, and by its depth; the root stands
for no turns. What lies below a node is found by the Euler-tour technique: each
node has an arc that enters it and one that leaves it, and the arcs form one
list that walks around the whole tree. Sums along that list, taken at a node's
two arcs, differ by the sum over its subtree.

The list is ranked in two steps. Arcs are sorted by conversation, so most of
them stand near their successors; runs of such arcs are joined inside tasks.
Pointer jumping then links the runs, in as many joins as their number has
binary digits. No step needs a path, a subtree or the children of a node in one
place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.tasks import map_batches, store

#: Turns of one conversation that one window numbers or sums up.
SPAN = 1 << 16
#: Arcs that are joined into runs at once.
ARCS = 200_000
#: Ids that are written into one string.
IDS = 50_000

NODE = ["depth", "key_1", "key_2"]
ABOVE = ["depth", "above_1", "above_2"]


def running(df: DataFrame, keys: list[str], bucket: Column, order: list, sums: dict[str, Column]) -> DataFrame:
    """Adds running sums over each group of ``keys``, in the order of ``bucket`` and then ``order``.

    Rows are summed up within buckets, and buckets within groups, so one group
    may span many tasks.
    """
    inner = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(F.col("_b").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_b", bucket)
    totals = df.groupBy(*keys, "_b").agg(*(F.sum(c).alias(f"_{n}") for n, c in sums.items()))
    totals = totals.select(*keys, "_b", *(F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in sums))
    df = df.select("*", *(F.sum(c).over(inner).alias(n) for n, c in sums.items())).alias("rows")
    same = [F.col(f"rows.{k}").eqNullSafe(F.col(f"carry.{k}")) for k in [*keys, "_b"]]
    joined = df.join(totals.alias("carry"), same)
    kept = [c for c in df.columns if c not in sums and c != "_b"]
    return joined.select(*(f"rows.{c}" for c in kept), *((F.col(f"rows.{n}") + F.col(f"carry._{n}")).alias(n) for n in sums))


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: turns counted from 1, a null ``turn`` first.

    A null role or text becomes empty. Turns with equal numbers follow each other
    by role and text; repeated rows are turns of their own. Rows without a
    ``conv_id`` are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    found = running(turns, ["conv_id"], F.floor(F.col("turn") / SPAN), order, {"position": F.lit(1)})
    return found.select("conv_id", "position", "role", "text")


def _members(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's beginning of each length, told by two 64-bit sums of turn hashes.

    A turn's hash includes its position, so sums agree only for equal beginnings.
    """
    words = F.size(F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != ""))
    part = lambda seed: F.xxhash64(F.lit(seed), "position", "role", "text").cast("decimal(20,0)")
    hashed = turns.select("conv_id", F.col("position").alias("depth"), part(1).alias("hash_1"), part(2).alias("hash_2"),
                          words.cast("long").alias("tokens"))
    empty = F.lit(0).cast("decimal(20,0)")
    start = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), empty.alias("hash_1"), empty.alias("hash_2"),
                                 F.lit(0).cast("long").alias("tokens"))
    rows = running(start.unionByName(hashed), ["conv_id"], F.floor(F.col("depth") / SPAN), ["depth"],
                   {"key_1": F.col("hash_1"), "key_2": F.col("hash_2")})
    return rows.select("conv_id", *NODE, (F.col("key_1") - F.col("hash_1")).alias("above_1"),
                       (F.col("key_2") - F.col("hash_2")).alias("above_2"), "tokens")


def _nodes(members: DataFrame) -> DataFrame:
    """The trie's nodes with their parent, first child and next sibling.

    Siblings are ordered by ``conv_id``. The table is sorted over all tasks, so
    the children of one node may fill many; the last one in a task is followed
    by the first one in the next.
    """
    nodes = members.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                       F.max("tokens").alias("tokens"), F.min("above_1").alias("above_1"),
                                       F.min("above_2").alias("above_2"))
    nodes = store(nodes.repartitionByRange(*ABOVE, "conv_id").withColumn("part", F.spark_partition_id()), "trie-nodes")
    within = Window.partitionBy(*ABOVE, "part").orderBy("conv_id")
    firsts = nodes.groupBy(*ABOVE, "part").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"))
    later = firsts.withColumn("later", F.lead("first").over(Window.partitionBy(*ABOVE).orderBy("part")))
    nodes = nodes.withColumn("near", F.lead("conv_id").over(within)).join(later.drop("first", "n"), [*ABOVE, "part"])
    nodes = nodes.withColumn("next_sibling", F.when(F.col("depth") > 0, F.coalesce("near", "later")))
    children = firsts.where("depth > 0").groupBy(*ABOVE).agg(F.min("first").alias("first_child"), F.sum("n").alias("n_children"))
    children = children.select((F.col("depth") - 1).alias("depth"), F.col("above_1").alias("key_1"), F.col("above_2").alias("key_2"),
                               "first_child", "n_children")
    nodes = nodes.join(children, NODE, "left")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_1").alias("above_1"), F.col("key_2").alias("above_2"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ABOVE, "left")
    return store(nodes.select("conv_id", *NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                              (F.col("tokens") * (F.col("n_convs") - 1)).alias("saved"), "first_child", "next_sibling"), "trie")


def _arcs(nodes: DataFrame) -> DataFrame:
    """Two arcs of each node, each with its successor. ``step`` is twice the depth, and one more for leaving."""
    enter, leave = F.col("depth") * 2, F.col("depth") * 2 + 1
    child, leaf = F.col("first_child"), F.col("first_child").isNull()
    sibling = F.col("next_sibling")
    arc = lambda step, conv, to, leaves, saved: F.struct(
        step.alias("step"), conv.alias("next_conv"), to.alias("next_step"), leaves.cast("long").alias("leaves"), saved.alias("saved"))
    none = F.lit(0).cast("long")
    return nodes.select("conv_id", F.inline(F.array(
        arc(enter, F.coalesce(child, F.col("conv_id")), F.when(leaf, leave).otherwise(enter + 2), leaf, F.col("saved")),
        arc(leave, F.coalesce(sibling, F.col("parent_conv_id")), F.when(sibling.isNotNull(), enter).when(F.col("depth") > 0, leave - 2),
            none, none))))


def _join_runs(table: pa.Table) -> pa.RecordBatch:
    """Joins arcs whose successors are at hand into runs.

    Every arc gets the first arc of its run and the sums up to itself. The last
    arc of a run also has the run's successor, which stands in another run.
    """
    col = lambda name: table[name].to_numpy()
    conv, step = col("conv_id"), col("step")
    ends = table["next_step"].is_null().to_numpy()
    to_conv, to_step = (table[c].fill_null(-1).to_numpy() for c in ("next_conv", "next_step"))
    size = len(conv)
    _, code = np.unique(np.concatenate([conv, to_conv]), return_inverse=True)
    key = code * np.int64(max(step.max(), to_step.max()) + 2) + np.concatenate([step, to_step])
    order = np.argsort(key[:size])
    at = np.searchsorted(key[:size], key[size:], sorter=order)
    after = order[np.minimum(at, size - 1)]
    linked = (key[:size][after] == key[size:]) & ~ends
    before = np.full(size, -1)
    before[after[linked]] = np.flatnonzero(linked)
    head, sums = np.arange(size), np.stack([col("leaves"), col("saved")], axis=1)
    while (more := np.flatnonzero(before >= 0)).size:
        back = before[more]
        head[more], sums[more], before[more] = head[back], sums[more] + sums[back], before[back]
    last = ~linked
    only_last = lambda values: pa.array(values, pa.int64(), mask=~last | ends)
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (conv, step, conv[head], step[head], sums[:, 0], sums[:, 1], last)]
        + [only_last(to_conv), only_last(to_step)],
        ["conv_id", "step", "head_conv", "head_step", "leaves", "saved", "last", "next_conv", "next_step"])


def _runs(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, most):
                held.append(batch.slice(first, most))
                count += held[-1].num_rows
                if count >= most:
                    yield _join_runs(pa.Table.from_batches(held))
                    held, count = [], 0
        if count:
            yield _join_runs(pa.Table.from_batches(held))
    return run


def _jump(runs: DataFrame) -> DataFrame:
    """Lets each run point to the successor of its successor, and adds up what lies between."""
    going, done = runs.where("next_step is not null"), runs.where("next_step is null")
    ahead = runs.select(F.col("head_conv").alias("next_conv"), F.col("head_step").alias("next_step"), F.col("next_conv").alias("c"),
                        F.col("next_step").alias("s"), F.col("leaves").alias("l"), F.col("saved").alias("t"))
    jumped = going.join(ahead, ["next_conv", "next_step"]).select(
        "head_conv", "head_step", F.col("c").alias("next_conv"), F.col("s").alias("next_step"),
        (F.col("leaves") + F.col("l")).alias("leaves"), (F.col("saved") + F.col("t")).alias("saved"))
    return done.select(*jumped.columns).unionByName(jumped)


def _below(nodes: DataFrame, arcs_at_once: int) -> DataFrame:
    """Leaves and saved tokens in the subtree of each node, from sums along the Euler tour."""
    ordered = _arcs(nodes).repartitionByRange("conv_id", "step").sortWithinPartitions("conv_id", "step")
    arcs = store(map_batches(ordered, _runs(arcs_at_once), "conv_id long, step long, head_conv long, head_step long, leaves long, saved long, "
                                                  "last boolean, next_conv long, next_step long"), "trie-arcs")
    runs = arcs.where("last").select("head_conv", "head_step", "next_conv", "next_step", "leaves", "saved")
    while not runs.where("next_step is not null").isEmpty():
        runs = store(_jump(_jump(runs)), "trie-runs")
    # Sums to the end of the tour, from each run's first arc. What comes before an arc is the total less these.
    rest = runs.select("head_conv", "head_step", F.col("leaves").alias("rest_leaves"), F.col("saved").alias("rest_saved"))
    at = arcs.select("conv_id", "step", "head_conv", "head_step", "leaves", "saved").join(rest, ["head_conv", "head_step"])
    sign = F.when(F.col("step") % 2 == 1, 1).otherwise(-1)
    return at.groupBy("conv_id", F.floor(F.col("step") / 2).alias("depth")).agg(
        F.sum(sign * (F.col("leaves") - F.col("rest_leaves"))).alias("leaves_inside"),
        F.sum(sign * (F.col("saved") - F.col("rest_saved"))).alias("saved_inside"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, arcs_at_once: int = ARCS) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and where each conversation ends in it.

    ``turns`` has ``conv_id, position, role, text`` with positions from 1 without
    gaps, as :func:`number_turns` gives them. ``conversations`` lists the
    ``conv_id`` of all conversations, so that some may have no turns; they end
    in the root.

    Nodes have ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for
    the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` and
    ``saved_tokens``: the words that need not be stored again if each shared turn of the
    subtree is kept once. Both tables have ``key_1`` and ``key_2``, which tell a
    node together with its depth. Without conversations both are empty.
    """
    known = (turns if conversations is None else conversations).select("conv_id").distinct()
    members = store(_members(turns, known), "trie-members")
    nodes = _nodes(members)
    found = nodes.join(_below(nodes, arcs_at_once), ["conv_id", "depth"]).select(
        "conv_id", *NODE, "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves_inside") + F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("n_leaves"),
        (F.col("saved_inside") + F.col("saved")).alias("saved_tokens"))
    last = members.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node"))
    return found, last.select("conv_id", "node.*")


def _write_ids(most: int):
    """Comma-joined ids of each run of equal keys; a long run gives several strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def line() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip([*key, ids[0], ",".join(map(str, ids))], kinds)],
                                              [*NODE, "first", "ids"])
        key, ids, kinds = None, [], []
        for batch in batches:
            kinds = [*(batch.schema.field(c).type for c in NODE), pa.int64(), pa.string()]
            for *node, conv in zip(*(batch.column(c).to_pylist() for c in [*NODE, "conv_id"])):
                if ids and (node != key or len(ids) == most):
                    yield line()
                    ids = []
                key = node
                ids.append(conv)
        if ids:
            yield line()
    return run


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, state, kinds = None, None, []
    row = lambda: pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip([*key, state.hexdigest()], kinds)], [*NODE, "ids_sha256"])
    for batch in batches:
        kinds = [*(batch.schema.field(c).type for c in NODE), pa.string()]
        for *node, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"])):
            if node == key:
                state.update(b",")
            else:
                if state:
                    yield row()
                key, state = node, hashlib.sha256()
            state.update(ids.encode())
    if state:
        yield row()


def id_digests(ends: DataFrame, ids_at_once: int = IDS) -> DataFrame:
    """SHA-256 of the ids of all conversations that end in a node, ascending and joined by commas.

    Ids are sorted and written out in many tasks, so that the one which hashes a
    node's list reads a few long strings.
    """
    kind = {f.name: f.dataType.simpleString() for f in ends.schema}
    node = ", ".join(f"{c} {kind[c]}" for c in NODE)
    order = [*NODE, "conv_id"]
    written = map_batches(ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order), _write_ids(ids_at_once),
                          f"{node}, first long, ids string")
    return map_batches(written.repartition(*NODE).sortWithinPartitions(*NODE, "first"), _hash_ids, f"{node}, ids_sha256 string")
