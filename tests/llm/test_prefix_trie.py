"""The prefix trie against a plain one. The conversations are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tallyframe.llm import prefixtrie


def plain(chats: dict) -> dict:
    """Nodes by smallest member and depth."""
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in chats.items():
        ends[tuple(turns)].append(i)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    out = {}
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        words = lambda n: len([w for w in re.split(r"[ \t-\r]+", n[-1][1]) if w]) if n else 0
        parents = {n[:-1] for n in members if n}
        out[min(inside), len(node)] = (
            min(members[node[:-1]]) if node else None, len(inside), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in parents for n in below), sum((len(members[n]) - 1) * words(n) for n in below),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest() if node in ends else None)
    return out


def chats() -> dict:
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["yes", "no  thanks", "", "a b\tc\n", "é"]))
    out = {i * 7 - 50: [turn() for _ in range(rng.randrange(6))] for i in range(120)}
    same = [("user", "good morning")] + [turn() for _ in range(3)]
    out |= {1000 + i: same for i in range(60)}  # a third are equal
    out |= {2000 + i: [same[0], ("user", str(i))] for i in range(20)}
    out[3000] = [turn() for _ in range(300)]
    return out


@pytest.mark.parametrize("arcs,span,ids", [(200_000, 1 << 16, 50_000), (7, 4, 3)])
def test_nodes_agree_with_plain_trie(spark, monkeypatch, arcs, span, ids):
    monkeypatch.setattr(prefixtrie, "SPAN", span)
    made = chats()
    rows = [(i, d + 1, r, t, "extra") for i, turns in made.items() for d, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, position long, role string, text string, depth string").repartition(6)
    nodes, ends = prefixtrie.prefix_trie(turns, spark.createDataFrame([(i,) for i in made], "conv_id long"), arcs)
    got = nodes.join(prefixtrie.id_digests(ends, ids), prefixtrie.NODE, "left").drop("key_1", "key_2").collect()
    found = {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"],
                                          r["ids_sha256"]) for r in got}
    assert found == plain(made) and len(got) == len(found)


def test_turns_are_numbered(spark, monkeypatch):
    monkeypatch.setattr(prefixtrie, "SPAN", 2)
    rows = [(1, 5, "user", "b"), (1, None, None, "first"), (1, 5, "user", "a"), (1, 5, "user", "a"), (1, 9, "bot", None), (None, 1, "x", "y")]
    got = prefixtrie.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "", "first"), (1, 2, "user", "a"), (1, 3, "user", "a"), (1, 4, "user", "b"), (1, 5, "bot", "")]


def test_no_conversations(spark):
    nodes, ends = prefixtrie.prefix_trie(spark.createDataFrame([], "conv_id long, position long, role string, text string"))
    assert nodes.collect() == [] and prefixtrie.id_digests(ends).collect() == []
