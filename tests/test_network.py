"""Page scores and connected components on made-up graphs."""

import random

import numpy as np
import pytest

from conftest import rows_of
from tallyframe.operators import graph, network


def test_page_scores_are_within_a_thousandth(spark):
    rng = random.Random(3)
    links = [(str(rng.randrange(40)), str(rng.choice([7, rng.randrange(60)]))) for _ in range(300)]
    links += [("7", "7"), ("7", "7"), ("a", "b"), ("b", "a"), ("alone", "alone"), ("x", "end")]
    nodes = sorted({n for link in links for n in link})
    at = {n: i for i, n in enumerate(nodes)}
    moves = np.zeros((len(nodes), len(nodes)))
    for src, dst in links:
        moves[at[dst], at[src]] += 1
    leaving = moves.sum(axis=0)
    moves = np.where(leaving > 0, moves / np.maximum(leaving, 1), 1 / len(nodes))
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * moves, np.full(len(nodes), 0.15 / len(nodes)))
    got = network.page_scores(spark.createDataFrame(links, "src string, dst string")).collect()
    assert sorted(r["node"] for r in got) == nodes and sum(r["score"] for r in got) == pytest.approx(1)
    assert all(abs(r["score"] / exact[at[r["node"]]] - 1) < 0.001 for r in got)


def test_page_scores_leave_the_links_in_place(spark, monkeypatch):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("b", "a"), ("c", "end")]
    plans, store = [], network.stored

    def watched(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, job)

    monkeypatch.setattr(network, "stored", watched)
    monkeypatch.setattr(network, "STEPS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scores = network.page_scores(spark.createDataFrame(links, "src string, dst string")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(r["score"] for r in scores) == pytest.approx(1)
    # Only the values of pages and what they pass on are shuffled.
    assert max(plan.count("Exchange hashpartitioning") for plan in plans) <= 2
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("stored_")]


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(150)]
    random.Random(1).shuffle(chain)
    hub = [("hub", f"h{i:03}") if i % 2 else (f"h{i:03}", "hub") for i in range(300)]
    edges = spark.createDataFrame([*chain, *hub, *hub[:20], ("self", "self"), ("Z", "z")], "a string, b string")
    want = ([(f"c{i:03}", "c000") for i in range(151)] + [(n, "h000") for n in ["hub", *(f"h{i:03}" for i in range(300))]]
            + [("self", "self"), ("Z", "Z"), ("z", "Z")])
    assert rows_of(network.connected_components(edges)) == sorted(want, key=repr)


def test_graphs_without_edges(spark):
    none = spark.createDataFrame([], "src string, dst string")
    assert network.page_scores(none).collect() == []
    assert network.connected_components(none, "src", "dst").collect() == []
    assert graph.neighbour_degrees(none).collect() == []


def test_neighbour_degrees_keep_the_squared_degree_law(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("c", "c"), ("a", "b")], "src string, dst string")
    assert rows_of(graph.neighbour_degrees(edges.limit(2))) == [(1, 2, 2.0), (2, 1, 1.0)]
    rows = graph.neighbour_degrees(edges).collect()
    squares = sum(r["degree"] ** 2 for r in graph.total_degree(edges).collect())
    assert sum(r["degree"] * r["nodes"] * r["mean_neighbour_degree"] for r in rows) == pytest.approx(squares)
