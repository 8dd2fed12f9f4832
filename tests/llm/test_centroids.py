"""Clustering against a plain version of its rule, on made-up vectors."""

import hashlib
import os
import tempfile

import numpy as np
import pytest

from tallyframe.llm import centroids


def plain(points: dict, clusters: int, rounds: int):
    ids = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    middle = [points[i] for i in ids[:clusters]]
    for turn in range(rounds + 1):
        found = {}
        for i, p in points.items():
            far = [sum((a - b) ** 2 for a, b in zip(p, m)) for m in middle]
            found[i] = (far.index(min(far)), min(far))
        if turn < rounds:
            for k in range(len(middle)):
                own = [points[i] for i in points if found[i][0] == k]
                middle[k] = [sum(c) // len(own) for c in zip(*own)] if own else middle[k]
    return found, middle


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(4)
    around = rng.normal(size=(6, 64)) * 3
    rows = {i: (around[i % 6] + rng.normal(size=64) * 0.2).astype(np.float32).tolist() for i in range(600)}
    rows |= {i: rows[0] for i in range(600, 900)}  # a third are equal
    odd = {900: None, 901: [], 902: rows[1][:63], 903: [*rows[1][:63], None], 904: [*rows[1][:63], float("nan")],
           905: [*rows[1][:63], float("inf")], 906: [*rows[1], 0.0]}
    return rows, odd


def test_clusters_agree_with_plain_version(spark, table):
    rows, odd = table
    base = tempfile.mkdtemp(prefix="vectors-", dir="/tmp")
    spark.createDataFrame([(i, v, "extra") for i, v in (rows | odd).items()], "vec_id long, embedding array<float>, cluster string") \
        .repartition(3).write.parquet(os.path.join(base, "embeddings.parquet"))
    points = {i: [int(np.floor(float(x) * 64)) for x in v] for i, v in rows.items()}
    want, middle = plain(points, 16, 3)
    got = centroids.embedding_clusters(spark, base).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == want and len(got) == len(rows)
    for r in got:
        assert r["inertia"] == sum(d for _, d in want.values())
        assert r["cluster_inertia"] == sum(d for k, d in want.values() if k == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, middle[r["cluster"]])).encode()).hexdigest()


def test_boxes_leave_few_candidates_and_never_the_nearest_out(spark, table):
    rows, _ = table
    vectors = spark.createDataFrame([(i, [int(x * 64) for x in v]) for i, v in rows.items()], "id long, point array<bigint>")
    middle = np.array([[int(x * 64) for x in rows[i]] for i in range(6)])
    counts = []
    for block in centroids.zone_maps(vectors, 64, block=20).collect():
        points = np.array(block["points"]).reshape(-1, 64)
        low, high = np.array(block["low"]), np.array(block["high"])
        assert (low == points.min(axis=0)).all() and (high == points.max(axis=0)).all()
        chosen = centroids.candidates(low, high, middle)
        far = ((points[:, None] - middle) ** 2).sum(axis=2)
        assert set(far.argmin(axis=1)) <= set(chosen)
        counts.append(len(chosen))
    assert np.mean(counts) < 3


def test_neighbours_on_the_curve_are_neighbours_in_space():
    side = np.arange(16)
    points = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    keys = [k.tobytes() for k in centroids.hilbert_keys(points, 4)]
    assert len(set(keys)) == len(keys)
    ordered = points[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def test_no_vectors_and_large_values(spark):
    base = tempfile.mkdtemp(prefix="vectors-", dir="/tmp")
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(os.path.join(base, "embeddings.parquet"))
    assert centroids.embedding_clusters(spark, base).collect() == []
    large = spark.createDataFrame([(1, [centroids.LARGEST, 0])], "id long, point array<bigint>")
    with pytest.raises(ValueError):
        centroids.zone_maps(large, 2)
