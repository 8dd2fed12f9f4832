"""K-means clustering of vectors over zone maps in Hilbert order.

Vectors are sorted along a Hilbert curve, which keeps near ones together, and
cut into blocks that are stored with the smallest and largest value of every
component. These boxes bound how much farther one centroid can be than another
from any vector inside, so most blocks are left with a few candidate centroids.
Only those are compared with the vectors themselves. All arithmetic is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tasks import map_batches, store
from tallyframe.sources.readers import read_table

#: Vectors of one block.
BLOCK = 64
#: Components must be below this size, so that sums of squares stay exact in 64 bits.
LARGEST = 1 << 27


def hilbert_keys(levels: np.ndarray, bits: int) -> np.ndarray:
    """Positions of points on a Hilbert curve, as big-endian bytes.

    ``levels`` has a row for each point with components from 0 to ``2**bits - 1``.
    From the coarsest bit on, each component whose bit is set mirrors the first
    component's finer bits and each other one swaps them with its own; a Gray
    code over all components then gives the bits of the position.
    """
    x = levels.T.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        finer = np.uint32((1 << bit) - 1)
        for component in x:
            is_set = (component >> np.uint32(bit)) & 1 == 1
            swapped = np.where(is_set, 0, (x[0] ^ component) & finer)
            x[0] ^= np.where(is_set, finer, swapped)
            component ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint32(bit)) & 1 == 1, np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= flip
    planes = [(x >> np.uint32(bit)) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _points(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _with_key(means: np.ndarray, spread: float, bits: int):
    """Adds each point's place on the curve; the middle of the grid is the mean of all points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = (_points(batch.column("point"), len(means)) - means) / (spread or 1) * (1 << bits - 2) + (1 << bits - 1)
            keys = hilbert_keys(np.clip(np.floor(x), 0, (1 << bits) - 1).astype(np.uint32), bits)
            column = pa.array([k.tobytes() for k in keys], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "key"])
    return run


def _blocks(size: int, block: int):
    """Cuts sorted points into blocks: their ids and values, and the box around them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            points, cuts = _points(batch.column("point"), size), np.arange(0, n, block)
            ends = np.append(cuts, n).astype(np.int32)
            lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
            boxes = np.arange(len(cuts) + 1) * size
            yield pa.RecordBatch.from_arrays(
                [lists(ends, batch.column("id")), lists(ends * size, pa.array(points.ravel())),
                 lists(boxes, pa.array(np.minimum.reduceat(points, cuts).ravel())),
                 lists(boxes, pa.array(np.maximum.reduceat(points, cuts).ravel()))], ["ids", "points", "low", "high"])
    return run


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a point in the box from ``low`` to ``high``.

    The centroid nearest to the middle of the box is compared with each other
    one: the difference of their squared distances is linear in the point, so it
    is smallest in a corner. A centroid that is farther even there is left out.
    """
    middle = (low + high) // 2
    best = centroids[((centroids - middle) ** 2).sum(axis=1).argmin()]
    slope = 2 * (best - centroids)
    least = np.minimum(slope * low, slope * high).sum(axis=1) + (centroids ** 2).sum(axis=1) - (best ** 2).sum()
    return np.flatnonzero(least <= 0)


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Ids, points, cluster and squared distance of the vectors of each block."""
    size = centroids.shape[1]
    for batch in batches:
        lows, highs = _points(batch.column("low"), size), _points(batch.column("high"), size)
        for i in range(batch.num_rows):
            points = batch.column("points")[i].values.to_numpy().reshape(-1, size)
            chosen = candidates(lows[i], highs[i], centroids)
            some = centroids[chosen]
            far = (points ** 2).sum(axis=1)[:, None] - 2 * points @ some.T + (some ** 2).sum(axis=1)
            at = far.argmin(axis=1)
            yield batch.column("ids")[i].values, points, chosen[at], far[np.arange(len(at)), at]


def _sums(centroids: np.ndarray):
    """Number and componentwise sums of the vectors nearest to each centroid, once for each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, points, cluster, _ in _nearest(batches, centroids):
            np.add.at(sums, cluster, points)
            counts += np.bincount(cluster, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used]),
                                          pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])
    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _nearest(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])
    return run


def zone_maps(vectors: DataFrame, size: int, bits: int = 2, block: int = BLOCK) -> DataFrame:
    """Blocks of neighbouring vectors with their boxes: ``ids, points, low, high``.

    ``vectors`` has ``id`` and ``point``, an array of ``size`` whole numbers.
    Sorting ends with the id, so that many equal vectors fill several tasks.
    """
    value = lambda i: F.get("point", F.lit(i)).cast("double")
    seen = vectors.agg(F.array(*(F.avg(value(i)) for i in range(size))).alias("means"),
                       F.array(*(F.var_pop(value(i)) for i in range(size))).alias("spread"),
                       F.max(F.greatest(F.array_max("point"), -F.array_min("point"))).alias("largest")).first()
    if (seen["largest"] or 0) >= LARGEST:
        raise ValueError(f"components of vectors must be below {LARGEST}")
    means = np.array([m or 0.0 for m in seen["means"]])
    spread = float(np.sqrt(np.mean([v or 0.0 for v in seen["spread"]])))
    kind = vectors.schema["id"].dataType.simpleString()
    keyed = map_batches(vectors.select("id", "point"), _with_key(means, spread, bits), f"id {kind}, point array<bigint>, key binary")
    ordered = keyed.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    lists = "points array<bigint>, low array<bigint>, high array<bigint>"
    return store(map_batches(ordered, _blocks(size, block), f"ids array<{kind}>, {lists}"), "zone-maps")


def cluster_vectors(blocks: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Nearest centroid of each vector after ``rounds`` of moving the centroids.

    A round replaces each centroid by the mean of its vectors, rounded down; one
    without vectors stays. Of centroids at equal distance the first one counts.
    Returns ``id, cluster, distance`` (squared) and the final centroids.
    """
    for _ in range(rounds):
        found = map_batches(blocks, _sums(centroids), "cluster int, n long, sums array<bigint>")
        rows = (found.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos")
                .agg(F.sum("n").alias("n"), F.sum("col").alias("total")).collect())
        centroids = centroids.copy()
        for r in rows:
            centroids[r["cluster"], r["pos"]] = r["total"] // r["n"]
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return map_batches(blocks, _assign(centroids), f"id {kind}, cluster int, distance long"), centroids


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, none of them null, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def embedding_clusters(spark: SparkSession, base_dir: str, clusters: int = 16, rounds: int = 3, size: int = 64,
                       scale: int = 64) -> DataFrame:
    """Clusters of all embeddings with ``size`` usable components.

    Components are multiplied by ``scale`` and rounded down. The first centroids
    are the vectors whose ids have the smallest checksums. Returns ``vec_id,
    cluster, distance``, the sum of distances in the cluster and over all
    vectors, and a checksum of the cluster's centroid. Repeated rows are all
    kept. Without usable vectors there are no rows.
    """
    vectors = read_table(spark, base_dir, "embeddings").where(usable(F.col("embedding"), size)).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("point"))
    draw = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "point").limit(clusters).collect()
    start = np.array([r["point"] for r in first], np.int64).reshape(-1, size)
    found, centroids = cluster_vectors(zone_maps(vectors, size), start, rounds)
    found = store(found, "clusters")
    sums = {r["cluster"]: r["distance"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    about = spark.createDataFrame(
        [(k, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
         for k, total in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
