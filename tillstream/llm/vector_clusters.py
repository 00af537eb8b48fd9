"""K-means over integer vectors, exact and repeatable, with zone maps that skip most comparisons.

Vectors are put in the order of a Hilbert curve through all their dimensions and written in blocks of
neighbours, each with the smallest and largest value per dimension (its box) and the sum of its vectors.
In every round the box bounds which centroids can be nearest to anything in the block.  Where one is left,
the block's sum goes to it unread; otherwise the vectors are compared exactly with those that are left.

All values are integers, so sums and distances do not depend on how the table is split.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.plans.workspace import new_run_folder

CURVE_BITS = 2
# Largest component after scaling.  Squared distances of up to 2048 such dimensions fit 64-bit integers.
COMPONENT_LIMIT = 1 << 25
# Below this, a squared distance of 64 dimensions is a whole number that doubles hold exactly.
DOUBLE_LIMIT = 1 << 22


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of small unsigned integers along the Hilbert curve, as big-endian bytes.

    Skilling's transform (AIP Conference Proceedings 707, 2004), applied to all rows at once.
    """
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            inverted = (x[i] >> level) & 1 == 1
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flips
    planes = [(x >> level) & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _batch(schema: pa.Schema, *columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _key_vectors(low: int, high: int, dimensions: int, schema: pa.Schema):
    def add_keys(batches):
        for batch in batches:
            vectors = _matrix(batch["vector"], dimensions)
            cells = (vectors - low) * (1 << CURVE_BITS) // (high - low + 1)
            keys = [row.tobytes() for row in hilbert_keys(cells, CURVE_BITS)]
            yield _batch(schema, batch["id"], batch["vector"], pa.array(keys, pa.binary()))

    return add_keys


def _build_blocks(dimensions: int, size: int, schema: pa.Schema):
    def build(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                vectors = _matrix(part["vector"], dimensions)
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part["id"])
                arrays = [pa.array([x.tolist()], pa.list_(pa.int64())) for x in (vectors.min(0), vectors.max(0), vectors.sum(0))]
                yield _batch(schema, ids, pa.array([vectors.astype("<i4").tobytes()], pa.binary()), *arrays)

    return build


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest, ties included, to some point of the box.

    The centroid nearest to the middle is the yardstick.  How much farther another one is changes linearly
    over the box, so its least value lies in a corner that can be named.
    """
    yardstick = centroids[((2 * centroids - low - high) ** 2).sum(1).argmin()]
    away = centroids - yardstick
    corner = np.where(away > 0, high, low)
    least = (centroids**2).sum(1) - (yardstick**2).sum() - 2 * (corner * away).sum(1)
    return np.flatnonzero(least <= 0)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the row of its nearest centroid, the first of equals, and the squared distance."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest < DOUBLE_LIMIT and vectors.shape[1] <= 64 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    squares = (v**2).sum(1)[:, None] - 2 * (v @ c.T) + (c**2).sum(1)
    best = squares.argmin(1)
    return best, squares[np.arange(len(v)), best].astype(np.int64)


def _blocks(batches, centroids: np.ndarray):
    """Each block of a task with its candidates: (ids, vectors' bytes, sum, candidates)."""
    for batch in batches:
        low, high, total = (_matrix(batch[name], centroids.shape[1]) for name in ("low", "high", "total"))
        for i in range(batch.num_rows):
            yield batch["ids"][i].values, batch["vectors"][i], total[i], candidates(low[i], high[i], centroids)


def _vectors(data: pa.Scalar, dimensions: int) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), "<i4").reshape(-1, dimensions).astype(np.int64)


def _sum_clusters(centroids: np.ndarray, schema: pa.Schema):
    def add(batches):
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for ids, data, total, near in _blocks(batches, centroids):
            if len(near) == 1:
                sums[near[0]] += total
                counts[near[0]] += len(ids)
                continue
            vectors = _vectors(data, centroids.shape[1])
            best, _ = nearest(vectors, centroids[near])
            for i, cluster in enumerate(near):
                members = vectors[best == i]
                sums[cluster] += members.sum(0)
                counts[cluster] += len(members)
        found = np.flatnonzero(counts)
        yield _batch(schema, pa.array(found), pa.array(counts[found]), pa.array(sums[found].tolist(), pa.list_(pa.int64())))

    return add


def _assign(centroids: np.ndarray, schema: pa.Schema):
    def assign(batches):
        for ids, data, _, near in _blocks(batches, centroids):
            best, squares = nearest(_vectors(data, centroids.shape[1]), centroids[near])
            yield _batch(schema, ids, pa.array(near[best]), pa.array(squares))

    return assign


def _map(df: DataFrame, function, ddl: str, id_type: str, *settings) -> DataFrame:
    """``mapInArrow`` with a schema in which ``ID`` stands for the type of the ids."""
    schema = StructType.fromDDL(ddl.replace("ID", id_type))
    return df.mapInArrow(function(*settings, to_arrow_schema(schema)), schema)


def cluster_vectors(
    spark: SparkSession, table: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64,
    scale: int = 1024, seed: int = 3, row_id: str = "vec_id", vector: str = "embedding", block_size: int = 512,
) -> DataFrame:
    """Cluster the vectors of ``table`` around ``clusters`` centroids in ``rounds`` rounds.

    A component x counts as ``floor(scale * x)``.  The first centroids are the vectors whose
    ``<seed>:<id>`` has the smallest SHA-256.  Returns per vector ``row_id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and over all) and
    ``centroid``, its cluster's components.

    Vectors that are null, of another length, or hold a null, a NaN, an infinity or a component beyond
    2**25 after scaling are left out.  Ties go to the smaller centroid; repeated vectors are clustered one
    by one.  A null id is never a first centroid before others.  With fewer vectors than clusters each is
    a first centroid; an empty table gives no rows.  Other columns are ignored.
    """
    folder = new_run_folder(spark, "vector-clusters")
    id_type = table.schema[row_id].dataType.simpleString()
    fits = F.col(vector).isNotNull() & (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < COMPONENT_LIMIT))
    kept = table.where(fits).select(
        F.col(row_id).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(F.asc_nulls_last(draw), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dimensions)

    span = kept.agg(F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")).first()
    keyed = _map(kept, _key_vectors, "id ID, vector array<long>, key binary", id_type, span["low"], span["high"], dimensions)
    # Equal vectors have equal keys; the id spreads them over several ranges.
    ordered = keyed.repartitionByRange("key", F.xxhash64("id")).sortWithinPartitions("key")
    _map(ordered.select("id", "vector"), _build_blocks, "ids array<ID>, vectors binary, low array<long>, high array<long>, total array<long>",
         id_type, dimensions, block_size).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    for _ in range(rounds if first else 0):
        parts = _map(blocks, _sum_clusters, "cluster int, n long, total array<long>", id_type, centroids)
        sums = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(dimensions)]).alias("total"))
        for r in sums.collect():
            centroids[r["cluster"]] = [x // r["n"] for x in r["total"]]

    _map(blocks, _assign, "id ID, cluster int, distance long", id_type, centroids).write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}

    def per_cluster(values: list, kind: str):
        return F.get(F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>"), F.col("cluster"))

    numbers = range(len(centroids))
    return assigned.select(
        F.col("id").alias(row_id), "cluster", "distance",
        per_cluster([inertia.get(i, 0) for i in numbers], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.split(per_cluster([",".join(map(str, centroids[i])) for i in numbers], "string"), ",").cast("array<long>").alias("centroid"))
