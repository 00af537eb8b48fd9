"""Near-duplicate documents by one-permutation MinHash.

One hash function splits a document's shingles into bins and the smallest hash of each bin is its
signature.  Empty bins borrow the value of a filled bin chosen by a second hash of the bin and
the attempt (optimal densification), so signatures of short texts agree as often as their sets
do.  Bands of the signature are bucket keys.  In each bucket one document is the hub and only
hub-member pairs are candidates, so a bucket of n documents costs n pairs; candidates are
confirmed on the full shingle sets.  Members that did not join their hub meet other hubs in a few
further passes.  Documents of buckets that still hold several groups are then joined on their rarest
shingles (prefix filter), which finds every pair that is left among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.components import connected_components
from tillstream.llm.hashing import BASE, mix, shingle_set
from tillstream.llm.membership import among
from tillstream.plans.workspace import new_run_folder

BANDS, ROWS = 24, 6
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
PASSES = 4  # with hubs; what they leave apart is few enough for the search by rarest shingles
DEALT = 500  # entries of one shingle that a task compares at a time
SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


@lru_cache(maxsize=4)
def _borrow_order(bins: int) -> np.ndarray:
    """For each attempt and bin, the bin to borrow from."""
    attempts = 64 * bins
    return (mix(np.arange(1, attempts * bins + 1, dtype=np.uint64)) % np.uint64(bins)).astype(np.intp).reshape(attempts, bins)


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Densified one-permutation signature of a non-empty sorted array of shingle hashes."""
    out = np.full(bins, EMPTY)
    out[(shingles % np.uint64(bins)).astype(np.intp)[::-1]] = shingles[::-1]  # the smallest is written last
    filled = out != EMPTY
    missing = np.flatnonzero(~filled)
    for order in _borrow_order(bins):
        if not len(missing):
            break
        source = order[missing]
        found = filled[source]
        out[missing[found]] = out[source[found]]
        missing = missing[~found]
    out[missing] = shingles[0]
    return out


def band_keys(signature_: np.ndarray, bands: int) -> np.ndarray:
    """One bucket key per band of the signature; equal bands at other places have other keys."""
    rows = signature_.reshape(bands, -1)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        key = mix(key * np.uint64(BASE) + column)
    return key


def _signatures(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, set_a, set_b, keys = [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_set(text.as_buffer().to_pybytes(), width) if text.is_valid else np.zeros(0, np.uint64)
                ids.append(doc_id)
                sizes.append(len(shingles))
                set_a.append(np.add.reduce(mix(shingles)).astype(np.int64))
                set_b.append(np.add.reduce(mix(shingles ^ np.uint64(BASE))).astype(np.int64))
                keys.append(band_keys(signature(shingles, bands * rows), bands).view(np.int64) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(set_a, pa.int64()), pa.array(set_b, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub_text, hub_set = None, None
        for batch in batches:
            linked = []
            for hub, member in zip(batch.column(2), batch.column(3)):
                text = hub.as_buffer().to_pybytes()
                if text != hub_text:
                    hub_text, hub_set = text, shingle_set(text, width)
                other = shingle_set(member.as_buffer().to_pybytes(), width)
                both = len(np.intersect1d(hub_set, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(hub_set) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingle_set(text.as_buffer().to_pybytes(), width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), node)), pa.array(found.view(np.int64))], names=["node", "shingle"])

    return run


def near_duplicates(
    spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    width: int = 5, percent: int = 85, bands: int = BANDS, rows: int = ROWS,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` % alike.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links, itself included) and kept (the document is that smallest one).

    A null, empty or blank text has no shingles and is linked with nothing.  Documents with equal
    sets form one class before the search, so a text repeated many times costs one search.  Rows
    that repeat a doc_id with the same text share their result; a null doc_id never leads a group
    of documents that have one.  An empty table gives an empty result; other columns are ignored.
    """
    folder = new_run_folder(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts.mapInArrow(_signatures(width, bands, rows), SIGNATURES).write.parquet(f"{folder}/signatures")
    found = spark.read.parquet(f"{folder}/signatures")

    same_set = ["n_shingles", "set_a", "set_b"]
    classes = found.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("leader"), F.min_by("bands", "doc_id").alias("bands"))
    classes.where("leader is not null").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    members = classes.select(F.explode("bands").alias("bucket"), F.col("leader").alias("node"), F.col("n_shingles").alias("size"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members.join(shared, "bucket", "left_semi").groupBy("node", "size").agg(F.collect_list("bucket").alias("buckets")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")  # at most one bucket per band each
    wanted = among(texts, nodes.select(F.col("node").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    wanted.write.parquet(f"{folder}/texts")
    searched = spark.read.parquet(f"{folder}/texts")

    labels = _link(spark, nodes, searched, folder, width, percent)
    grouped = classes.join(labels.withColumnRenamed("node", "leader"), "leader", "left").select(
        *same_set, F.coalesce("component", "leader").alias("component_id")
    )
    return found.select("doc_id", *same_set).join(grouped, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.col("component_id").isNull()).alias("kept"),
    )


def _placed(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Every bucket entry with the component of its document."""
    return nodes.join(labels, "node", "left").select(
        "node", "size", F.coalesce("component", "node").alias("component"), F.explode("buckets").alias("bucket")
    )


def _test(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the full shingle sets of pairs (a, b): (a, b, linked)."""
    return pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("member")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("hub")), "a"
    ).select("a", "b", "hub", "member").mapInArrow(_confirm(width, percent), "a long, b long, linked boolean")


def _link(spark: SparkSession, nodes: DataFrame, texts: DataFrame, folder: str, width: int, percent: int) -> DataFrame:
    """Components over confirmed links between documents that share a bucket: (node, component).

    Each pass names a hub per bucket by another hash, and tests it against the members that are not
    yet in its component.  The first pass tests each member against one hub only, since a group of
    copies is mostly joined by that.  No pair is tested twice.  After the passes, members that
    never met as hub and member are compared through their rarest shingles.
    """
    labels, tested = spark.createDataFrame([], "node long, component long"), []
    for step in range(PASSES):
        order = F.col("node") if step < 2 else F.xxhash64("node", F.lit(step))
        placed = _placed(nodes, labels)
        hubs = placed.groupBy("bucket").agg(
            F.min_by(F.struct("node", "size", "component"), order).alias("hub"), (F.min("component") < F.max("component")).alias("open")
        ).where("open").drop("open")
        pairs = placed.join(hubs, "bucket").where(
            (F.col("hub.component") != F.col("component"))
            & (F.least("size", "hub.size") * 100 >= F.greatest("size", "hub.size") * percent)
        ).select(F.col("hub.node").alias("a"), F.col("node").alias("b"))
        if step == 0:
            pairs = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
        else:
            pairs = _untested(spark, pairs, tested)
        _test(pairs, texts, width, percent).write.parquet(f"{folder}/links-{step}")
        tested.append(f"{folder}/links-{step}")
        new = spark.read.parquet(tested[-1]).where("linked").select("a", "b")
        if step > 1 and new.isEmpty():
            break
        labels = _joined(spark, labels, new, f"{folder}/components-{step}")
    pairs = _untested(spark, _rare_pairs(spark, _placed(nodes, labels), texts, folder, width, percent), tested)
    _test(pairs, texts, width, percent).write.parquet(f"{folder}/links-rest")
    new = spark.read.parquet(f"{folder}/links-rest").where("linked").select("a", "b")
    return labels if new.isEmpty() else _joined(spark, labels, new, f"{folder}/components-rest")


def _joined(spark: SparkSession, labels: DataFrame, new: DataFrame, folder: str) -> DataFrame:
    stars = labels.select(F.col("node").alias("a"), F.col("component").alias("b"))  # links so far
    return connected_components(spark, stars.unionByName(new), folder)


def _untested(spark: SparkSession, pairs: DataFrame, tested: list[str]) -> DataFrame:
    """Each pair once, whichever way round, without those in the files of tested pairs."""
    known = spark.read.parquet(*tested).select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    pairs = pairs.groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).agg(F.min("a").alias("a"))
    return pairs.join(known, ["low", "high"], "left_anti").select("a", F.expr("if(a = low, high, low)").alias("b"))


def _rare_pairs(spark: SparkSession, placed: DataFrame, texts: DataFrame, folder: str, width: int, percent: int) -> DataFrame:
    """All pairs (a, b) that can be alike and lie apart, among the documents of buckets with several components.

    With all shingles in one order, the rarest first, two sets that are alike enough share one of their
    first shingles: of n, at most n - percent % of n + 1.  Shingles of a single document only take up
    places.  The first shared one also bounds the overlap by what follows it.
    """
    several = placed.groupBy("bucket").agg((F.min("component") < F.max("component")).alias("open")).where("open").select("bucket")
    placed.join(several, "bucket", "left_semi").select("node", "size", "component").distinct().write.parquet(f"{folder}/apart")
    apart = spark.read.parquet(f"{folder}/apart")
    texts.join(apart, texts["doc_id"] == apart["node"], "left_semi").select("doc_id", "text").mapInArrow(
        _shingles(width), "node long, shingle long").write.parquet(f"{folder}/shingles")
    shingles = spark.read.parquet(f"{folder}/shingles")

    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ordered = shingles.join(shared, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    places = F.expr(f"cast(size(shared) - (size * {percent} + 99) div 100 + 1 as int)")
    ordered.join(apart, "node").withColumn("places", places).where("places > 0").select(
        "node", "size", "component", F.size("shared").alias("n_shared"), F.posexplode(F.slice("shared", 1, F.col("places"))).alias("at", "entry")
    ).select("node", "size", "component", "entry.shingle", (F.col("n_shared") - F.col("at")).alias("left")).write.parquet(f"{folder}/rarest")
    rarest = spark.read.parquet(f"{folder}/rarest")

    # A shingle's largest component is never joined with itself, so a large group costs no more than its size.
    # Entries of a common shingle are dealt over several keys, and the others meet them at each.
    largest = rarest.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("components"),
        F.ceil(F.sum("n") / DEALT).alias("hands")
    ).where("components > 1").drop("components")
    entries = rarest.join(largest, "shingle")
    one = entries.where("component <> main").withColumn("hand", F.explode(F.expr("sequence(0L, hands - 1)"))).alias("one")
    other = entries.withColumn("hand", F.expr("pmod(xxhash64(node), hands)")).alias("other")
    overlap = F.least("one.left", "other.left") * (100 + percent) >= (F.col("one.size") + F.col("other.size")) * percent
    return one.join(
        other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.hand") == F.col("other.hand"))
        & (F.col("one.component") != F.col("other.component")) & overlap
        & ((F.col("other.component") == F.col("other.main")) | (F.col("one.node") < F.col("other.node")))
    ).select(F.col("one.node").alias("a"), F.col("other.node").alias("b"))
