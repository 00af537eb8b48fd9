"""Removal of long passages that occur more than once, decided in suffix order.

A passage is repeated where two suffixes of the collection share a prefix of at least ``LENGTH``
bytes, which neighbours in suffix order show.  Sorting all suffixes of all documents in one
place does not scale, so the collection is first cut into frames:

1. Every window of LENGTH bytes has an anchor: the ``ANCHOR`` bytes in it with the smallest hash.  Equal
   windows have equal anchors at the same place, so only frames (anchors with all windows around
   them) that share an anchor can hold a repeat.  Equal frames are counted before any text moves.
2. The frames that share an anchor but differ are built into one suffix order column by column: each
   round inserts one symbol per frame from the right, re-sorts the frames by it (a stable sort keeps
   the order of the earlier rounds, as in the Burrows-Wheeler transform) and updates the common
   prefixes of neighbours.  A common prefix of LENGTH bytes marks the window that starts there.
3. The marks return to their documents, where the covered bytes are cut out.

The columns of a block of frames are the sequential unit: blocks are bounded, and between the steps all
rows lie in Parquet files that are written and read in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.llm.hashing import BASE, byte_codes, mix, prefix_sums
from tillstream.plans.workspace import new_run_folder

LENGTH = 200
ANCHOR = 40
REACH = LENGTH - ANCHOR  # bytes before an anchor at which its first window can start
WIDTH = REACH + LENGTH
PAD = b"\xff"  # never part of UTF-8
SLICE = 1 << 20
BLOCK_FRAMES = 16_384
MAX_VARIANTS = 60_000


def _sliding(values: np.ndarray, width: int, smaller: bool) -> np.ndarray:
    """Minimum (or maximum) of every ``width`` neighbouring values."""
    best, neutral = (np.minimum, np.uint64(2**64 - 1)) if smaller else (np.maximum, np.uint64(0))
    count = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, neutral)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = best.accumulate(rows, axis=1).ravel()
    behind = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:count], ahead[width - 1 : width - 1 + count])


def find_frames(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of a text: positions, anchor hashes and frame hashes.

    Long texts are read in overlapping slices.  Texts below LENGTH bytes have no window.
    """
    places, anchors, frames = [], [], []
    for start in range(0, max(len(text) - LENGTH + 1, 0), SLICE):
        low = max(start - REACH, 0)
        data = np.frombuffer(text, np.uint8, min(start + SLICE + WIDTH, len(text)) - low, low)
        sums, down = prefix_sums(data, byte_codes(False))
        first = start - low
        count = len(data) - ANCHOR + 1
        hashes = mix((sums[ANCHOR:] - sums[:count]) * down[:count])[first:]
        windows = _sliding(hashes, REACH + 1, True)[:SLICE]
        around = np.zeros(len(windows) + 2 * REACH, np.uint64)
        around[REACH : REACH + len(windows)] = windows
        at = np.flatnonzero(hashes[: len(windows) + REACH] == _sliding(around, REACH + 1, False))
        place = at + first
        left, right = np.maximum(place - REACH, 0), np.minimum(place + LENGTH, len(data))
        places.append(place + low)
        anchors.append(hashes[at])
        frames.append(mix((sums[right] - sums[left]) * down[left] + ((place - left) * WIDTH + (right - place)).astype(np.uint64) * np.uint64(BASE)))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(anchors)[first], np.concatenate(frames)[first]


def repeated_windows(symbols: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Which windows of a block of frames also start in another frame of the block.

    ``symbols`` has one row of WIDTH bytes per frame, aligned at the anchor; ``inside`` is false beyond
    the text.  Returns a row per frame with an entry for each of the REACH + 1 window starts.
    """
    frames = len(symbols)
    columns, valid = np.ascontiguousarray(symbols.T), np.ascontiguousarray(inside.T)
    found = np.zeros((REACH + 1, frames), bool)
    order, common = np.arange(frames), np.zeros(frames + 1, np.int16)
    for column in range(WIDTH - 1, -1, -1):
        symbol = columns[column][order]
        moved = np.argsort(symbol, kind="stable")
        before, after = moved[:-1], moved[1:]
        shared = np.flatnonzero(symbol[before] == symbol[after])
        low, high = before[shared] + 1, after[shared] + 1
        least = common[high - 1]
        apart = np.flatnonzero(high - low > 1)
        if len(apart):
            ranges = np.empty(2 * len(apart), np.intp)
            ranges[::2], ranges[1::2] = low[apart], high[apart]
            least[apart] = np.minimum.reduceat(common, ranges)[::2]
        order = order[moved]
        common = np.zeros(frames + 1, np.int16)
        common[shared + 1] = np.minimum(least + 1, LENGTH)
        beyond = ~valid[column][order]
        common[:-1][beyond] = 0
        common[1:][beyond] = 0
        if column <= REACH:
            long = common == LENGTH
            found[column][order] = long[:-1] | long[1:]
    return found.T


def _ids_and_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        yield doc_id, text.as_buffer().to_pybytes() if text.is_valid else b""


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different frame of each document, with its number of occurrences there."""
    for batch in batches:
        parts = []
        for doc_id, text in _ids_and_texts(batch):
            places, anchors, frames = find_frames(text)
            different, first, copies = np.unique(frames, return_index=True, return_counts=True)
            parts.append((anchors[first], different, np.full(len(first), doc_id, np.int64), places[first], copies))
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0)] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0].view(np.int64)), pa.array(columns[1].view(np.int64)), pa.array(columns[2]),
             pa.array(columns[3].astype(np.int64)), pa.array(columns[4].astype(np.int64))],
            names=["anchor", "frame", "row", "place", "copies"],
        )


def _cut_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each listed anchor of a document, padded to WIDTH, and how far they reach."""
    for batch in batches:
        anchors, frames, lefts, rights, texts = [], [], [], [], []
        for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
            text = text.as_buffer().to_pybytes()
            for item in wanted:
                place = item["place"]
                left, right = min(place, REACH), min(len(text) - place, LENGTH)
                anchors.append(item["anchor"])
                frames.append(item["frame"])
                lefts.append(left)
                rights.append(right)
                texts.append(PAD * (REACH - left) + text[place - left : place + right] + PAD * (LENGTH - right))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), pa.array(frames, pa.int64()), pa.array(lefts, pa.int32()), pa.array(rights, pa.int32()), pa.array(texts, pa.binary())],
            names=["anchor", "frame", "before", "after", "symbols"],
        )


def _inside(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    column = np.arange(WIDTH)
    return (column >= REACH - before[:, None]) & (column < REACH + after[:, None])


def _compare_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort frames in blocks that end between anchors; rows arrive in the order of their anchors."""
    waiting: list[pa.RecordBatch] = []

    def compare(table: pa.Table) -> pa.RecordBatch:
        symbols = np.frombuffer(b"".join(table["symbols"].to_pylist()), np.uint8).reshape(-1, WIDTH)
        found = repeated_windows(symbols, _inside(table["before"].to_numpy(), table["after"].to_numpy()))
        some = found.any(axis=1)
        frames = table["frame"].to_numpy()[some]
        return pa.RecordBatch.from_arrays(
            [pa.array(frames), pa.array([x.tobytes() for x in np.packbits(found[some], axis=1)], pa.binary())], names=["frame", "windows"])

    for batch in batches:
        waiting.append(batch)
        if sum(x.num_rows for x in waiting) < BLOCK_FRAMES:
            continue
        table = pa.Table.from_batches(waiting)
        anchors = table["anchor"].to_numpy()
        end = int(np.searchsorted(anchors, anchors[-1]))
        if end:
            yield compare(table.slice(0, end))
            waiting = table.slice(end).to_batches()
    if waiting and sum(x.num_rows for x in waiting):
        yield compare(pa.Table.from_batches(waiting))


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of every window of each frame; a window is repeated where another frame has it at the same start."""
    for batch in batches:
        inside = _inside(batch.column(2).to_numpy(), batch.column(3).to_numpy())
        frames, starts, digests = [], [], []
        for frame, text, valid in zip(batch.column(1).to_pylist(), batch.column(4).to_pylist(), inside):
            for start in range(REACH + 1):
                if valid[start] and valid[start + LENGTH - 1]:
                    frames.append(frame)
                    starts.append(start)
                    digests.append(hashlib.blake2b(text[start : start + LENGTH], digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [pa.array(frames, pa.int64()), pa.array(starts, pa.int32()), pa.array(digests, pa.binary())], names=["frame", "start", "window"])


def covered_bytes(text: bytes, marks: list[dict]) -> np.ndarray:
    """Which bytes of a text lie in a repeated window.

    ``marks`` has frames of this text with their repeated windows, as bits or as a list of starts
    (neither: all of them).  Frames that occur twice in the text itself are found here.
    """
    edges = np.zeros(len(text) + 1, np.int64)
    places, _, frames = find_frames(text)
    different, member, copies = np.unique(frames, return_inverse=True, return_counts=True)
    whole = copies > 1
    partly = {}
    for mark in marks:
        i = int(np.searchsorted(different, np.int64(mark["frame"]).view(np.uint64)))
        if mark["windows"] is not None:
            partly[i] = np.flatnonzero(np.unpackbits(np.frombuffer(mark["windows"], np.uint8), count=REACH + 1)) - REACH
        elif mark["starts"] is not None:
            partly[i] = np.array(mark["starts"]) - REACH
        else:
            whole[i] = True
    every = places[whole[member]]
    np.add.at(edges, np.maximum(every - REACH, 0), 1)
    np.add.at(edges, np.minimum(every + LENGTH, len(text)), -1)
    if partly:
        for i, place in zip(member, places):
            if i in partly and not whole[i]:
                np.add.at(edges, place + partly[i], 1)
                np.add.at(edges, place + partly[i] + LENGTH, -1)
    return np.cumsum(edges[:-1]) > 0


def _cut_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the marked bytes out of (doc_id, text, marks); further columns pass through."""
    for batch in batches:
        sizes, removed, spans, texts = [], [], [], []
        for text, marks in zip(batch.column(1), batch.column(2).to_pylist()):
            text = text.as_buffer().to_pybytes() if text.is_valid else b""
            gone = covered_bytes(text, marks or []) if len(text) >= LENGTH else np.zeros(len(text), bool)
            edges = np.flatnonzero(np.diff(gone.view(np.int8), prepend=0, append=0)).reshape(-1, 2)
            sizes.append(len(text))
            removed.append(int(gone.sum()))
            spans.append(edges.tolist())
            texts.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if len(edges) else text)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))),
             pa.array(texts, pa.binary()), *batch.columns[3:]],
            names=["doc_id", "n_bytes", "n_removed", "spans", "kept", *batch.schema.names[3:]],
        )


def remove_repeats(
    spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", max_variants: int = MAX_VARIANTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Cut out every byte covered by a string of LENGTH bytes that also starts anywhere else.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, spans (removed runs as [start, end) byte
    positions) and kept (the remaining bytes, which may cut a character in two), and carried (a struct of
    the columns named in ``carry``, if any).

    Matches never cross documents, may overlap, and are judged on the input.  A null text counts as
    empty; texts below LENGTH bytes stay whole.  Rows that repeat a doc_id are documents of their own,
    so a repeated long row is removed from both; null ids are allowed.  An empty table gives an empty
    result; other columns are ignored.  Anchors with more than ``max_variants`` different frames are
    compared window by window over the cluster, so no block outgrows a task.
    """
    folder = new_run_folder(spark, "repeats")
    columns = [F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")]
    texts = docs.select(F.xxhash64(*columns).alias("row"), *columns)

    texts.select("row", "text").mapInArrow(_anchor_rows, "anchor long, frame long, row long, place long, copies long").write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    again = anchors.groupBy("anchor").agg(F.sum("copies").alias("copies")).where("copies > 1").select("anchor")
    anchors.join(again, "anchor", "left_semi").write.parquet(f"{folder}/again")
    again = spark.read.parquet(f"{folder}/again")

    again.groupBy("anchor", "frame").agg(F.sum("copies").alias("copies"), F.min(F.struct("row", "place")).alias("first")).write.parquet(f"{folder}/frames")
    frames = spark.read.parquet(f"{folder}/frames")
    mixed = frames.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants"), F.min("copies").alias("fewest")).where("variants > 1 and fewest = 1")
    wanted = frames.join(mixed, "anchor").groupBy("first.row").agg(F.collect_list(F.struct("anchor", "frame", "first.place")).alias("wanted"))
    texts.select("row", "text").join(wanted, "row").select("text", "wanted").mapInArrow(
        _cut_frames, "anchor long, frame long, before int, after int, symbols binary").write.parquet(f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts")

    crowded = mixed.where(F.col("variants") > max_variants).select("anchor")
    crowded.write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")
    many = not crowded.isEmpty()
    in_blocks = cuts.join(crowded, "anchor", "left_anti") if many else cuts
    marks = in_blocks.repartition("anchor").sortWithinPartitions("anchor", "frame").mapInArrow(
        _compare_frames, "frame long, windows binary").withColumn("starts", F.lit(None).cast("array<int>"))
    if many:
        windows = cuts.join(crowded, "anchor", "left_semi").mapInArrow(_window_rows, "frame long, start int, window binary")
        twice = windows.groupBy("start", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("start", "window")
        starts = windows.join(twice, ["start", "window"], "left_semi").groupBy("frame").agg(F.collect_set("start").alias("starts"))
        marks = marks.unionByName(starts.select("frame", F.lit(None).cast("binary").alias("windows"), "starts"))
    whole = frames.where("copies > 1").select("frame", F.lit(None).cast("binary").alias("windows"), F.lit(None).cast("array<int>").alias("starts"))
    marks = marks.join(whole.select("frame"), "frame", "left_anti").unionByName(whole)
    marked = again.select("frame", "row").join(marks, "frame").groupBy("row").agg(F.collect_set(F.struct("frame", "windows", "starts")).alias("marks"))
    carried = [F.struct(*carry).alias("carried")] if carry else []
    whole_rows = docs.select(F.xxhash64(*columns).alias("row"), *columns, *carried).join(marked, "row", "left")
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, spans array<array<long>>, kept binary")
    if carry:
        schema.add(whole_rows.schema["carried"])
    return whole_rows.select("doc_id", "text", "marks", *(["carried"] if carry else [])).mapInArrow(_cut_repeats, schema)
