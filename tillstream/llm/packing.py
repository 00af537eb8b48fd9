"""Packing of tokenised documents into training windows by multiway number differencing.

Documents longer than a window are cut into full windows and a rest.  The rests are then split into
windows of nearly equal length by the Karmarkar-Karp method: every piece begins as a partition with
one loaded window, and the two partitions with the largest imbalance are merged again and again,
heavy windows onto light ones.  If a window ends above the capacity, the split is repeated with more
windows.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstream.llm.memo import Memo
from tillstream.plans.workspace import new_run_folder

WINDOW = 4096
BLOCK_WINDOWS = 256
# Every piece of a block takes memory for each of the block's windows, so short pieces end a block early.
BLOCK_PIECES = 1 << 14
# Byte-level vocabularies write bytes without a printable Latin-1 character as the letters from U+0100 on.
BYTE_LETTERS = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], range(0x100, 0x144)))


class WordTokenizer:
    """Token ids by a tokenizer that drops white space, looked up word by word.

    The tokenizer never merges across white space, so a text's ids are those of its words.  Words of
    plain Latin letters and symbols are lower-cased and split as the tokenizer would, so that
    different spellings and punctuation share one look-up.
    """

    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    PLAIN = regex.compile(r"[!-~¡-į]+")

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = self.tokenizer.model.tokenize
        self.parts = Memo(self._encode_part, 700_000)
        self.words = Memo(self._encode_word, 700_000)

    def _encode_part(self, part: str) -> bytes:
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.merge(letters)]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        if "<|" in word or not self.PLAIN.fullmatch(word):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.parts.__getitem__, self.PARTS.findall(word.lower())))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_file: str) -> WordTokenizer:
    return WordTokenizer(tokenizer_file)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, *, end_id: int = 2, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and cut them into pieces of at most ``window`` tokens.

    Returns doc_id, start (the document's ids before the piece), length, doc_tokens and ids
    (little-endian unsigned 32-bit integers).  Every document ends with ``end_id``, so a null or empty
    text is one piece of one id.  Rows are cut one by one: repeated rows give repeated pieces.
    ``tokenizer_file`` is a path that every executor can open; other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                rows += [(doc_id, at // 4, len(ids) // 4, ids[at : at + 4 * window]) for at in range(0, len(ids), 4 * window)]
            doc_ids, starts, sizes, ids = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, ids binary")


def differencing(lengths: np.ndarray, windows: int) -> list[list[int]]:
    """Split items into ``windows`` groups of nearly equal total length."""
    joined: list[tuple[int, int]] = []  # bundle len(lengths) + i holds two smaller bundles
    heap = []
    for i, length in enumerate(lengths.tolist()):
        loads, bundles = np.zeros(windows, np.int64), np.full(windows, -1)
        loads[0], bundles[0] = length, i
        heap.append((-length, i, loads, bundles))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, loads, bundles = heapq.heappop(heap)
        _, _, light, others = heapq.heappop(heap)
        loads, others = loads + light[::-1], others[::-1]
        both = np.flatnonzero((bundles >= 0) & (others >= 0))
        merged = np.maximum(bundles, others)
        merged[both] = np.arange(len(both)) + len(lengths) + len(joined)
        joined += zip(bundles[both].tolist(), others[both].tolist())
        order = np.argsort(-loads, kind="stable")
        loads = loads[order]
        heapq.heappush(heap, (int(loads[-1] - loads[0]), tie, loads, merged[order]))
    groups = []
    for bundle in heap[0][3].tolist() if heap else []:
        group, open_ = [], [bundle] if bundle >= 0 else []
        while open_:
            item = open_.pop()
            if item < len(lengths):
                group.append(item)
            else:
                open_ += joined[item - len(lengths)]
        groups.append(sorted(group))
    return [group for group in groups if group]


def fill_windows(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece, with no window above its capacity."""
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = lengths == window
    numbers[full] = np.arange(full.sum())
    rests = np.flatnonzero(~full)
    count = -(-int(lengths[rests].sum()) // window)
    while len(rests):
        groups = differencing(lengths[rests], count)
        excess = sum(max(int(lengths[rests[group]].sum()) - window, 0) for group in groups)
        if not excess:
            for number, group in enumerate(groups, int(full.sum())):
                numbers[rests[group]] = number
                offsets[rests[group]] = np.cumsum(lengths[rests[group]]) - lengths[rests[group]]
            break
        count += max(excess // window, 1)
    return numbers, offsets


def _place_pieces(window: int, block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = TaskContext.get().partitionId() << 40

        def place(rows: pa.Table) -> pa.RecordBatch:
            nonlocal used
            numbers, offsets = fill_windows(rows["length"].to_numpy(), window)
            rows = rows.append_column("sequence_id", pa.array(numbers + used)).append_column("offset", pa.array(offsets))
            used += int(numbers.max()) + 1
            return rows.combine_chunks().to_batches()[0]

        waiting, tokens, pieces = [], 0, 0
        for batch in batches:
            begin, total = 0, np.cumsum(batch.column("length").to_numpy())
            while begin < batch.num_rows:
                end = int(np.searchsorted(total, block * window - tokens + (total[begin - 1] if begin else 0))) + 1
                part = batch.slice(begin, min(end - begin, BLOCK_PIECES - pieces))
                waiting.append(part)
                tokens += int(part.column("length").to_numpy().sum())
                pieces += part.num_rows
                begin += part.num_rows
                if tokens >= block * window or pieces >= BLOCK_PIECES:
                    yield place(pa.Table.from_batches(waiting))
                    waiting, tokens, pieces = [], 0, 0
        if waiting:
            yield place(pa.Table.from_batches(waiting))

    return run


def pack_pieces(spark: SparkSession, pieces: DataFrame, *, window: int = WINDOW, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Place pieces in windows of at most ``window`` tokens: adds sequence_id and offset.

    ``pieces`` has doc_id, start and length (1 to ``window``) and any other columns, which are kept.
    Pieces are written once, then split into blocks of about ``block_windows`` windows, fewer where pieces are
    very short, that are balanced one by one; blocks are formed in the order of a hash of doc_id and start, so
    a task that runs again gives the same windows.  No pieces give an empty result.
    """
    folder = new_run_folder(spark, "packing")
    pieces.withColumn("place", F.xxhash64("doc_id", "start")).write.parquet(f"{folder}/pieces")
    written = spark.read.parquet(f"{folder}/pieces")
    total = written.agg(F.sum("length")).first()[0] or 0
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = min(max(total // (4 * block_windows * window), 1), most)
    kept = [c for c in written.columns if c != "place"]
    schema = written.select(*kept).schema.add("sequence_id", "long").add("offset", "long")
    in_order = written.repartition(parts, "place").sortWithinPartitions("place", *[c for c, kind in written.dtypes if kind in ("bigint", "int") and c != "place"])
    return in_order.select(*kept).mapInArrow(_place_pieces(window, block_windows), schema)
