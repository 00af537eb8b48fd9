"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can end its encoding: the one whose bytes end the
prefix and that may follow the last token of the shorter prefix before it.  Two tokens may stand side
by side if merging their joined bytes gives the same two tokens again.  One last token per prefix
is thus the whole state: appending only adds entries, and an edit only renews entries up to where
the old ones hold again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.memo import Memo

# The split pattern of the vocabulary: contractions, letters, digits and symbols with a space before, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one token per line: its bytes in base 64, and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes byte strings by the last token of each of their prefixes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.matches = ahocorasick.Automaton()  # finds every token that ends at a byte; one character per byte
        for token, rank in ranks.items():
            self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()
        self.follows = Memo(lambda pair: self._stay_apart(*pair))
        self.edges = Memo(self._edge_parts)

    def merge(self, data: bytes, below: int | None = None) -> list[int]:
        """The encoding by definition: join the neighbours with the lowest rank until none is a token.

        With ``below``, only tokens of lower ranks are formed.
        """
        parts, limit = [data[i : i + 1] for i in range(len(data))], len(self.ranks) if below is None else below
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= limit:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def _edge_parts(self, key: tuple[int, int]) -> list[tuple[bytes, int, int]]:
        """The parts that stand at one edge of a token while it is being formed.

        ``key`` is the token and the edge (0: first part, -1: last part).  Each part comes with its own
        rank (when it is formed) and the rank of the part that takes it in.
        """
        token, edge = key
        found, taken = [], len(self.ranks)
        while True:
            data = self.bytes_of[token]
            found.append((data, token if len(data) > 1 else -1, taken))
            if len(data) == 1:
                return found
            taken, token = token, self.merge(data, below=token)[edge]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the same two tokens.

        It does unless two parts meet at the seam, both there at once, whose join is a token that is due
        before either is taken in; of equal ranks the left one comes first.
        """
        for a, made_a, taken_a in self.edges[left, -1]:
            for b, made_b, taken_b in self.edges[right, 0]:
                rank = self.ranks.get(a + b)
                if rank is not None:
                    due = max(rank, made_a, made_b)
                    if due < taken_a and due <= taken_b:
                        return False
        return True

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Last tokens of all prefixes of ``data``, given those of its first ``len(last)``."""
        last, follows, done = list(last), self.follows, len(last)
        skip = max(done - self.longest, 0)
        for end, (token, length) in self.matches.iter(data[skip:].decode("latin-1")):
            end += skip
            if end == done:  # the prefix up to and with this byte has no token yet
                start = end - length
                if start < 0 or follows[last[start], token]:
                    last.append(token)
                    done += 1
        return last

    def replace(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """The byte string and its last tokens after ``data[start:stop]`` became ``new``.

        Behind the edit, once as many entries in a row as the longest token has bytes are what they
        were, all later ones are too.
        """
        edited, shift = data[:start] + new + data[stop:], len(new) - (stop - start)
        renewed, same = last[:start], 0
        while len(renewed) < len(edited):
            at = len(renewed)
            renewed = self.extend(edited[: at + self.longest], renewed)
            for old in range(at - shift, len(renewed) - shift):
                same = same + 1 if old >= stop and last[old] == renewed[old + shift] else 0
                if same >= self.longest:
                    return edited, renewed[: old + shift + 1] + last[old + 1 :]
        return edited, renewed

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding that a list of last tokens stands for."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.bytes_of[found[-1]])
        return found[::-1]

    def encode(self, data: bytes) -> list[int]:
        return self.tokens(self.extend(data, []))


class TextEncoder:
    """Encodes whole texts: each match of the split pattern by itself."""

    def __init__(self, ranks: dict[bytes, int]):
        self.prefixes = PrefixEncoder(ranks)
        self.pattern = regex.compile(PATTERN)
        self.odd_spaces = regex.compile(r" (?:\s|$)")
        self.pieces = Memo(self._encode_piece, 350_000)
        self.words = Memo(self._encode_word, 200_000)

    def _encode_piece(self, piece: str) -> bytes:
        return np.array(self.prefixes.encode(piece.encode()), "<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(" " + word)))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers.

        A space followed by anything but white space always begins a match, so texts without other
        spaces are encoded word by word.
        """
        if self.odd_spaces.search(text):
            return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text)))
        first, *words = text.split(" ")
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(first))) + b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(ranks_file: str) -> TextEncoder:
    return TextEncoder(read_ranks(ranks_file))


@lru_cache(maxsize=1)
def _token_bytes(ranks_file: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(ranks_file).items()}


def encode_texts(docs: DataFrame, ranks_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: doc_id, n_tokens and ids (little-endian unsigned 32-bit integers).

    ``ranks_file`` is a path that every executor can open.  A null text counts as empty and has no
    ids.  Strings that look like special tokens are ordinary text.  Rows are encoded one by one, so
    repeated rows and null ids change nothing; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_file)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    encoded = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, ids binary")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Adds the bytes that the ids of ``encode_texts`` stand for, as column ``decoded``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(ranks_file).__getitem__
        for batch in batches:
            decoded = [b"".join(map(token, np.frombuffer(ids.as_buffer(), "<u4").tolist())) for ids in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=["doc_id", "n_tokens", "ids", "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")
