"""Token counts under a SentencePiece model, with a shortcut for whole words.

No piece of the vocabulary has a word boundary after its first letter, so merges never join words and a
text's count is the sum over its words.  When the model is loaded, every piece is encoded by itself;
those that stay one token are words that need no merging later.  Other words are merged once and
remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.memo import Memo

BOUNDARY = "▁"
RUNS = regex.compile(r" +[^ ]*")


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> set[str]:
    """Words (without the space before them) that the model encodes as one token."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(BOUNDARY in piece.lstrip(BOUNDARY) for piece in pieces):
        raise ValueError("the vocabulary joins words, so words can't be counted one by one")
    words = [piece[1:].replace(BOUNDARY, " ") for piece in pieces if piece.startswith(BOUNDARY)]
    return {word for word, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1}


class TokenCounter:
    """Counts the tokens of texts as the model's own encoder gives them."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.words = Memo(self._merge)
        self.proven = dict.fromkeys(whole_tokens(self.model), 1)
        self.proven[""] = 1  # a single space at the end of a text

    def _merge(self, word: str) -> int:
        return self.proven.get(word) or len(self.model.encode(word, num_threads=1))

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(BOUNDARY, " ")
        words = text.split(" ")
        if "" in words:  # runs of spaces belong to the word after them
            words = [run[1:] for run in RUNS.findall(" " + text)]
        return sum(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, *, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit``).

    Tokens are counted as the library's encoder gives them, without begin or end tokens.  ``model_file``
    is a path that every executor can open.  A null text counts as empty and has none.  Rows are
    counted one by one, so repeated rows and null ids change nothing; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    return sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
