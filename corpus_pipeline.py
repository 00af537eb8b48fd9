"""Raw documents to packed training windows, stage by stage.

Each stage is a function of (spark, docs, tables_dir).  ``run`` writes every stage's result as Parquet and
reads it again for the next, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.exact_dedup import exact_duplicates, text_digest
from tillstream.llm.near_dedup import near_duplicates
from tillstream.llm.packing import pack_pieces, token_pieces
from tillstream.llm.quality import quality_rules
from tillstream.llm.repeats import remove_repeats
from tillstream.plans.workspace import new_run_folder
from tillstream.sources.tables import table_path


def _with_text(found: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The carried documents with a new text, in the columns of ``docs``."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return found.select([new[c].alias(c) if c in new else F.col("carried")[c].alias(c) for c in docs.columns])


def _only_kept(docs: DataFrame, verdicts: DataFrame, keys: list[str]) -> DataFrame:
    """The documents that a verdict keeps; null keys are equal."""
    kept = verdicts.where("kept").select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = [docs[k].eqNullSafe(kept[f"_{k}"]) for k in keys]
    return docs.join(kept, same, "left_semi")


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rejected documents and the failing lines of the others."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    return _with_text(quality_rules(docs, carry=others).where("kept"), docs, "clean_text")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, also where rows are repeated with their id."""
    folder = new_run_folder(spark, "copies")
    exact_duplicates(spark, docs).write.parquet(folder)
    verdicts = spark.read.parquet(folder)
    marked = docs.withColumn("digest", text_digest(F.coalesce("text", F.lit(""))))
    kept = _only_kept(marked, verdicts, ["doc_id", "digest"])
    repeated = verdicts.where("kept").groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    if not repeated.isEmpty():
        once = kept.join(repeated, "digest", "left_semi").dropDuplicates(["digest"])
        kept = kept.join(repeated, "digest", "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, at least 80 % alike.

    With 30 bands of 5 rows, about one pair in 100,000 at that limit shares no bucket.
    """
    return _only_kept(docs, near_duplicates(spark, docs, percent=80, bands=30, rows=5), ["doc_id"])


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that occur more than once out of every document; a character cut in two is dropped."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    found = remove_repeats(spark, docs, carry=others)
    return _with_text(found.withColumn("rest", _whole_characters(F.col("kept").cast("string"))), docs, "rest")


def _whole_characters(text: Column) -> Column:
    """The text without broken characters.  Spark turns those into U+FFFD; the text's own ones are set aside."""
    mark, aside = F.lit("\ufffd"), F.lit("\x00own mark\x00")
    whole = F.replace(F.make_valid_utf8(F.replace(text, mark, aside)), mark, F.lit(""))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(whole, aside, mark))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack the documents into windows of 4096 tokens, with the ids of every piece."""
    return pack_pieces(spark, token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", clean),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table and return the packed pieces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
