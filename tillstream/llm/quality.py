"""Line-first cleaning: drop bad lines, then reject documents that lost too much text.

Each line is judged alone by three kinds of rules (punctuation, navigation, boilerplate).  A
document whose failing lines hold more than a set share of its text is rejected as a whole;
otherwise the lines that passed are its cleaned text.  Everything is a built-in SQL function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 30

# Punctuation: share of a line's words that end in symbols or in repeated exclamation or question marks.
NOISE = r"[#*$%&|<>~^=_]{2}|[!?]{2}"
NOISY_WORD = r"(?:[#*$%&|<>~^=_]{2,}|[!?]{2,})[.,;:]?(?=[\x20\x09-\x0D]|$)"
MAX_NOISY_PERCENT = 30
# Navigation: menu separators standing alone between short entries.
SEPARATOR = r"[\x20\x09][|>»›•·/](?=[\x20\x09-\x0D])"
MAX_SEPARATOR_PERCENT = 15
# Boilerplate: phrases of notices, calls to action and failed scripts, on short lines.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)|(?:uses?|accept(?: all)?) cookies"
    r"|enable javascript|subscribe to our|sign up for our|click here|skip to (?:main )?content|share (?:this )?on|lorem ipsum)\b"
)
MAX_BOILERPLATE_CHARS = 240
# Up to so many different repeated windows, looking each window up in their list is faster than sorting positions.
FEW_REPEATS = 24


def _share_above(line: Column, pattern: str, percent: int) -> Column:
    """Whether more than ``percent`` % of a line's words match a pattern."""
    return F.regexp_count(line, F.lit(pattern)) * 100 > F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")) * percent


def line_passes(line: Column) -> Column:
    """Whether a line is prose: few noisy words, few menu separators, no short boilerplate notice.

    Words are only counted on lines where a cheap test finds noise or a separator at all.
    """
    return (
        F.when(line.rlike(NOISE) & _share_above(line, NOISY_WORD, MAX_NOISY_PERCENT), False)
        .when(line.rlike(SEPARATOR) & _share_above(line, SEPARATOR, MAX_SEPARATOR_PERCENT), False)
        .otherwise((F.length(line) > MAX_BOILERPLATE_CHARS) | ~line.rlike(BOILERPLATE))
    )


def _has_equal_neighbour(array: str, field: Callable[[Column], Column]) -> Callable[[Column, Column], Column]:
    return lambda x, i: F.coalesce(field(x) == field(F.get(array, i - 1)), F.lit(False)) | F.coalesce(
        field(x) == field(F.get(array, i + 1)), F.lit(False))


def quality_rules(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Measures and verdict of every document, with its cleaned text.

    Returns one row per row of ``docs``: doc_id, n_words, word_chars (code points in words),
    n_symbols, n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words
    inside windows of three words that occur twice or more), base_failed (too few words, or too
    many repeated ones), kept (base_failed is false and enough text passed), lost_chars (code
    points of failing lines), clean_text (the lines that passed, in order) and carried (a struct of the
    columns named in ``carry``, if any).

    A null text counts as empty: all measures are 0, it fails, and its cleaned text is empty.
    Rows are judged one by one, so repeated rows and null ids change nothing, an empty table gives
    an empty result, and other columns are ignored.
    """
    carried = ["carried"] if carry else []
    base = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *[F.struct(*carry).alias(c) for c in carried])
    split = base.select(
        "doc_id", "text", *carried,
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    hashed = split.select(
        "*", F.filter("lines", line_passes).alias("passed"),
        F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(
            w, F.get("words", i + 1), F.get("words", i + 2))).alias("windows"),
    )
    in_order = hashed.select("*", F.sort_array("windows").alias("in_order"))
    repeated = in_order.select("*", F.array_distinct(F.filter("in_order", lambda x, i: F.coalesce(
        x == F.get("in_order", i - 1), F.lit(False)))).alias("repeated"))
    placed = F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
    few = F.size("repeated") <= FEW_REPEATS
    by_hash = repeated.select("*", F.when(~few, F.sort_array(placed)).alias("by_hash"))
    located = by_hash.select("*", F.transform(
        F.when(F.size("repeated") == 0, F.slice(placed, 1, 0)).when(few, F.filter(placed, lambda x: F.array_contains("repeated", x["hash"])))
        .otherwise(F.filter("by_hash", _has_equal_neighbour("by_hash", lambda x: x["hash"]))), lambda x: x["at"]).alias("at"))
    # The measures leave through a one-row generator: a filter on them would otherwise be pushed down into
    # the array functions and compute them again for every element.
    measured = located.select(F.inline(F.array(F.struct(
        "doc_id", *carried, F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.when(F.col("text").rlike(SYMBOLS), F.regexp_count("text", F.lit(SYMBOLS))).otherwise(0).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(F.concat("at", F.transform("at", lambda i: i + 1), F.transform("at", lambda i: i + 2))))
        .cast("long").alias("n_repeat_words"),
        (F.length(F.array_join("lines", "")) - F.length(F.array_join("passed", ""))).cast("long").alias("lost_chars"),
        F.array_join("passed", "\n").alias("clean_text")
    ))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = F.col("lost_chars") * 100 <= (F.col("lost_chars") + F.length("clean_text")) * MAX_LOST_PERCENT
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & enough).alias("kept"), "lost_chars", "clean_text", *carried,
    )
