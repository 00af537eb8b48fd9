"""Which licences a text names, and how freely they let it be used.

An Aho-Corasick automaton runs once over the words of a text and finds the phrases of licence notices and
the identifier tag ``SPDX-License-Identifier``.  The expression behind a tag, such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``, is parsed with a shunting yard.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Phrases whose every place is counted, in lower-case words.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Further phrases of notices; where one lies within another, only the longer one counts.
NOTICE_PHRASES = {
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc",
    "cc by nc sa": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons zero": "cc0",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"

# How freely a text under each licence may be used: 1 with attribution at most, 0 not at all.
FREEDOM = {
    "agpl": 0.4, "apache": 1.0, "bsd": 1.0, "cc-by": 1.0, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "cc-by-sa": 0.5,
    "cc0": 1.0, "epl": 0.7, "gpl": 0.5, "isc": 1.0, "lgpl": 0.7, "mit": 1.0, "mpl": 0.7, "other": 0.0,
    "proprietary": 0.0, "public-domain": 1.0,
}
# A copyleft licence with an exception binds like a weak copyleft.
WITH_EXCEPTION = 0.7

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?")
# Lower-case letters and digits stay, capitals become lower-case, all other ASCII is a space.
_WORD_BYTES = bytes(
    c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 0x20 for c in range(256))

SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "found array<struct<word: long, label: string>>, expressions array<string>"
)


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **NOTICE_PHRASES, TAG: None}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def licence_label(identifier: str) -> str:
    """The label of a licence identifier: its longest leading part that is a label, else ``other``."""
    parts = identifier.lower().rstrip("+").split("-")
    names = ("-".join(parts[:n]) for n in range(len(parts), 0, -1))
    return next((name for name in names if name in FREEDOM), "other")


def _apply(operator: str, left: tuple, right: tuple) -> tuple:
    """Labels and freedom of two operands; the right one of ``with`` is an exception, not a licence."""
    if operator == "with":
        return left[0], max(left[1], WITH_EXCEPTION) if left[1] >= FREEDOM["agpl"] else left[1]
    choose = max if operator == "or" else min
    return left[0] | right[0], choose(left[1], right[1])


def evaluate(text: str) -> tuple[str, set[str], float] | None:
    """The licence expression at the start of ``text``, its labels and its freedom; None if there is none.

    ``or`` leaves the choice, so the freer side counts; under ``and`` both bind.  The expression ends where
    a word does not fit; an operator or bracket left open there is passed over.
    """
    values, operators, used, operand_next = [], [], [], True

    def settle(least: int) -> None:
        while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= least:
            right, left = values.pop(), values.pop()
            values.append(_apply(operators.pop(), left, right))

    for token in _TOKEN.findall(text):
        word = token.lower()
        if operand_next != (token == "(" or word not in _PRECEDENCE and token != ")") or token == ")" and "(" not in operators:
            break
        if token == "(":
            operators.append(token)
        elif token == ")":
            settle(1)
            operators.pop()
        elif word in _PRECEDENCE:
            settle(_PRECEDENCE[word])
            operators.append(word)
            operand_next = True
        else:
            label = licence_label(token)
            values.append(({label}, FREEDOM[label]))
            operand_next = False
        used.append(token)
    if not values:
        return None
    while used[-1] == "(" or used[-1].lower() in _PRECEDENCE:
        operators.pop()
        used.pop()
    operators = [o for o in operators if o != "("]
    settle(1)
    return " ".join(used), values[0][0], values[0][1]


def scan_text(text: bytes) -> tuple:
    """One row of :data:`SCHEMA` for a text in UTF-8."""
    plain = text.translate(_WORD_BYTES)
    words = b" " + re.sub(b"  +", b" ", plain).strip(b" ") + b" "
    n_words = words.count(b" ") - 1 if len(words) > 2 else 0
    places, at, word = [], 0, 0
    for end, phrase in sorted(_automaton().iter(words.decode("latin-1")), key=lambda m: m[0] - len(m[1])):
        start = end - len(phrase) - 1
        word += words.count(b" ", at, start)
        at = start
        places.append((word, word + phrase.count(" ") + 1, phrase))
    base = [(start, BASE_PHRASES[p]) for start, _, p in places if p in BASE_PHRASES]
    notices, reached = [], 0
    for start, end, phrase in sorted((p for p in places if p[2] != TAG), key=lambda p: (p[0], -p[1])):
        if end > reached:
            notices.append((start, NOTICE_PHRASES.get(phrase) or BASE_PHRASES[phrase]))
            reached = end
    read = _expressions(text, plain, [end for _, end, phrase in places if phrase == TAG])
    labels = {label for _, label in base + notices}.union(*[r[1] for r in read])
    freedom = [FREEDOM[label] for _, label in notices] + [r[2] for r in read]
    starts = [start for start, _ in base]
    return (
        n_words, len(base), min(starts, default=None), max(starts, default=None),
        ",".join(sorted({label for _, label in base})), ",".join(sorted(labels)), min(freedom, default=0.0),
        [{"word": start, "label": label} for start, label in notices], [r[0] for r in read])


def _expressions(text: bytes, plain: bytes, after: list[int]) -> list[tuple]:
    """The expressions that begin after the given numbers of words, each read to the end of its line."""
    found, passed, words = [], 0, re.finditer(rb"[^ ]+", plain)
    for count in after:
        start = next(islice(words, count - passed - 1, None)).end()
        passed = count
        line_end = text.find(b"\n", start)
        line = text[start : line_end if line_end >= 0 else len(text)]
        found.append(evaluate(line.decode("utf-8", "replace").lstrip(" \t:=\"'")))
    return [f for f in found if f]


def scan_licenses(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences named in every whole text.

    Words are runs of ASCII letters, digits and all other Unicode characters; A-Z count as a-z.  Returns
    ``row_id``; ``n_words``; ``n_base``, the places of the base phrases, with the number of the
    ``first_word`` and ``last_word`` at which one starts (null without any) and their ``base_labels``;
    ``labels`` of all notices and expressions; ``score``, the freedom that all of them together leave, 0
    without any; every notice as ``found``; and the ``expressions`` behind identifier tags.

    A null text counts as empty.  Each row is scanned by itself, repeated or not; other columns are ignored.
    """
    schema = StructType([docs.schema[row_id]] + StructType.fromDDL(SCHEMA).fields)
    arrow = to_arrow_schema(schema)

    def scan(batches):
        for batch in batches:
            rows = [scan_text(value.as_buffer().to_pybytes() if value.is_valid else b"") for value in batch.column(1)]
            columns = zip(*rows) if rows else [[] for _ in arrow.names[1:]]
            arrays = [pa.array(list(column), field.type) for column, field in zip(columns, list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], schema=arrow)

    return docs.select(F.col(row_id), F.col(text).cast("binary")).mapInArrow(scan, schema)
