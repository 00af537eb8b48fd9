"""Every stage of the corpus pipeline on small made-up documents with repeated rows, nulls and no rows."""

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run_stage(spark):
    def run(stage, rows):
        docs = spark.createDataFrame([(i, text, "en", None, len(text or "")) for i, text in rows], SCHEMA).repartition(3)
        found = stage(spark, docs, "")
        assert stage is pipeline.pack or found.columns == docs.columns
        return sorted(found.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))

    return run


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_no_documents(run_stage, stage):
    assert run_stage(stage, []) == []


def _lines(prose, seed, count=12):
    return "\n".join(f"{prose(seed * 100 + i, 12).capitalize()}." for i in range(count))


def test_clean_drops_rejected_documents_only(run_stage, prose):
    good = _lines(prose, 1)
    found = run_stage(pipeline.clean, [(1, good), (1, good), (2, "# $ % & |"), (3, None), (4, "")])
    assert [(r.doc_id, r.text, r.n_chars) for r in found] == [(1, good, len(good))] * 2


def test_drop_copies_leaves_one_row_of_equal_texts(run_stage):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (None, "c"), (None, "d"), (None, "d"), (None, "a"), (6, "b ")]
    found = run_stage(pipeline.drop_copies, rows)
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, "c"), (0, "d"), (2, "a"), (3, "b"), (5, ""), (6, "b ")]


def test_drop_near_copies_leaves_one_of_a_group(run_stage, prose):
    words = prose(7, 200).split()
    rows = [(3, " ".join(words)), (2, " ".join(words[:-3])), (5, prose(8, 200)), (6, None), (7, "")]
    assert [r.doc_id for r in run_stage(pipeline.drop_near_copies, rows)] == [2, 5, 6, 7]


def test_cut_repeats_keeps_all_else(run_stage, prose):
    passage = prose(9, 60)
    rows = [(1, f"own � words {passage} é"), (2, f"{passage}"), (3, "not � cut"), (4, None), (5, "é" * 150 + "à" + "x"), (6, "ü" + "é" * 150)]
    found = {r.doc_id: r.text for r in run_stage(pipeline.cut_repeats, rows)}
    # The first byte of "à" is also that of "é", so it goes with the repeated run, and the rest of "à" with it.
    assert found == {1: "own � words  é", 2: "", 3: "not � cut", 4: "", 5: "x", 6: "ü"}


def test_pack_places_every_token_once(run_stage):
    found = run_stage(pipeline.pack, [(1, "one two three"), (1, "one two three"), (2, None), (None, "four"), (3, "word " * 9000)])
    assert sorted((r.doc_id or 0, r.start) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 0), (3, 0), (3, 4096), (3, 8192)]
    places = sorted((r.sequence_id, r.offset, r.length) for r in found)
    for before, after in zip(places, places[1:]):
        assert after[1] == (before[1] + before[2] if after[0] == before[0] else 0)
