"""Rules, de-duplication, shards and repeats against brute force on small rows made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

from corpus_pipeline import drop_near_copies
from tillstream.llm.exact_dedup import exact_duplicates
from tillstream.llm.near_dedup import near_duplicates
from tillstream.llm.quality import quality_rules
from tillstream.llm.repeats import remove_repeats
from tillstream.llm.sharding import shard_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "é" * 3000), (905, "a b " * 400)]


def test_quality_measures_and_verdicts(make_docs, prose):
    good = "\n".join(prose(i, 40) + "." for i in range(4))
    rows = [
        (1, good), (1, good), (None, good), (2, prose(1, 30)), (3, "same three words " * 30),
        (4, "\n".join(" ".join(f"{w}!!" for w in prose(i, 40).split()) for i in range(3))),
        (5, " | ".join(prose(9, 80).split())), (6, good + "\nAll rights reserved.\n## $$ && <b>"), (7, (good + "\n") * 2), *ODD]
    found = quality_rules(make_docs(rows), carry=["kept"]).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    kept = {r.doc_id: r.kept for r in found}
    assert {i for i, ok in kept.items() if ok} == {1, None, 6}
    assert next(r for r in found if r.doc_id == 6).clean_text == good
    assert quality_rules(make_docs([])).count() == 0


def test_exact_duplicates_keep_the_largest_id(spark, make_docs, prose):
    rows = [(i, prose(i % 7, 5)) for i in range(40)] + ODD + [(None, prose(3, 5)), (None, "alone")]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    for digest in (None, lambda text: text.substr(1, 3)):  # a weak digest puts different texts together
        found = exact_duplicates(spark, make_docs(rows), **({"digest": digest} if digest else {}), files_per_batch=1).collect()
        got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found)
        newest = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
        assert got == sorted((str(i), str(newest[t or ""]), len(groups[t or ""]), i == newest[t or ""]) for i, t in rows)
    assert exact_duplicates(spark, make_docs([])).count() == 0


def test_near_duplicates_match_all_pairs(spark, make_docs, prose):
    rows = list(ODD)
    for group in range(6):
        words = prose(group, 150, 5000).split()
        for copy in range(8):
            changed = list(words)
            for i in range(copy // 2):
                changed[i * 17 + copy] = "other"
            rows.append((group * 10 + copy, " ".join(changed).upper() if copy == 3 else " ".join(changed)))
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").replace("W", "w").replace("R", "r").replace("T", "t").replace("OTHER", "other"))
        sets[i] = frozenset(tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))) if words else frozenset()
    del sets[904], sets[905]  # checked by size only
    leader = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    leader[a] = leader[b] = min(leader[a], leader[b])
        if all(leader[leader[i]] == leader[i] for i in sets):
            break
    found = {r.doc_id: r for r in near_duplicates(spark, make_docs([r for r in rows if r[0] % 10 != 3 or r[0] > 100])).collect()}
    without_upper = {i: x for i, x in leader.items() if i in found}
    assert {i: found[i].component_id for i in without_upper} == without_upper
    assert {i: found[i].n_shingles for i in without_upper} == {i: len(sets[i]) for i in without_upper}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert near_duplicates(spark, make_docs([])).count() == 0


def test_near_duplicates_of_one_template_are_all_found(make_docs, prose, monkeypatch):
    monkeypatch.setattr("tillstream.llm.near_dedup.DEALT", 1)  # every shared shingle is dealt over several keys
    template, rows = prose(500, 400, 5000).split(), []
    for i in range(60):  # alike by 3/4 through the template; only the last ten have a near copy
        words = list(template)
        for j in range(i % 10, 400, 40):
            words[j] = f"own{i}"
        rows.append((i, " ".join(words)))
        if i >= 50:
            rows.append((i + 100, " ".join([*words, "end"])))
    found = near_duplicates(make_docs([]).sparkSession, make_docs(rows), bands=4, rows=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 100 for i, _ in rows}


def test_pipeline_drops_copies_that_are_four_fifths_alike(spark, make_docs, prose):
    words = prose(600, 400, 5000).split()
    changed = [f"other{i}" if i % 50 == 20 else word for i, word in enumerate(words)]  # 356 of 436 shingles are shared
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, prose(601, 400, 5000))]
    assert {r.doc_id for r in drop_near_copies(spark, make_docs(rows), "").collect()} == {1, 3}


def test_shards_fit_unless_a_document_cannot_be_split(spark, make_docs, prose):
    rows = [(i, prose(i, i % 30)) for i in range(300)] + ODD + [(7, "again " * 50)] * 30 + [(None, "x")] * 2
    found = shard_documents(spark, make_docs(rows), max_bytes=2000).collect()
    assert len(found) == len(rows)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard_id].append(r)
    for members in shards.values():
        assert members[0].shard_bytes == sum(r.n_bytes for r in members) and members[0].shard_docs == len(members)
        assert members[0].shard_bytes <= 2000 or len({r.doc_id for r in members}) == 1
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert {r.shard_id for r in shard_documents(spark, make_docs(rows), max_bytes=1 << 30).collect()} == {""}
    assert shard_documents(spark, make_docs([]), max_bytes=9).count() == 0


def test_repeats_match_every_window(spark, make_docs, prose):
    passage = prose(99, 60)
    rows = [(i, prose(i, 30) + passage[i : 190 + 9 * i] + prose(i + 50, 20)) for i in range(12)] + ODD
    rows += [(20, rows[0][1]), (21, "x" * 199 + "yz" * 150), (22, prose(5, 50) * 2), (None, prose(77, 60)), (23, rows[1][1]), (23, rows[1][1])]
    texts = [(text or "").encode() for _, text in rows]
    windows = Counter(text[i : i + 200] for text in texts for i in range(len(text) - 199))
    want = []
    for (doc_id, _), text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if windows[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        rest = bytes(b for b, out in zip(text, gone) if not out)
        want.append((str(doc_id), len(text), int(gone.sum()), hashlib.md5(rest).hexdigest()))
    for limit in (60_000, 2):  # the second compares crowded anchors window by window
        found = remove_repeats(spark, make_docs(rows), max_variants=limit, carry=["kept"]).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, hashlib.md5(r.kept).hexdigest()) for r in found) == sorted(want)
        assert all(sum(b - a for a, b in r.spans) == r.n_removed for r in found)
    assert remove_repeats(spark, make_docs([])).count() == 0
