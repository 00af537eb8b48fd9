"""The manifest, the vector clusters and the licence scan against plain versions of themselves."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstream.llm import licenses, merkle, vector_clusters

DOCS = "doc_id long, source string, text string, node string, tree string, position string"


def _h(text):
    return sha256(text.encode()).hexdigest()


def _tree(leaves):
    """Top of a tree with fanout three, and the siblings of every leaf."""
    paths, levels = [[] for _ in leaves], [(leaves, [[i] for i in range(len(leaves))])]
    while len(levels[-1][0]) > 1:
        nodes, below = levels[-1]
        for at, members in enumerate(below):
            run = at - at % 3
            for leaf in members:
                paths[leaf].append((nodes[run:at], nodes[at + 1 : run + 3]))
        starts = range(0, len(nodes), 3)
        levels.append(([_h("".join(nodes[i : i + 3])) for i in starts], [sum(below[i : i + 3], []) for i in starts]))
    return levels[-1][0][0], paths


def _plain_manifest(rows):
    def leaf(row, text):
        return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:2], text)))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for name in names:
        members = sorted(groups[name], key=lambda r: (r[0] is not None, r[0], leaf(r, r[2])))
        trees.append((members, *_tree([leaf(r, r[2]) for r in members])))
    root, above = _tree([top for _, top, _ in trees])
    found = []
    for (members, top, paths), outer in zip(trees, above):
        for row, inner in zip(members, paths):
            text = row[2] and row[2].replace("\n", "")
            folded = leaf(row, text)
            for before, after in inner + outer:
                folded = _h("".join(before) + folded + "".join(after))
            proof = "".join("".join(b + a) for b, a in inner + outer)
            found.append((row[0], leaf(row, row[2]), top, root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, height):
    rows = [(i * 7 % 101, "hot", f"text {i}\n" * (i % 3)) for i in range(40)]
    rows += [(200 + i, source, None if i % 2 else "a\nb") for i, source in enumerate([None, "", "é", "z", None, "one"])]
    rows += [(300, "twice", "same"), (300, "twice", "same"), (None, "twice", ""), (301, "twice", "x" * 100_000 + "\n")]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS).repartition(3)
    altered = {"text": F.replace("text", F.lit("\n"), F.lit(""))}
    found = merkle.merkle_manifest(spark, docs, ["doc_id", "source", "text"], presented=altered, height=height)
    got = found.select("doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _plain_manifest(rows)))
    assert {r.verified for r in got} == {True, False}


def test_manifest_of_nothing(spark):
    assert merkle.merkle_manifest(spark, spark.createDataFrame([], DOCS), ["doc_id", "text"]).collect() == []


def _plain_clusters(rows, clusters, rounds):
    kept = [(i, [int(np.floor(1024 * float(np.float32(x)))) for x in v]) for i, v in rows
            if v is not None and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (_h(f"3:{r[0]}"), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return [(i, n, d, sum(e for _, e, m in found if m == n), total, centroids[n]) for i, d, n in found]


@pytest.mark.parametrize("block", [4, 512])
def test_clusters_equal_plain_k_means(spark, block):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(i % 3 * 3.0, 0.4) for _ in range(4)]) for i in range(150)]
    rows += [(200 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(60)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [1.0, float("nan"), 0.0, 0.0]), (303, [float("inf")] * 4),
             (304, [1.0]), (305, []), (306, [3000.0, -3000.0, 0.0, 0.0]), (7, [0.0, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, cluster string, id int")
    found = vector_clusters.cluster_vectors(spark, table.repartition(3), clusters=5, rounds=4, dimensions=4, block_size=block)
    assert sorted(tuple(r) for r in found.collect()) == sorted(_plain_clusters(rows, 5, 4))


def test_clusters_of_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert sorted(r.distance for r in vector_clusters.cluster_vectors(spark, table, dimensions=2).collect()) == [0, 0]
    assert vector_clusters.cluster_vectors(spark, table.where("vec_id > 5"), dimensions=2).collect() == []


def test_boxes_never_lose_the_nearest_centroid():
    draw = np.random.default_rng(3)
    for _ in range(200):
        centroids, points = draw.integers(-9, 9, (6, 3)), draw.integers(-9, 9, (5, 3)) // draw.integers(1, 6)
        near = vector_clusters.candidates(points.min(0), points.max(0), centroids)
        alone, squares = vector_clusters.nearest(points, centroids)
        among, same = vector_clusters.nearest(points, centroids[near])
        assert (near[among] == alone).all() and (same == squares).all()


def test_hilbert_curve_steps_to_a_neighbour():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = vector_clusters.hilbert_keys(cells, 3)
    path = cells[np.lexsort(keys.T[::-1])]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("text, used, labels, score", [
    ("MIT", "MIT", {"mit"}, 1.0),
    ("GPL-2.0-only OR MIT and some prose", "GPL-2.0-only OR MIT and some", {"gpl", "mit", "other"}, 0.5),
    ("MIT OR GPL-3.0-or-later AND CC-BY-NC-4.0", "MIT OR GPL-3.0-or-later AND CC-BY-NC-4.0", {"mit", "gpl", "cc-by-nc"}, 1.0),
    ("(MIT OR GPL-3.0+) AND CC-BY-NC-4.0 */", "( MIT OR GPL-3.0+ ) AND CC-BY-NC-4.0", {"mit", "gpl", "cc-by-nc"}, 0.2),
    ("GPL-2.0 WITH Classpath-exception-2.0.", "GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, 0.7),
    ("Apache-2.0 AND (", "Apache-2.0", {"apache"}, 1.0),
    ("GPL-2.0 AND (MIT OR BSD-3-Clause", "GPL-2.0 AND ( MIT OR BSD-3-Clause", {"gpl", "mit", "bsd"}, 0.5),
    ("MIT) OR x", "MIT", {"mit"}, 1.0),
])
def test_licence_expressions(text, used, labels, score):
    assert licenses.evaluate(text) == (used, labels, score)


def test_no_licence_expression():
    assert licenses.evaluate("") is licenses.evaluate("OR MIT") is licenses.evaluate("((") is None


def _plain_base(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = "".join(c if c >= "\x80" or c.isdigit() or "a" <= c <= "z" else " " for c in lowered).split(" ")
    words = [w for w in words if w]
    places = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
              if words[i : i + phrase.count(" ") + 1] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_licence_scan(spark, make_docs):
    rows = [
        (1, None), (2, ""), (3, "  \n"), (4, "MIT License"), (5, "mit  license,MIT-LICENSE mit license"), (6, "smit license mit licenses"),
        (7, "GNU Lesser General Public License"), (8, "émit license  mit license\x00mit\x7flicense"), (4, "MIT License"),
        (9, "word " * 200_000 + "Apache License\n" + "mot é " * 100_000 + "general public license"),
        (10, "# SPDX-License-Identifier: GPL-2.0 WITH x\ncode\n/* SPDX-License-Identifier: (MIT OR Apache-2.0) */"),
        (11, "This work is under CC BY-NC 4.0, all else under the MIT license."),
    ]
    found = licenses.scan_licenses(make_docs(rows)).collect()
    base = sorted(repr((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)) for r in found)
    assert base == sorted(repr((i, *_plain_base(text))) for i, text in rows)
    by_id = {r.doc_id: r for r in found}
    assert (by_id[1].labels, by_id[1].score, by_id[4].labels, by_id[4].score) == ("", 0.0, "mit", 1.0)
    assert (by_id[7].labels, by_id[7].score) == ("gpl,lgpl", 0.7)
    assert (by_id[10].labels, by_id[10].score, len(by_id[10].expressions)) == ("apache,gpl,mit", 0.7, 2)
    assert (by_id[11].labels, by_id[11].score) == ("cc-by-nc,mit", 0.2)
    assert licenses.scan_licenses(make_docs(rows).where("doc_id > 99")).collect() == []
