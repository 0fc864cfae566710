"""ProbMinHash against exact similarity, and groups against all pairs."""

from __future__ import annotations

import random

import numpy as np

from podlake.llm import near_duplicates
from podlake.llm.near_duplicates import (joining_pairs, keep_representatives, mixed, near_duplicate_groups, signatures,
                                         similarity)


def test_signature_estimates_probability_jaccard():
    keys = mixed(np.arange(900, dtype=np.uint64))
    weights = np.arange(900) % 4 + 1
    a, b = (keys[:700], weights[:700]), (keys[200:], np.roll(weights[200:], 1))
    exact = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x.keys() | y.keys())
                for x, y in [(dict(zip(*map(np.ndarray.tolist, a))), dict(zip(*map(np.ndarray.tolist, b))))]
                for i in x.keys() & y.keys())
    assert abs(similarity(a, b) - exact) < 1e-9
    none = (keys[:0], weights[:0])
    x, empty, y = signatures([a, none, b], 4000)
    assert abs((x == y).mean() - exact) < 0.04 and not empty.any()
    assert (signatures([b], 4000) == y).all()  # whatever it is computed with


def test_groups_equal_components_of_all_pairs(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    rows = []
    for group in range(12):  # made-up texts: chains of copies with a few changed words
        text = [word() for _ in range(120)]
        for _ in range(6):
            rows.append((len(rows), " ".join(text)))
            text[draw.randrange(120)] = word()
    rows += [(200, None), (201, ""), (202, "one two"), (203, "one two"), (None, "one three"), (205, rows[0][1]), (205, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    groups = {r.doc_id: r.group_id for r in found if r.doc_id is not None}

    def shingles(text):
        words = text.split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}

    sets = [(i, shingles(t)) for i, t in rows[:72]]
    expected = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if i < j and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((expected[i], expected[j]))
                expected = {k: low if v == high else v for k, v in expected.items()}
    assert {i: groups[i] for i in expected} == expected
    assert groups[200] == groups[201] == 200 and groups[202] == groups[203] == 202 and groups[205] == 0
    kept = keep_representatives(docs.selectExpr("*", "1 as group_id", "'x' as id")).collect()
    assert sorted(str(r.doc_id) for r in kept) == sorted([*map(str, set(expected.values())), "200", "202", "None"])


def test_different_texts_stay_whatever_their_ids(spark):
    draw = random.Random(6)
    noise = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60))
    texts = [noise() for _ in range(9)]  # made-up texts without anything in common
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:7]] + [(8, texts[7]), (None, texts[7]), (9, texts[7] + " end")]
    rows += [(None, texts[8]), (None, texts[8])]
    kept = keep_representatives(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:7]] + [(8, texts[7]), (None, texts[8])]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def merged(classes: list[int], pairs) -> list[int]:
    """Smallest class that each place reaches over the pairs."""
    for i, j in pairs:
        low, high = sorted((classes[i], classes[j]))
        classes = [low if c == high else c for c in classes]
    return classes


def test_joining_pairs_connect_what_all_pairs_connect():
    draw = np.random.default_rng(3)
    base = mixed(np.arange(200, dtype=np.uint64))
    sets = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for k in range(60):
        keys = np.concatenate([base[draw.random(200) > draw.uniform(0, 0.15)], mixed(draw.integers(0, 10 ** 9, 9).astype(np.uint64))])
        sets.append((np.unique(keys), np.where(draw.random(len(keys)) < 0.02 * (k % 3), 3, 1)))
    alike = [(i, j) for i in range(61) for j in range(i) if similarity(sets[i], sets[j]) >= 0.8]
    start = [k // 2 for k in range(61)]
    found = joining_pairs(sets, np.array(start), 0.8)
    assert merged(start, found) == merged(start, alike) and set(merged(start, found)) != {0}
    assert {tuple(sorted(p, reverse=True)) for p in found} <= set(alike) and len(found) < 61


def test_copies_that_only_their_original_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", 4000)  # several blocks in a bucket
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    original = [word() for _ in range(150)]
    rows = [(0, " ".join(original))]
    for k in range(1, 90):  # made-up copies, some of them too far from the original
        text = list(original)
        for place in draw.sample(range(150), 1 + k % 6):
            text[place] = word()
        rows.append((k, " ".join(text)))
    sets = [near_duplicates.shingles(mixed(np.array([hash(w) % 2 ** 63 for w in t.split()], np.uint64)).view(np.int64))
            for _, t in rows]
    alike = [(i, j) for i in range(90) for j in range(i) if similarity(sets[i], sets[j]) >= 0.8]
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [groups[k] for k in range(90)] == merged(list(range(90)), alike)


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
