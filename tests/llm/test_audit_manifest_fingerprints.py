"""Filter audit, hash-tree manifest and fingerprint groups against plain Python over rows made for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from podlake.llm import filter_audit, merkle, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree int, mask int, words int, position int"


def made_up_texts() -> list[str | None]:
    """Invented texts: unrelated, copied, slightly edited, empty, missing, odd white space and one very long."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Über", "ÉTÉ", "A", "#tag", "naïve"]
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 2, 3, 60, 250, 300]))) for _ in range(60)]
    texts += texts[:12] + [t.upper() for t in texts[:4]]
    texts += [texts[40] + " end", texts[41] + " end", texts[42].replace(" ", "  ", 5), " ".join(pick.choices(words, k=40_000))]
    return texts + [None, None, "", " \t\n", "a\x0bb\x0cc d", "same same same same", "x" * 100_000]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(6)
    made = [(i, text, pick.choice(["en", "en", "en", "en", "de", None]), pick.choice(["a", "b", "", None]), len(text or ""), 1, 2, 3, 4)
            for i, text in enumerate(made_up_texts())]
    return made + [(500, "lone leaf", "zz", "c", None, 1, 2, 3, 4)] + made[5:7]  # two rows are there twice


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups(docs, rows):
    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 2:
            group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min(r[0] for r, own in zip(rows, group) if own == g) for g in group}
    want = Counter((r[0], p, smallest[g]) for r, p, g in zip(rows, prints, group))
    assert Counter((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in simhash.similar_documents(docs).collect()) == want


def test_all_fingerprints_within_two_bits_are_connected(spark):
    pick = random.Random(7)
    prints = {pick.getrandbits(64) for _ in range(40)}
    for _ in range(4):
        prints |= {p ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for p in pick.sample(sorted(prints), 30)}
    signed = [(p - 2 ** 64 if p >> 63 else p,) for p in prints]
    pairs = [(r.a % 2 ** 64, r.b % 2 ** 64) for r in simhash.close_pairs(spark.createDataFrame(signed, "fingerprint long")).collect()]
    assert all(0 < (a ^ b).bit_count() <= 2 for a, b in pairs) and len(set(pairs)) == len(pairs)

    def groups(links):
        group = {p: p for p in prints}
        for a, b in links:
            group = {p: group[a] if g == group[b] else g for p, g in group.items()}
        return {frozenset(p for p in prints if group[p] == g) for g in group.values()}

    assert groups(pairs) == groups((a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 2)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = (row[0], row[3], row[2], row[4], text)
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def hash_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The top, and for each leaf its siblings in a row."""
    nodes, beside = [(digest, [i]) for i, digest in enumerate(leaves)], [""] * len(leaves)
    while len(nodes) > 1:
        runs = [nodes[k:k + 8] for k in range(0, len(nodes), 8)]
        for run in runs:
            for own, (_, members) in enumerate(run):
                for i in members:
                    beside[i] += "".join(digest for k, (digest, _) in enumerate(run) if k != own)
        nodes = [(sha(*[d for d, _ in run]), [i for _, members in run for i in members]) for run in runs]
    return nodes[0][0], beside


def test_manifest(docs, rows):
    branches = defaultdict(list)
    for row in rows:
        branches[row[2]].append(row)
    names = sorted(branches, key=lambda lang: (lang is not None, lang or ""))
    for lang in names:
        branches[lang].sort(key=lambda row: (row[0], leaf(row, row[1])))
    trees = {lang: hash_tree([leaf(r, r[1]) for r in branches[lang]]) for lang in names}
    root, above = hash_tree([trees[lang][0] for lang in names])
    want = Counter((r[0], leaf(r, r[1]), trees[lang][0], root, sha(own, up))
                   for lang, up in zip(names, above) for r, own in zip(branches[lang], trees[lang][1]))
    tampered = F.when(F.col("doc_id") % 4 == 1, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = merkle.prove_documents(docs, tampered).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == want
    missing = {r[0] for r in rows if r[1] is None}
    for r in found:
        assert r.verified == (r.doc_id % 4 != 1 or r.doc_id in missing) == (r.folded_root == root)


def audit(rows) -> dict:
    """The report by looking at every document once for each order and step."""
    first = {}
    for row in rows:
        first[row[1] or ""] = min(row[0], first.get(row[1] or "", row[0]))
    failed = defaultdict(list)
    for doc_id, text, _, source, *_ in rows:
        text, words = text or "", WORD.findall(text or "")
        fails = [len(words) < 200, 2 * len(set(words)) < len(words), 50 * len(re.findall("[A-Z]", text)) > len(text),
                 bool(re.search("[#$%&*|]", text)), first[text] < doc_id]
        failed[source or ""].append(("".join(name for name, bad in zip("ABCDE", fails) if bad), doc_id % 5 == 0, doc_id % 7 == 0))
    report = {}
    for part, own in failed.items():
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                report[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in d[0] for d in own) - len(gone), sum(d[0] == name for d in own),
                    sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for name in "ABCDE":
            places = [(part, "".join(order), order.index(name) + 1) for order in permutations("ABCDE")]
            total = sum(report[p][1] for p in places)
            for p in places:
                report[p].append(total)
    return report


def test_filter_audit(spark, docs, rows):
    ids = sorted({r[0] for r in rows})
    labels = spark.createDataFrame([(i, int(i % 5 == 0), int(i % 7 == 0)) for i in ids] + [(ids[0], 0, None), (9999, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    found = {tuple(r[:3]): list(r[3:]) for r in filter_audit.audit_filters(docs, labels).collect()}
    assert found == audit(rows)


def test_a_full_bloom_filter_changes_no_result(spark, docs, monkeypatch):
    marked = filter_audit.text_filters(docs)
    want = Counter(r.doc_id for r in filter_audit.repeats(docs, marked).collect())
    monkeypatch.setattr(filter_audit, "shared_cells", lambda keys, cells: np.full(cells // 8, 255, np.uint8))
    assert Counter(r.doc_id for r in filter_audit.repeats(docs, marked).collect()) == want


def test_texts_that_occur_once_are_cleared(spark):
    keys = np.arange(20_000, dtype=np.int64) * 7919
    cells = 1 << 18
    twice = [(int(k),) for k in keys] + [(int(k),) for k in keys[:100]] * 3
    bits = np.unpackbits(filter_audit.shared_cells(spark.createDataFrame(twice, "key long").repartition(6), cells))
    maybe = bits[filter_audit.touched_cells(keys, cells)].all(0)
    assert maybe[:100].all() and maybe[100:].mean() < 0.02


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert simhash.similar_documents(none).count() == 0
    assert merkle.prove_documents(none, F.col("text")).count() == 0
    assert filter_audit.audit_filters(none, labels).count() == 0


def test_documents_without_an_id(spark):
    unnamed = spark.createDataFrame([(None, "a b c", "en", "s", 5), (None, "a b c", "en", "s", 5), (3, "a b c", "en", "s", 5)],
                                    "doc_id long, text string, lang string, source string, n_chars int")
    assert {r.component_id for r in simhash.similar_documents(unnamed).collect()} == {3}
    assert [r.verified for r in merkle.prove_documents(unnamed, F.col("text")).collect()] == [True] * 3
    assert filter_audit.repeats(unnamed, filter_audit.text_filters(unnamed)).count() == 0
