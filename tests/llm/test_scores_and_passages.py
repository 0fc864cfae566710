"""Held-out accuracy of document scores, and recall of copied passages."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from podlake.llm import cross_entropy, passages
from podlake.llm.cross_entropy import score_documents
from podlake.llm.passages import shared_passages


def test_held_out_documents_of_the_target_style_score_higher(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghij", k=4)) for _ in range(400)]
    likes = {style: {w: draw.sample(words, 6) for w in words} for style in (0, 1)}  # made-up languages of one vocabulary

    def text(style):
        out = [draw.choice(words)]
        while len(out) < 150:
            out.append(draw.choice(likes[style][out[-1]]))
        return " ".join(out)

    rows = [(k, text(k % 2)) for k in range(300)] + [(900, None), (901, " \n "), (None, "x y"), (5, text(1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    chosen = spark.createDataFrame([(k,) for k in range(1, 150, 2)] + [(None,), (1,)], "doc_id long")
    found = score_documents(docs.selectExpr("*", "1 as class", "2 as n"), chosen).collect()
    assert len(found) == len(rows)
    scores = {r.doc_id: r.score for r in found}
    assert scores[900] is None and scores[901] is None
    held_out = [k for k in range(150, 300)]
    limit = sorted(scores[k] for k in held_out)[len(held_out) // 2]
    assert sum((scores[k] >= limit) == (k % 2 == 1) for k in held_out) >= 0.97 * len(held_out)
    assert score_documents(docs.where("false"), chosen).count() == 0


def test_losses_come_from_real_counts_however_many_words_there_are(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "CHUNK_CHARACTERS", 300_000)  # several chunks and shards
    monkeypatch.setattr(cross_entropy, "SHARD_CHARACTERS", 500_000)
    draw = random.Random(3)
    common = [f"c{k}" for k in range(50)]
    texts = {k: [w for n in range(1500) for w in (draw.choice(common), f"w{k * 1500 + n}")] for k in range(200)}  # made-up words
    chosen = set(range(0, 200, 4))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string").repartition(5)
    found = score_documents(docs, spark.createDataFrame([(k,) for k in chosen], "doc_id long")).collect()
    assert len(found) == len(texts)

    own = {k: Counter(t) + Counter(zip([None, *t], t)) + Counter([None]) for k, t in texts.items()}
    models = [Counter(), Counter()]
    for k, found_in in own.items():
        for counts in models[k not in chosen:]:
            counts.update(found_in)
    vocabulary = len({w for t in texts.values() for w in t})
    assert vocabulary > 300_000
    for row in found[::9]:
        text = texts[row.doc_id]
        for counts, inside, documents, loss in zip(models, (row.doc_id in chosen, True), (len(chosen), 200),
                                                   (row.target_loss, row.background_loss)):
            left = lambda x: counts[x] - inside * own[row.doc_id][x]
            total = (documents - inside) * 3000
            expected = sum(-math.log((left((a, b)) + 20 * (left(b) + 1) / (total + vocabulary)) / (left(a) + 20))
                           for a, b in zip([None, *text], text)) / len(text)
            assert loss == pytest.approx(expected)


def test_copied_passages_are_found_and_others_left_alone(spark):
    draw = random.Random(8)
    noise = lambda n: ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]
    passages = [noise(100) for _ in range(12)]
    line = noise(13)  # a short line that every text opens with
    rows = []
    for k in range(60):  # made-up texts; those below 36 hold a passage in mid-sentence
        body = noise(80) + (passages[k % 12] if k < 36 else []) + noise(70)
        rows.append((k, " ".join(line + body)))
    rows += [(70, None), (71, "one two"), (72, rows[50][1]), (72, rows[50][1])]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as start", "1 as n")).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert sum(by_id[k].shared_words > 0 for k in range(36)) >= 33
    assert all(by_id[k].removed_words == 0 for k in range(12))
    assert sum(by_id[k].first_doc_ids == [k % 12] for k in range(12, 36)) >= 22
    assert all(by_id[k].shared_words == 0 for k in [*range(36, 50), *range(51, 60), 70, 71])
    assert by_id[72].first_doc_ids == [50] and 140 <= by_id[72].removed_words <= by_id[72].shared_words <= 163  # its length


def test_passages_of_little_more_than_fifty_words_are_covered_to_their_borders(spark):
    draw = random.Random(9)
    noise = lambda n: ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]
    phrase = noise(20)  # too short to count
    rows, spans = [], {}
    for group in range(40):  # made-up texts: three hold each passage, at the start, in the middle or at the end
        passage = noise(51 + group % 10)
        for copy, ahead in enumerate((0, 30 + group, 90)):
            text = noise(ahead) + passage + (noise(40) + phrase + noise(9) if copy < 2 else [])
            rows.append((3 * group + copy, " ".join(text)))
            spans[3 * group + copy] = (ahead, len(passage))
    loop = noise(60)
    rows += [(500, " ".join(noise(10) + loop + loop + loop + noise(10))), (501, None)]
    found = {r.doc_id: r for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wanted = sum(length for _, length in spans.values())
    assert sum(found[k].shared_words for k in spans) >= 0.95 * wanted
    exact = 0
    for k, (start, length) in spans.items():
        assert found[k].shared_words <= length + 3  # near copies of a paragraph may take in a word or two at its edge
        assert k % 3 or not found[k].removed
        exact += [tuple(r) for r in found[k].removed] == [(start, length)]
    assert exact >= 0.9 * 80
    assert found[500].shared_words == 180 and 90 <= found[500].removed_words <= 120  # one whole round of the loop stays
    assert found[501].shared_words == 0


@pytest.mark.parametrize("few", [0, 8])
def test_every_two_similar_paragraphs_lie_in_one_cluster(spark, monkeypatch, few):
    monkeypatch.setattr(passages, "FEW", few)  # with 0 all are compared block by block
    draw = random.Random(4)
    noise = lambda n: ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]
    phrase = noise(9)  # stands in every text, so that unlike paragraphs share its words
    texts = []
    for _ in range(25):  # made-up texts in four versions with single words changed
        text = noise(50) + phrase + noise(50) + phrase + noise(30)
        texts += [[draw.choice("xyz") if draw.random() < 0.06 else word for word in text] for _ in range(4)]
    docs = spark.createDataFrame([(k, k, " ".join(text)) for k, text in enumerate(texts)], "doc long, doc_id long, text string")
    parts = passages._cut(docs, 0.8).persist()
    own = {}
    for r in parts.collect():
        words = texts[r.doc][r.start:r.start + r.n]
        own[r.content] = {tuple(words[k:k + 5]) for k in range(r.n - 4)}
    cluster, linked = {content: content for content in own}, set()
    for a in sorted(own):
        for b in own:
            if a < b and len(own[a] & own[b]) >= 0.8 * len(own[a] | own[b]):
                linked |= {a, b}
                low, high = sorted((cluster[a], cluster[b]))
                cluster = {content: low if of == high else of for content, of in cluster.items()}
    assert len(linked) > 50
    assert {r.content: r.cluster for r in passages._linked(docs, parts, 0.8).collect()} == {content: cluster[content] for content in linked}


def test_passages_of_an_empty_table(spark):
    assert shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
