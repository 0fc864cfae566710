"""Text operators against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from podlake.llm import jobs, line_frequency, line_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = Path(os.environ["TEST_DATA_DIR"], request.param)
    if not path.exists():
        pytest.skip("no such folder")
    return str(path)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(frame):
    rows = frame.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_piece_digests(spark, folder, docs):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = by_id(jobs.piece_digests(spark, folder))
    assert found.keys() == docs.keys()
    for doc_id, row in found.items():
        ids = library.encode(docs[doc_id].text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_packed_corpus(spark, folder, docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, start = by_id(jobs.packed_corpus(spark, folder)), 0
    assert found.keys() == docs.keys()
    for doc_id in sorted(docs):
        ids = library.encode(docs[doc_id].text or "", add_special_tokens=False).ids + [2]
        row = found[doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_quality_counts(spark, folder, docs):
    found = by_id(jobs.quality_verdicts(spark, folder))
    assert found.keys() == docs.keys()
    for doc_id, row in found.items():
        text = docs[doc_id].text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                    len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, doc_id
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)


def test_source_mixture(spark, folder, docs):
    found = by_id(jobs.source_mixture(spark, folder))
    assert found.keys() == docs.keys()
    sizes = defaultdict(int)
    for row in docs.values():
        sizes[row.source] += len(WORD.findall(row.text or ""))
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    targets, open_names, rest = {}, set(names), 1.5 * sum(sizes.values())
    while True:
        share = rest / sum(weights[s] for s in open_names)
        over = {s for s in open_names if share * weights[s] > 2 * sizes[s]}
        if not over:
            break
        targets |= {s: 2 * sizes[s] for s in over}
        rest -= sum(2 * sizes[s] for s in over)
        open_names -= over
    targets |= {s: share * weights[s] for s in open_names}
    taken = defaultdict(int)
    for doc_id, row in found.items():
        source = docs[doc_id].source
        assert row.size == len(WORD.findall(docs[doc_id].text or "")) and row.source_size == sizes[source]
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 2 * row.size
        taken[source] += row.taken
    largest = {s: max(r.size for i, r in found.items() if docs[i].source == s) for s in names}
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in names)
    again = by_id(jobs.source_mixture(spark, folder))
    assert {i: r.taken for i, r in found.items()} == {i: r.taken for i, r in again.items()}


def lines_to_delete(texts: dict) -> dict:
    """Later copies of runs of three lines, or of fewer with 250 characters, whose first copy holds no line of another later copy."""
    first, copies = {}, []
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        for k in range(len(lines)):
            for size in (1, 2, 3):
                run = tuple(lines[k:k + size])
                if len(run) == size and (size == 3 or sum(map(len, run)) >= 250):
                    place = first.setdefault(run, (doc_id, k))
                    if place[0] != doc_id or k >= place[1] + size:
                        copies.append((place, doc_id, k, size))
    later = {(doc_id, k + i) for _, doc_id, k, size in copies for i in range(size)}
    drop = defaultdict(set)
    for (source, start), doc_id, k, size in copies:
        if not any((source, start + i) in later for i in range(size)):
            drop[doc_id] |= set(range(k, k + size))
    return drop


def test_line_runs(spark, folder, docs):
    found = by_id(jobs.deduplicated_lines(spark, folder))
    assert found.keys() == docs.keys()
    drop = lines_to_delete({doc_id: row.text for doc_id, row in docs.items()})
    for doc_id, row in found.items():
        lines = (docs[doc_id].text or "").split("\n")
        assert row.n_lines == len(lines) and row.n_removed == len(drop[doc_id])
        kept = "\n".join(line for k, line in enumerate(lines) if k not in drop[doc_id])
        assert row.text == (kept if docs[doc_id].text is not None else None)


def without_runs(spark, texts):
    docs = spark.createDataFrame([(i, text, "n", 1, "g") for i, text in enumerate(texts)], "doc_id long, text string, n_lines string, line int, gone string")
    kept = line_runs.remove_repeated_runs(docs, counts=False)
    assert kept.columns == docs.columns and kept.where("n_lines = 'n' and line = 1 and gone = 'g'").count() == len(texts)
    return [r.text for r in kept.orderBy("doc_id").collect()]


def test_every_deleted_run_still_stands_somewhere(spark):
    assert without_runs(spark, ["b\nc\nd", "a\nb\nc\nd", "x\na\nb\nc\ny"]) == ["b\nc\nd", "a", "x\na\nb\nc\ny"]
    pick = random.Random(3)
    texts = ["\n".join(pick.choices("abcd", k=pick.randint(0, 12))) for _ in range(60)]
    left, drop = without_runs(spark, texts), lines_to_delete(dict(enumerate(texts)))
    whole = {tuple(text.split("\n")[k:k + 3]) for i, text in enumerate(texts) for k in range(text.count("\n") - 1)
             if not drop[i] & {k, k + 1, k + 2}}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        assert left[i] == "\n".join(line for k, line in enumerate(lines) if k not in drop[i])
        for k in drop[i]:
            assert any(tuple(lines[s:s + 3]) in whole for s in range(max(0, k - 2), k + 1))


def test_long_single_lines_are_deduplicated(spark):
    """Made-up documents of one or two lines; a null, an empty and a short one stay as they are."""
    long = " ".join(f"word{i}" for i in range(300))
    assert without_runs(spark, [long, long, "short", "short", None, "", "", "new\n" + long]) == [
        long, "", "short", "short", None, "", "", "new"]


def test_nearest_vectors(spark, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    usable = {i: np.floor(256 * np.array(v, float)) for i, v in rows
              if v is not None and None not in v and np.isfinite(v).all()}
    found = defaultdict(dict)
    for row in jobs.nearest_vectors(spark, folder).collect():
        found[row.query_id][row.rank] = (row.vec_id, row.score)
    assert found.keys() == {i for i in usable if i % 50 == 0}
    for query, best in found.items():
        scores = sorted((-int(v @ usable[query]), i) for i, v in usable.items() if i != query)[:5]
        assert [best[k] for k in sorted(best)] == [(i, -s) for s, i in scores]


def test_lines_that_a_source_repeats_are_removed(spark):
    """Made-up documents: a large source with a footer on 4% of its texts, and sources in which the same line is rare."""
    pick = random.Random(8)
    sentence = lambda n: " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))
    footer, heading = "All rights reserved by Example {} Ltd", "Read more"
    rows = []
    for i in range(400):
        body = [sentence(12) for _ in range(8)] + [heading]
        if i % 25 == 0:
            body.insert(4, footer.format(1990 + i % 30).upper() if i % 2 else "  " + footer.format(2001).replace(" ", "  "))
        rows.append((i, "\n".join(body), "large"))
    rows += [(400 + i, "\n".join([sentence(12) for _ in range(8)] + [footer.format(7777)] * (i < 9)), None) for i in range(100)]
    rows.append((500, "\n".join([sentence(14)] + [footer.format(1234)] * 12), "large"))  # hardly anything but the footer
    rows += [(501 + i, rows[0][1], "copies") for i in range(50)]  # one text, however often it is there
    verdicts = by_id(line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")))

    shape = lambda line: re.sub(r"\s+", " ", re.sub("[0-9]", "0", line.strip().lower()))
    texts = defaultdict(set)
    for _, text, source in rows:
        texts[source].add(text)
    standing = {source: Counter(line for text in own for line in {shape(line) for line in text.split("\n")}) for source, own in texts.items()}
    for doc_id, text, source in rows:
        common = [len(line.split()) for line in text.split("\n") if len(line.split()) >= 5
                  and standing[source][shape(line)] > max(10, 0.01 * len(texts[source]))]
        row, words = verdicts[doc_id], len(text.split())
        assert row.removed_words == sum(common)
        assert row.kept == (not row.base_failed and words - sum(common) >= 0.3 * words)
    assert verdicts[0].removed_words == 7 and verdicts[400].removed_words == 0 and not verdicts[500].kept
