"""Encoding whole texts through their distinct words, a batch at a time.

Subword encoders never merge across the space before a word, so a text's ids
are the ids of its words in a row. A batch holds each distinct word many times:
Arrow finds the distinct ones, the encoder sees each once, and numpy lays the
ids out again. Texts with unusual white space go to the encoder whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds a task's memory whatever the batch holds.
SLICE_BYTES = 8 << 20
#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def word_slices(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` entries in their ``words`` (one row at least)."""
    sizes = np.diff(batch["words"].offsets.to_numpy())
    block = np.cumsum(sizes, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
    yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def spread(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start:start + length]`` for every start in turn."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class WordEncoder:
    """Ids of texts from an encoder of short strings.

    ``encode_many(strings)`` returns a list of id sequences. ``prefix`` is put
    before every word that follows a space. With ``first_alike`` the first word
    of a text is encoded like any other (encoders that prepend a space
    themselves). ``regular(word)`` says whether the spaces around a word are
    sure to be token borders.
    """

    def __init__(self, encode_many: Callable, prefix: str, first_alike: bool, regular: Callable[[str], bool]):
        self.encode_many, self.prefix, self.first_alike, self.regular = encode_many, prefix, first_alike, regular
        self.known: dict[str, np.ndarray | None] = {}

    def _table(self, words: list[str]) -> list[np.ndarray | None]:
        known = self.known
        new = [w for w in words if w not in known]
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = words
        usual = [w for w in new if self.regular(w)]
        known.update(dict.fromkeys(new))
        known.update(zip(usual, self.encode_many([self.prefix + w for w in usual])))
        return [known[w] for w in words]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids of distinct words, how many each has, and which words are not regular (and have none)."""
        table = self._table(words.to_pylist())
        odd_word = np.fromiter((x is None for x in table), bool, len(table))
        ids = [x if x is not None else () for x in table]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.int32, int(lengths.sum())), lengths, odd_word

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts (null: empty), and where each text's ids begin (one offset more than texts)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        words = pc.split_pattern(texts, " ")
        borders = words.offsets.to_numpy()
        borders = borders - borders[0]
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        flat, lengths, odd_word = self.encode_words(coded.dictionary)
        if not self.first_alike:
            first = codes[borders[:-1]]
            kinds, place = np.unique(first, return_inverse=True)
            codes[borders[:-1]] = len(lengths) + place
            odd_word = np.concatenate([odd_word, odd_word[kinds]])
            opening = self.encode_many(coded.dictionary.take(pa.array(kinds)).to_pylist())
            lengths = np.concatenate([lengths, np.fromiter(map(len, opening), np.int64, len(opening))])
            flat = np.concatenate([flat, *(np.asarray(x, np.int32) for x in opening)])
        odd = np.add.reduceat(odd_word[codes], borders[:-1]) > 0 if len(codes) else np.zeros(0, bool)
        odd &= pc.binary_length(texts).to_numpy() > 0
        starts = np.cumsum(lengths) - lengths
        counts = np.add.reduceat(lengths[codes], borders[:-1]) if len(codes) else np.zeros(0, np.int64)
        empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        if not odd.any() and not empty.any():
            return spread(flat, starts[codes], lengths[codes]), np.concatenate([[0], np.cumsum(counts)])
        parts = []
        whole = iter(self.encode_many(texts.filter(pa.array(odd)).to_pylist()))
        for k in range(len(texts)):
            own = codes[borders[k]:borders[k + 1]]
            parts.append(np.zeros(0, np.int32) if empty[k] else np.asarray(next(whole), np.int32) if odd[k]
                         else spread(flat, starts[own], lengths[own]))
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
