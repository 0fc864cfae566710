"""SentencePiece encoding with source offsets, and decoding.

A model's compiled character map rewrites the text by its longest matching
prefix at every place; the map records which source bytes each normalised byte
came from, so that every piece is projected back to its span of the original
text. Models with an empty map (identity) skip the rewriting.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from podlake.llm.wordcodes import WordEncoder, text_slices

#: The character that stands for a space inside pieces.
SPACE = "▁"


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialised protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(varint(), 8)
        if kind == 0:
            yield field, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield field, message[at:at + size]
            at += size


class CharacterMap:
    """Longest-prefix rewriting by a compiled double-array trie.

    The blob holds the trie's size in bytes, its 32-bit units, and the
    NUL-terminated replacements that its leaves point to.
    """

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = struct.unpack_from(f"<{size // 4}I", blob, 4) if blob else ()
        self.texts = blob[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest key that starts at ``at``, and its replacement."""
        found, node = None, 0
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        place = step(self.units[0])
        for k in range(at, len(data)):
            node = place ^ data[k]
            unit = self.units[node]
            if unit & 0x800000FF != data[k]:
                break
            place = node ^ step(unit)
            if unit >> 8 & 1:
                start = self.units[place] & 0x7FFFFFFF
                found = k + 1 - at, self.texts[start:self.texts.index(b"\0", start)]
        return found

    def rewrite(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the source byte at which each of its bytes begins (and the source's end)."""
        data, at = text.encode(), 0
        out, origin = bytearray(), []
        while at < len(data):
            match = self.longest(data, at) if self.units else None
            if match is None:
                lead = data[at]
                size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                match = size, data[at:at + size]
            new = match[1].replace(SPACE.encode(), b" ")
            out += new
            origin += [at] * len(new)
            at += match[0]
        return out.decode(), np.array([*origin, len(data)], np.int64)


class PieceCodec:
    """Encodes batches of texts to ids and source spans, and decodes ids."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = dict(_fields(next((v for f, v in _fields(model) if f == 3), b"")))
        self.map = CharacterMap(spec.get(2, b""))
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if spec.get(4, 1) or not spec.get(3, 1) or not any(map(self.library.is_byte, range(len(pieces)))):
            raise ValueError("spans need a model with a leading space, byte fallback and all white space kept")
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece of this model runs across the space between two words")
        #: Normalised bytes that each id stands for.
        self.width = np.array([1 if self.library.is_byte(i) else len(p.replace(SPACE, " ").encode())
                               for i, p in enumerate(pieces)], np.int64)
        encode = lambda strings: self.library.encode(strings, num_threads=1) if strings else []
        self.words = WordEncoder(encode, "", True, lambda w: w != "")

    def normalise(self, texts: pa.Array) -> tuple[pa.Array, dict[int, np.ndarray]]:
        """Texts after the character map; origins of those that it may have changed."""
        texts = pc.fill_null(texts, "")
        changed = range(len(texts)) if self.map.units else np.flatnonzero(
            pc.match_substring(texts, SPACE).to_numpy(zero_copy_only=False)).tolist()
        if not len(changed):
            return texts, {}
        values, origins = texts.to_pylist(), {}
        for k in changed:
            values[k], origins[k] = self.map.rewrite(values[k])
        return pa.array(values, texts.type), origins

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids, each text's offset in them, and each id's first and last-plus-one source byte."""
        normal, origins = self.normalise(texts)
        ids, offsets = self.words.encode(normal)
        stops = np.cumsum(self.width[ids])
        before = np.concatenate([[0], stops])[offsets[:-1]]
        stops -= np.repeat(before + 1, np.diff(offsets))  # the space put before a text has no source
        starts = np.maximum(stops - self.width[ids], 0)
        for k, origin in origins.items():
            own = slice(offsets[k], offsets[k + 1])
            starts[own], stops[own] = origin[starts[own]], origin[stops[own]]
        return ids, offsets, starts, stops

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Each text from its ids."""
        return [self.library.decode(ids[a:b].tolist()) if b > a else "" for a, b in zip(offsets, offsets[1:])]


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """One codec per Python worker, kept from task to task."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Every whole text as ids with their source spans.

    Returns ``doc_id``, ``ids`` and, for each id, ``starts`` and ``stops``: its
    UTF-8 byte span in the text. A null text counts as empty and has no ids.
    Rows stay separate even if they repeat; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, offsets, starts, stops = codec.encode(part["text"])
                lists = [pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(x.astype(np.int32)))
                         for x in (ids, starts, stops)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *lists], ["doc_id", "ids", "starts", "stops"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, starts array<int>, stops array<int>")


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Digests of every text's ids and of the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas), ``decoded_sha256`` (of the decoded UTF-8 text) and
    ``longest_piece_bytes``, the widest source span of one id. Ids and decoded
    texts stay inside the task. A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, offsets, starts, stops = codec.encode(part["text"])
                decimal = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids).cast(pa.string()))
                joined = pc.binary_join(decimal, ",").to_pylist()
                widths = stops - starts
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(np.diff(offsets)),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in joined]),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in codec.decode(ids, offsets)]),
                    pa.array([int(widths[a:b].max(initial=0)) for a, b in zip(offsets, offsets[1:])], pa.int64()),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "longest_piece_bytes"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, longest_piece_bytes long")
