"""Token ids in fixed-width bit packing, stored and read back by Spark.

The file format is a Parquet dataset with one row per block of whole documents
in ascending ``doc_id`` order. A block holds the packed ids and the offset at
which each of its documents begins, so numpy unpacks any document by itself.
Spark writes the files, so lost executors and stores that only Spark reaches
are no concern.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podlake.llm.wordcodes import WordEncoder, text_slices

#: Distinct words that go to the tokenizer in one string.
JOINED_WORDS = 64

BLOCK_SCHEMA = ("shard int, block int, width int, first_id long, n_ids long, "
                "doc_ids array<long>, offsets array<long>, packed binary")


def pack(ids: np.ndarray, width: int) -> bytes:
    """Store each id in ``width`` bits, lowest bits first; eight ids fill ``width`` bytes."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.ravel()[:len(ids)] = ids
    out = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for k in range((width + shift + 7) // 8):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, without reading those before them."""
    first = start * width // 8
    piece = packed[first:-(-stop * width // 8)] + bytes(8)
    windows = np.ndarray(len(piece) - 7, "<u8", piece, 0, (1,))
    bits = np.arange(start, stop, dtype=np.int64) * width - first * 8
    mask = np.uint64((1 << width) - 1)
    return ((windows[bits >> 3] >> (bits & 7).astype(np.uint64)) & mask).astype(np.uint32)


class _JoinedWords(WordEncoder):
    """Encodes distinct words in strings of many: an id that begins with a space opens each word."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(tokenizer)
        kind = json.loads(tokenizer)["pre_tokenizer"]
        self.by_word = kind["type"] == "ByteLevel" and kind["use_regex"] and not kind["add_prefix_space"]
        pieces = {i: p for p, i in library.get_vocab().items()}
        self.spaced = np.array([pieces.get(i, "").startswith("Ġ") for i in range(max(pieces) + 1)])
        encode = lambda strings: [x.ids for x in library.encode_batch_fast(strings, add_special_tokens=False)]
        super().__init__(encode, " ", False, lambda word: self.by_word)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        trimmed = pc.equal(pc.utf8_trim_whitespace(words), words)
        usual = pc.and_(pc.and_(trimmed, pc.not_equal(words, "")), self.by_word)
        regular = usual.to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(words), np.int64)
        chosen = words.filter(usual)
        if not len(chosen):
            return np.zeros(0, np.int32), lengths, ~regular
        runs = pa.ListArray.from_arrays(pa.array([*range(0, len(chosen), JOINED_WORDS), len(chosen)], pa.int32()), chosen)
        joined = pc.binary_join(runs, pa.scalar(" ", chosen.type)).to_pylist()
        flat = np.concatenate([np.array(ids, np.int32) for ids in self.encode_many([" " + run for run in joined])])
        lengths[regular] = np.diff(np.flatnonzero(self.spaced[flat]), append=len(flat))
        return flat, lengths, ~regular


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return _JoinedWords(tokenizer)


def write_packed(docs: DataFrame, tokenizer: str, end_id: int, path: str, shards: int,
                 block_ids: int = 1 << 20) -> None:
    """Encode every whole text, end each with ``end_id``, and write the ids to ``path``.

    ``tokenizer`` is the JSON text of a tokenizers model. Shards follow one
    another in ``doc_id`` order (nulls first). A null text counts as empty: it
    gets the end id alone. Blocks hold whole documents and close after about
    ``block_ids`` ids.
    """
    width = max(1, int(max(end_id, *json.loads(tokenizer)["model"]["vocab"].values(),
                           *(t["id"] for t in json.loads(tokenizer)["added_tokens"]))).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(tokenizer), TaskContext.get().partitionId()
        first = block = held = 0
        docs_held: list = []
        ids_held: list = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate(ids_held)
            sizes = [len(x) for x in ids_held]
            row = {"shard": shard, "block": block, "width": width, "first_id": first, "n_ids": len(ids),
                   "doc_ids": docs_held, "offsets": [0, *np.cumsum(sizes).tolist()], "packed": pack(ids, width)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("width", pa.int32()), ("first_id", pa.int64()),
                ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
                ("packed", pa.binary())]))

        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, offsets = encoder.encode(part["text"])
                for doc_id, a, b in zip(part["doc_id"].to_pylist(), offsets, offsets[1:]):
                    docs_held.append(doc_id)
                    ids_held.append(np.append(ids[a:b], np.int32(end_id)))
                    held += b - a + 1
                    if held >= block_ids:
                        yield close()
                        first, block, held, docs_held, ids_held = first + held, block + 1, 0, [], []
        if docs_held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    Only one total per shard is summed in a single task to place the shards one
    after another. The checksum covers the ids as little-endian 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard_start, first, width, packed = (batch[c][row].as_py() for c in (
                    "shard_start", "first_id", "width", "packed"))
                offsets = batch["offsets"][row].values.to_numpy()
                ids = unpack(packed, width, 0, int(offsets[-1]))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_ids"][row].values, pa.array(offsets[:-1] + shard_start + first),
                    pa.array(np.diff(offsets)),
                    pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets, offsets[1:])], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(F.broadcast(places), "shard").select(
        "shard_start", "first_id", "width", "doc_ids", "offsets", "packed").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
