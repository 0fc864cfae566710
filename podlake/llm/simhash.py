"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within two bits of each other have a value between them that is at
most one bit from either. So every fingerprint is sent to itself and to its 64
neighbours, and those that meet are close. A meeting place sees at most 65
different fingerprints; neighbours in its sorted list are linked, which connects
all of them without forming all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podlake.llm.texts import words
from podlake.llm.wordcodes import word_slices
from podlake.operators.graph import bipartite_components
from podlake.session import stored

#: Words in a shingle; a shorter text is one shingle.
SHINGLE_WORDS = 3
#: Fingerprints with at most this many different bits are linked. Meeting halfway takes one flipped bit on each side.
MAX_DIFFERENT_BITS = 2
#: Shingles whose bits are counted together (one document at least).
SLICE_SHINGLES = 1 << 18

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits set in over half of them; zero for an empty run."""
    found = np.zeros(len(lengths), np.uint64)
    filled = lengths > 0
    if filled.any():
        starts = (np.cumsum(lengths) - lengths)[filled]
        bits = np.unpackbits(hashes.view(np.uint64).astype(">u8").view(np.uint8)).reshape(-1, 64)
        counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        found[filled] = np.packbits(2 * counts > lengths[filled][:, None], axis=1).view(">u8").ravel()
    return found


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits, as long) of every document.

    Letters ``A-Z`` count as lower case. Every occurrence of a shingle votes with
    its hash on each bit. Texts without words, null ones included, get zero.
    """
    own = words(F.translate("text", UPPER, LOWER))
    starts = F.slice("tokens", F.lit(1), F.greatest(F.size("tokens") - (SHINGLE_WORDS - 1), F.least(F.size("tokens"), F.lit(1))))
    shingle = lambda word, i: F.concat_ws(" ", word, *[F.get("tokens", i + k) for k in range(1, SHINGLE_WORDS)])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in word_slices(batch, SLICE_SHINGLES)):
            lengths = np.diff(part["words"].offsets.to_numpy())
            found = majority_bits(part["words"].flatten().to_numpy(), lengths)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    hashed = docs.select("doc_id", own.alias("tokens")).select(
        "doc_id", F.transform(starts, lambda word, i: F.xxhash64(shingle(word, i))).alias("words"))
    return hashed.mapInArrow(vote, "doc_id long, fingerprint long")


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints that connect all within two bits of each other.

    ``prints`` holds each ``fingerprint`` once.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -1 << 63).cast("long") for i in range(64)])
    variants = prints.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("place"))
    meeting = Window.partitionBy("place").orderBy("fingerprint")
    pairs = variants.select(F.lag("fingerprint").over(meeting).alias("a"), F.col("fingerprint").alias("b")).where("a is not null")
    return pairs.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DIFFERENT_BITS)


def similar_documents(docs: DataFrame) -> DataFrame:
    """The fingerprint of every document and the group of documents it is linked to, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest ``doc_id`` of the group (null if none has an
    id). Documents with equal fingerprints are linked, those without words too.
    """
    own = stored(fingerprints(docs), "fingerprints")
    prints = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    pairs = stored(close_pairs(prints.select("fingerprint")), "fingerprint-links")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("fingerprint"), F.xxhash64("a", "b").alias("link"))
    groups = prints.join(bipartite_components(ends, "fingerprint", "link"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id")
    return own.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
