"""Surrogate keys: a hash of the natural id, so children key their parents
without a lookup join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The key of a missing id: the MD5 digest of the empty string.
EMPTY_KEY = "d41d8cd98f00b204e9800998ecf8427e"


def surrogate_key(*cols: Column | str, algorithm: str = "md5", null_token: str = "") -> Column:
    """Lower-case hex digest of the ids as text, joined by ``-``.

    A NULL id hashes as ``null_token`` so a missing foreign id still gets a key.
    Keys are case- and space-sensitive: the id is hashed exactly as stored.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(null_token)) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    if algorithm == "md5":
        return F.md5(text)
    if algorithm == "sha256":
        return F.sha2(text, 256)
    raise ValueError(f"unsupported key algorithm {algorithm!r}")


def nullable_key(col: Column | str) -> Column:
    """Key of an id that may legitimately be absent (anonymous guests): NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.md5(c))
