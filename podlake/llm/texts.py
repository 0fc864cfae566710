"""Column expressions on document texts: words, lines and row identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space between words; everything else belongs to a word.
GAP = r"[\x20\x09-\x0D]+"
#: A character of a word.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def lines(text: Column) -> Column:
    """The lines of a text in order, empty ones included; one empty line for null."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def count_words(text: Column) -> Column:
    """Number of words as long, without keeping them."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_CHARACTER + "+")).cast("long")


def number_repeats(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``repeat``: 1, 2, ... for rows that share a ``doc_id``, so that (doc_id, repeat) names a row."""
    return rows.withColumn("repeat", F.row_number().over(Window.partitionBy("doc_id").orderBy(*order)))
