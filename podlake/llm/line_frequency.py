"""Quality rules: word and repetition counts, and lines that a host repeats on many documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlake.llm.texts import WORD_CHARACTER, lines, words
from podlake.session import materialise

#: A document with fewer words fails.
MIN_WORDS = 50
#: A document fails if over this share of its words lies in repeated three-word windows.
MAX_REPEATED_SHARE = 0.5
#: A line is boilerplate if more than this share of a host's distinct documents has it ...
MAX_LINE_SHARE = 0.01
#: ... and more than this many do. In sources of 500 to 18,000 texts, licence lines stand in about 12% of them, other
#: repeated sentences in 1 to 4%, and everything else below both limits.
MAX_LINE_DOCUMENTS = 10
#: Shorter lines, such as headings and greetings, are common without being boilerplate.
MIN_LINE_WORDS = 5
#: A document is depleted if less than this share of its words remains without boilerplate.
MIN_REMAINING_SHARE = 0.3


def _line_hash(line: Column) -> Column:
    """Hash of a line without case, digits' values and the width of white space."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), r"[0-9]", "0"), r"\s+", " "))


def _repeated_window_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found twice or more, the first one included.

    Windows are sorted by hash, so equal ones are neighbours; then the starts of
    repeated windows are sorted, and each adds the words up to the next start.
    """
    starts = F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 2, F.lit(0)))
    hashes = F.transform(starts, lambda word, i: F.xxhash64(word, F.get(tokens, i + 1), F.get(tokens, i + 2)))

    def in_order(ranked: Column) -> Column:
        repeated = F.filter(ranked, lambda w, i: (F.get(ranked, i - 1)["h"] == w["h"]) | (F.get(ranked, i + 1)["h"] == w["h"]))
        return F.sort_array(F.transform(repeated, lambda w: w["i"]))

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(3)), F.lit(3))),
            F.lit(0), lambda total, n: total + n)

    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))  # names a value, so that it is computed once
    count = once(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        once(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
             lambda ranked: once(in_order(ranked), covered))))
    return count.cast("long")


def base_counts(docs: DataFrame) -> DataFrame:
    """Per document the counts that need no other document, and its lines' hashes with their words.

    Adds ``text_hash``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``lines`` to ``doc_id`` and ``host``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", "host", text.alias("text"), words(F.col("text")).alias("words"),
                        F.filter(lines(F.col("text")), lambda l: l.rlike(WORD_CHARACTER)).alias("own_lines"))
    return split.select(
        "doc_id", "host", F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("own_lines") - F.size(F.array_distinct("own_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.transform("own_lines", lambda l: F.struct(_line_hash(l).alias("line"), F.size(words(l)).alias("n"))).alias("lines"))


def judge_documents(docs: DataFrame, host: str = "source", max_line_share: float = MAX_LINE_SHARE,
                    max_line_documents: int = MAX_LINE_DOCUMENTS,
                    min_remaining_share: float = MIN_REMAINING_SHARE, min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """Judge every document by its own counts and by its lines' frequency in its host.

    Normalised lines are hashed, and the distinct texts of a host that hold each
    line are counted (exact copies count once, so copying does not turn a
    document into boilerplate). Lines above both limits with at least
    ``min_line_words`` words are removed; a document of which less than ``min_remaining_share`` of the words remains is depleted.

    Returns one row per input row: ``doc_id``, ``host``, ``text_hash``, the base
    counts, ``base_failed``, ``removed_lines`` (hashes), ``removed_words`` and
    ``kept``. A null text has no words and fails; null hosts form one host.
    """
    counted = materialise(base_counts(docs.select("doc_id", "text", F.col(host).alias("host"))))
    key = ["doc_id", "host", "text_hash"]
    found = counted.select(*key, F.explode("lines").alias("l")).where(F.col("l.n") >= min_line_words).groupBy(*key, F.col("l.line").alias("line")).agg(
        F.sum("l.n").alias("n"), F.count(F.lit(1)).alias("times"))
    texts = found.groupBy("host", "line", "text_hash").agg(F.lit(1).alias("one"))
    hosts = counted.groupBy("host", "text_hash").agg(F.lit(1).alias("one")).groupBy("host").agg(
        F.count(F.lit(1)).alias("host_texts"))
    frequent = texts.groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts")).where(
        F.col("texts") > max_line_documents).alias("f").join(
        hosts.alias("h"), F.col("f.host").eqNullSafe(F.col("h.host"))).where(
        F.col("texts") > max_line_share * F.col("host_texts")).select("f.host", "line")
    copies = counted.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    hit = found.alias("l").join(frequent.alias("f"), (F.col("l.line") == F.col("f.line"))
                                & F.col("l.host").eqNullSafe(F.col("f.host")), "left_semi")
    removed = hit.groupBy(*key).agg(F.collect_set("line").alias("removed_lines"), F.sum("n").alias("removed_all"))
    same = lambda a, b: (F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id"))
                         & F.col(f"{a}.host").eqNullSafe(F.col(f"{b}.host"))
                         & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash")))
    removed = removed.alias("r").join(copies.alias("c"), same("r", "c")).select(
        "r.*", (F.col("removed_all") / F.col("rows")).cast("long").alias("removed_words"))
    joined = counted.drop("lines").alias("d").join(removed.alias("r"), same("d", "r"), "left").select(
        "d.*", F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"),
        F.coalesce("removed_words", F.lit(0)).cast("long").alias("removed_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    enough = F.col("n_words") - F.col("removed_words") >= min_remaining_share * F.col("n_words")
    return joined.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)


def apply_quality_rules(docs: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """Documents that :func:`judge_documents` keeps, without their host's boilerplate lines; all columns stay."""
    verdicts = judge_documents(docs, host, **limits).where("kept").select(
        "doc_id", "host", "text_hash", "removed_lines").dropDuplicates(["doc_id", "host", "text_hash"])
    removed = F.col("v.removed_lines")
    clean = F.array_join(F.filter(F.split("d.text", "\n"), lambda l: ~F.array_contains(removed, _line_hash(l))), "\n")
    text = F.when(F.size(removed) == 0, F.col("d.text")).otherwise(clean)
    return docs.alias("d").join(
        verdicts.alias("v"),
        F.col("d.doc_id").eqNullSafe(F.col("v.doc_id")) & F.col(f"d.{host}").eqNullSafe(F.col("v.host"))
        & (F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("v.text_hash"))).select(
        *[text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
