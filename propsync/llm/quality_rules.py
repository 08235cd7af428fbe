"""Quality rules for documents: too short, repetitive, or made of lines that many documents of a host share.

Menus, notices and templates stand in many documents of the same host.  Every line is named by a
hash of its normalised text and its host, and the distinct documents that hold it are counted.  Lines
above the limit are removed, and a document that loses most of its text with them is rejected.

Everything is made of column expressions.  A text is read once; after that only numbers travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import lookup
from ..session import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _hosted_lines(text: Column, host: Column) -> Column:
    """Hash and length of each line; case, numbers and white space around it don't matter."""
    plain = F.split(F.regexp_replace(F.lower(text), "[0-9]+", "0"), "\n")
    return F.transform(plain, lambda line: F.struct(F.xxhash64(host, F.trim(line)).alias("line"), F.length(F.trim(line)).alias("chars")))


def _from(array: str, place: int) -> Column:
    """The elements of an array column from a place on."""
    return F.slice(array, place + 1, F.greatest(F.size(array) - place, F.lit(0)))


def measured(documents: DataFrame, columns: list[str], host: str) -> DataFrame:
    """``row`` (a struct of ``columns``), a hash of the host, the measures of each text, and its lines.

    Arrays are compared with themselves moved by some places, never looked up element by element:
    Spark may compute an array again for each look-up, which very long texts can't afford.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = documents.select(
        F.struct(*columns).alias("row"), F.xxhash64(F.lit("host"), host).alias("host"), F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        lines.alias("full_lines"), F.xxhash64(text).alias("text_hash"), _hosted_lines(text, F.col(host)).alias("lines"))
    rest = ("row", "host", "n_symbols", "text_hash", "lines")
    hashed = words.select(*rest, F.size("words").cast("long").alias("n_words"),
                          F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.transform("words", lambda w: F.xxhash64(w)).alias("runs"),
                          (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"))
    rest = (*rest, "n_words", "word_chars", "n_dup_lines")
    length = 1
    while length < WINDOW:
        # a run and the one behind it make one of twice the length
        hashed = hashed.select(*rest, F.zip_with("runs", _from("runs", length), lambda one, then: F.xxhash64(one, then)).alias("runs"))
        length *= 2
    whole = F.slice("runs", 1, F.greatest(F.col("n_words").cast("int") - WINDOW + 1, F.lit(0)))
    windows = hashed.select(*rest, whole.alias("windows"))
    # most texts repeat no window; only the others are sorted
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    in_order = windows.select(*rest, F.when(repeats, F.sort_array(F.transform(
        "windows", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))).alias("sorted"))
    equal = F.zip_with("sorted", _from("sorted", 1), lambda one, then: F.when(one["run"] == then["run"], F.array(one["at"], then["at"])))
    repeated = in_order.select(*rest, F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal)))).alias("places"))
    # a window adds the words that the next repeated one doesn't hold
    fresh = F.zip_with("places", _from("places", 1), lambda at, then: F.least(F.lit(WINDOW), then - at))
    covered = F.aggregate(fresh, F.lit(0), lambda total, own: total + own)
    return repeated.select("row", "host", *MEASURES[:4], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "text_hash", "lines")


def frequent_lines(lines: DataFrame, share: float, least: int) -> DataFrame:
    """The ``line`` hashes that stand in more than ``least`` documents and in more than ``share`` of their host's.

    ``lines`` has ``line``, ``host`` and ``text_hash``.  Documents of equal text count once: that a
    text was copied says nothing about its lines.
    """
    texts = lines.groupBy("host", "line", "text_hash").agg(F.lit(1))
    counted = texts.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > least)
    hosts = materialize(lines.groupBy("host", "number").agg(F.lit(1)).groupBy("host").agg(F.count(F.lit(1)).alias("all")), "hosts")
    return lookup(counted, hosts, "host").where(F.col("documents") > share * F.col("all")).select("line")


def judge(documents: DataFrame, columns: list[str] | None = None, host: str = "source", min_words: int = 20, max_repeated: float = 0.3,
          line_share: float = 0.01, line_documents: int = 20, min_left: float = 0.5) -> DataFrame:
    """The ``columns`` of each document (all by default) with its measures and whether it is ``kept``.

    ``word_chars`` counts the characters of words, ``n_symbols`` those of ``SYMBOLS``, ``n_dup_lines``
    the lines equal to an earlier one and ``n_repeat_words`` the words in runs of eight that occur
    again.  ``base_failed`` marks texts of fewer than ``min_words`` words or with more than the share
    ``max_repeated`` of repeated ones.  A document is also rejected if less than ``min_left`` of its
    characters is left without the frequent lines (see ``frequent_lines``), whose numbers, from 0, are in
    ``removed_lines``.

    ``host`` names the column of the host; rows without one form a host of their own.  A null text
    counts as an empty one.  Measures replace columns of the same name.
    """
    added = (*MEASURES, "base_failed", "kept", "removed_lines")
    columns = [c for c in columns or documents.columns if c not in added]
    stored = materialize(measured(documents, columns, host).withColumn("number", F.monotonically_increasing_id()), "measures")
    full = F.filter(F.transform("lines", lambda one, at: F.struct(one["line"].alias("line"), one["chars"].alias("chars"), at.alias("at"))),
                    lambda one: one["chars"] > 0)
    lines = stored.select("number", "text_hash", "host", F.explode(full).alias("one")).select("number", "text_hash", "host", "one.*")
    frequent = materialize(frequent_lines(lines, line_share, line_documents), "frequent_lines")
    lost = lookup(lines.select("number", "line", "chars", "at"), frequent, "line").groupBy("number").agg(
        F.sum("chars").alias("lost"), F.sort_array(F.collect_list("at")).alias("removed_lines"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, one: total + one["chars"])
    return stored.join(lost, "number", "left").select(
        *(F.col("row")[c].alias(c) for c in columns), *MEASURES, failed.alias("base_failed"),
        (~failed & (chars - F.coalesce("lost", F.lit(0)) >= min_left * chars)).alias("kept"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))


def clean(documents: DataFrame, host: str = "source", **options) -> DataFrame:
    """The kept documents without their frequent lines; columns unchanged."""
    rows = documents.select(F.struct(*documents.columns).alias("document"), "text", F.col(host).alias("host"))
    kept = judge(rows, ["document"], "host", **options).where("kept")
    left = F.filter(F.split("document.text", "\n"), lambda line, at: ~F.array_contains("removed_lines", at))
    return kept.select(F.col("document").withField("text", F.array_join(left, "\n")).alias("document")).select("document.*")
