"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words.  All its documents get as many certain whole
copies as the target allows.  The rest of the target is a fixed-size sample of unequal
probabilities: documents are ranked by random odds divided by their inclusion odds and taken
in that order until the words are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Ranks are cut into this many bins, so that only one bin per source is ever sorted.
RANK_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources in code point order, null last, weigh ``weights``, repeating.  Together they get the
    size of all sources.  A target ends at ``max_copies`` times its source's size; what is over
    goes to the others by weight.  In order of their limit per weight the limited sources come
    first, so the level that the others share is the highest that any cut of this order gives.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1).cast("double")
    limited = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
    everyone = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (limited.withColumn("level", left / sharing)
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everyone)))
            .drop("weight", "limit", "level"))


def mix(documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_copies: int = 3,
        preference: Column | None = None, seed: int = 1) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with ``doc_id``, ``source`` and ``size``.

    ``preference`` says how much likelier one document of a source is sampled than another; by
    default short ones are preferred (one over the root of the size), so that the words reach more
    documents.  ``copies`` is the number of times that the mix takes a document, at most
    ``max_copies``.  The words taken from a source differ from its target by half a document at
    most; rows that repeat an id share their draw.  The same rows give the same mix in every run.
    The table is read three times, so rows whose size is costly should be stored before.  Other
    columns stay as they are, whatever their names; columns named like the three added ones are replaced.
    """
    columns = [c for c in documents.columns if c not in ("source_size", "target", "copies")]
    liking = preference if preference is not None else 1 / F.sqrt(F.greatest(F.col("size"), F.lit(1)))
    # the rows travel as one column, so that none of their names can clash with those used here
    rows = documents.select("doc_id", "source", "size", liking.alias("_liking"), F.struct(*columns).alias("_row"))
    sources = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("_liking")).alias("liking"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (source_targets(sources, weights, max_copies).withColumn("whole", F.floor(rate))
            .withColumn("share", rate - F.col("whole"))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumnRenamed("source", "_source"))
    # one row per source: stored, so that Spark knows its size and needn't shuffle the documents to join it
    plan = materialize(plan, "mix")

    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    inclusion = F.least(F.col("share") * F.col("_liking") * F.col("source_size") / F.col("liking"), F.lit(1 - 1e-9))
    odds = draw / (1 - draw) * (1 - inclusion) / inclusion
    # the same order as the odds, but between 0 and 1
    ranked = (rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_rank", F.when(F.col("share") > 0, odds / (1 + odds)).otherwise(1.0))
              .withColumn("_bin", F.floor(F.col("_rank") * RANK_BINS)))

    sampled = ranked.where("share > 0")
    up_to = Window.partitionBy("source").orderBy("_bin")
    bins = (sampled.groupBy("source", "_bin").agg(F.sum("size").alias("bin_size"), F.first("rest").alias("rest"))
            .withColumn("before", F.sum("bin_size").over(up_to) - F.col("bin_size"))
            .where("before < rest and rest <= before + bin_size"))
    cut = bins.select(F.col("source").alias("_s"), F.col("_bin").alias("_b"), "before")
    inside = sampled.join(cut, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bin") == F.col("_b")))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("_rank"))
    # the last document taken is the one that brings the words nearest to the target
    ends = inside.select("source", "_rank", "_b", (reached - F.col("rest")).alias("over"), "before", "rest")
    last = ends.groupBy("source").agg(
        F.min_by("_rank", F.struct(F.abs("over"), "_rank")).alias("last"), F.min(F.abs("over")).alias("miss"),
        F.first("_b").alias("b"), F.first(F.col("rest") - F.col("before")).alias("none"))
    # taking none of the bin may be nearer still
    limits = materialize(last.select(
        F.col("source").alias("_t"), F.when(F.col("none") < F.col("miss"), F.col("b") / F.lit(float(RANK_BINS)) - 1e-15)
        .otherwise(F.col("last")).alias("last")), "mix")
    extra = F.coalesce((F.col("share") > 0) & (F.col("_rank") <= F.col("last")), F.lit(False)).cast("int")
    return (ranked.join(limits, F.col("source").eqNullSafe(F.col("_t")), "left")
            .select("_row.*", "source_size", "target", (F.col("whole") + extra).cast("int").alias("copies")))


def take_mix(documents: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: each row of ``documents`` as often as the mix takes it, columns unchanged."""
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*documents.columns).alias("row"))
    taken = mix(rows, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
