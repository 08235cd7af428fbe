"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two documents are linked if their 64-bit fingerprints differ in few bits.  The fingerprint
is cut into segments; among few differing bits at least one segment has one at most, so
looking up every segment value and its neighbours one bit away finds every linked pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import lookup
from ..session import materialize
from .batches import bound_batches
from ..functions.components import connected_components

BITS = 64
HASH_SEED = 42


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of one UTF-8 text; zero if it has no word.

    Words are split at ASCII white space after lower-casing A-Z.  Each run of
    ``shingle_words`` words, repeats included, votes with its hash; a shorter text is one run.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[shingle_words - 1:].tolist())]
    votes = np.zeros(BITS, np.int64)
    packed = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    for at in range(0, len(packed), 1 << 16):
        votes += np.unpackbits(packed[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprint column (bigint) of a text column."""
    bound_batches()

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def as_hex(value: Column) -> Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def segments(max_bits: int) -> list[tuple[int, int, int]]:
    """(lowest bit, width, radius) of each segment for a search within ``max_bits``.

    With s segments, some segment stays within its radius whenever the radii sum to at least
    ``max_bits`` - s + 1.  Half as many segments as bits keep every radius at one or zero.
    """
    count = max_bits // 2 + 1
    near = max_bits - count + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(lo, hi - lo, int(i < near)) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]


def close_pairs(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """All pairs (``a``, ``b``) of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one bigint column without repeats.  A pair that differs by one bit in
    a segment is looked up only from the side where that bit is unset, which halves the probes.
    The complete distance is part of the join condition, so no other candidate leaves the join.
    """
    value = F.col(fingerprints.columns[0])
    index, probes = [], []
    for number, (low, width, radius) in enumerate(segments(max_bits)):
        part = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        index.append(F.struct(F.lit(number).alias("segment"), part.alias("part")))
        probes.append(F.struct(F.lit(number).alias("segment"), part.alias("part"), F.lit(False).alias("flipped")))
        for bit in range(width if radius else 0):
            flip = F.lit(1 << bit)
            near = F.struct(F.lit(number).alias("segment"), part.bitwiseOR(flip).alias("part"), F.lit(True).alias("flipped"))
            probes.append(F.when(part.bitwiseAND(flip) == 0, near))
    table = fingerprints.select(value.alias("b"), F.inline(F.array(*index)))
    asked = (fingerprints.select(value.alias("a"), F.explode(F.array(*probes)).alias("probe"))
             .where("probe is not null").select("a", "probe.*"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = asked.join(table, (asked.segment == table.segment) & (asked.part == table.part)
                       & (F.col("flipped") | (F.col("a") < F.col("b"))) & (distance <= max_bits))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def duplicate_groups(rows: DataFrame, id_column: str = "doc_id", max_bits: int = 4) -> DataFrame:
    """Add ``component_id``: the smallest id that each row reaches over links, its own included.

    ``rows`` has a ``fingerprint`` column (bigint) and should be stored, as it is read twice.
    Equal fingerprints are one node, however many rows share them.  Rows of null id belong to
    their group but never name it; a group of such rows alone has a null component.  An empty
    table gives an empty result.
    """
    nodes = rows.groupBy("fingerprint").agg(F.min(id_column).alias("first_id"))
    nodes = materialize(nodes, "simhash")
    roots = connected_components(close_pairs(nodes.select("fingerprint"), max_bits))
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(rooted.join(first, "root").select("fingerprint", "component_id"), "simhash")
    return lookup(rows.drop("component_id"), named, "fingerprint")


def one_per_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: the one of smallest id, then of first storage order.

    Returns the columns of ``documents``.  The texts are fingerprinted and stored once with a row
    number, so that rows with repeated or null ids are told apart; only row numbers and fingerprints
    take part in the search.
    """
    columns = documents.columns
    stored = materialize(
        documents.select(F.struct(*columns).alias("row"), fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
        .withColumn("number", F.monotonically_increasing_id()), "simhash")
    # a null id sorts last: rows with an id speak for their group first
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "number")
    grouped = duplicate_groups(stored.select(order.alias("place"), "fingerprint"), "place", max_bits)
    dropped = grouped.where("place <> component_id").select("place.number")
    return stored.join(dropped, "number", "left_anti").select("row.*")
