"""Byte-level BPE encoding and decoding of texts of any length.

A long text is cut into overlapping chunks that are split into pre-tokens in parallel.  Where the
pre-tokens of two neighbouring chunks first end at the same place, they agree from there on, so
the text can be cut there without changing a token.  The pieces are then encoded in parallel.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import bound_batches

# The split pattern that belongs to the vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
WHOLE_TEXT = r"(?s:.+)"
LONG_SPACE = regex.compile(r"(?<!\p{White_Space})\p{White_Space}{100000,}+")


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file's content; by default that of ``VOCABULARY_FILE`` in the folder TOKENIZER_DIR names.

    It is read on the driver and sent with the functions, so executors need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=4)
def encoding(vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoder of a vocabulary, built once per process."""
    return tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=_ranks(vocabulary), special_tokens={})


def token_ids(text: str, vocabulary: bytes) -> np.ndarray:
    """Token ids of a text; the strings of special tokens are ordinary text.

    Matching the split pattern in a million white-space characters overflows the library's stack.
    Such a run is one pre-token, but for its last character if text follows, so it is encoded apart.
    """
    def encode(part: str, pattern: str) -> np.ndarray:
        return encoding(vocabulary, pattern).encode_to_numpy(part, disallowed_special=()).astype(np.int32)

    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encode(text[at:run.start()], SPLIT_PATTERN), encode(text[run.start():end], WHOLE_TEXT)]
        at = end
    rest = encode(text[at:], SPLIT_PATTERN)
    return np.concatenate([*parts, rest]) if parts else rest


@lru_cache(maxsize=2)
def token_bytes(vocabulary: bytes) -> list[bytes]:
    """The bytes of each token id."""
    ranks = _ranks(vocabulary)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def encoded(text: Column, vocabulary: bytes) -> Column:
    """Token ids (array<int>) of a text column; a null text has none."""
    shared = _broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([token_ids(t or "", shared.value) for t in texts], dtype=object)

    return encode(text)


def decoded(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that the ids stand for, concatenated; not always valid UTF-8 for cut sequences."""
    shared = _broadcast(vocabulary)

    @F.pandas_udf("binary")
    def decode(arrays: pd.Series) -> pd.Series:
        table = token_bytes(shared.value)
        return pd.Series([None if a is None else b"".join(map(table.__getitem__, a.tolist())) for a in arrays], dtype=object)

    return decode(ids)


def _broadcast(vocabulary: bytes):
    """Vocabularies have a fixed size of about a megabyte."""
    bound_batches()
    return SparkSession.active().sparkContext.broadcast(vocabulary)


def pretoken_ends(text: str, limit: int) -> list[int]:
    """Ends of the pre-tokens of ``text`` up to ``limit``, without the last one, which more text could change."""
    spelled = SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
    ends = []
    for match in regex.finditer(spelled, text):
        if match.end() >= len(text) or match.end() > limit:
            break
        ends.append(match.end())
    return ends


def cut_points(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Add ``cuts`` to rows of ``key`` and ``text``: where each text can be cut between pre-tokens.

    Chunks overlap by ``overlap_chars``.  If two neighbours don't agree anywhere in the overlap
    (a single word longer than that), the text isn't cut from there on, so its tokens stay right.
    """
    @F.pandas_udf("head array<int>, tail array<int>")
    def boundaries(chunks: pd.Series) -> pd.DataFrame:
        rows = []
        for chunk in chunks:
            ends = pretoken_ends(chunk, len(chunk))
            rows.append(([e for e in ends if e <= overlap_chars], [e - chunk_chars for e in ends if e > chunk_chars]))
        return pd.DataFrame(rows, columns=["head", "tail"])

    last = F.floor((F.length("text") - 1) / chunk_chars).cast("int")
    chunks = texts.select("key", F.explode(F.sequence(F.lit(0), last)).alias("chunk"), "text").select(
        "key", "chunk", F.expr(f"substring(text, chunk * {chunk_chars} + 1, {chunk_chars + overlap_chars})").alias("part"))
    # dealing out the chunks lets many tasks share one long text
    ends = chunks.repartition("key", "chunk").select("key", "chunk", boundaries("part").alias("ends"))
    before = F.lag("ends.tail").over(Window.partitionBy("key").orderBy("chunk"))
    meets = ends.select("key", "chunk", F.array_min(F.array_intersect(before, "ends.head")).alias("at")).where("chunk > 0")
    order = F.array_sort(F.collect_list(F.struct("chunk", F.coalesce("at", F.lit(-1)).alias("at"))))
    cuts = meets.groupBy("key").agg(order.alias("met"))
    # everything before the first chunk that didn't meet its neighbour
    gap = F.array_min(F.transform(F.filter("met", lambda m: m["at"] < 0), lambda m: m["chunk"]))
    usable = F.filter("met", lambda m: gap.isNull() | (m["chunk"] < gap))
    return cuts.select("key", F.transform(usable, lambda m: m["chunk"] * chunk_chars + m["at"]).alias("cuts"))


def encode_texts(documents: DataFrame, vocabulary: bytes, chunk_chars: int = 1 << 16, overlap_chars: int = 1 << 11) -> DataFrame:
    """Replace ``text`` by ``ids``, the token ids of the whole text as one sequence.

    A null or empty text has no ids.  Texts of up to ``chunk_chars`` characters are a single
    piece and stay where they are; equal longer texts are encoded once.  Other columns are kept,
    except one already named ``ids``.
    """
    others = [c for c in documents.columns if c not in ("text", "ids")]
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = documents.where(~is_long).select(*others, encoded(F.col("text"), vocabulary).alias("ids"))
    long = documents.where(is_long).select(F.struct(*others, F.lit(0).alias("_")).alias("row"), F.sha2("text", 256).alias("key"), "text")
    texts = long.select("key", "text").dropDuplicates(["key"])
    cuts = cut_points(texts, chunk_chars, overlap_chars)
    bounds = F.concat(F.array(F.lit(0)), F.coalesce("cuts", F.array().cast("array<int>")), F.array(F.length("text")))
    pieces = texts.join(cuts, "key", "left").select("key", "text", bounds.alias("bounds")).select(
        "key", "text", F.posexplode(F.expr("transform(slice(bounds, 1, size(bounds) - 1), (b, i) -> struct(b, bounds[i + 1] as e))")))
    spread = pieces.select("key", "pos", F.expr("substring(text, col.b + 1, col.e - col.b)").alias("piece")).repartition("key", "pos")
    ids = spread.select("key", "pos", encoded(F.col("piece"), vocabulary).alias("ids"))
    joined = ids.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("pos", "ids"))).alias("parts"))
    whole = long.drop("text").join(joined, "key").select(
        *(F.col("row")[c].alias(c) for c in others), F.flatten(F.col("parts.ids")).alias("ids"))
    return short.unionByName(whole)
