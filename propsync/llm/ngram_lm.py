"""Language-model scores by deleted interpolation of word n-grams.

The probability of a word mixes its relative frequency after the word before it, its relative
frequency overall and a uniform share.  The mixture weights depend on how often the word before
was seen and are learned by expectation-maximisation on blocks of documents whose own counts are
taken out of the corpus counts.

Counts cover the whole corpus and are never gathered in one place: documents form blocks of
bounded size, a block asks once for each n-gram that it holds, and the answers return in the
order of the question.  Each text is looked up once; weights and scores come from its stored counts.  N-grams are named by 64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .batches import bound_batches

WORDS, PAIRS = 0, 1
#: A token that no text can hold, since words have no white space.
END = np.uint64(xxhash.xxh64_intdigest(b"\n"))
#: So many that the rest of the corpus still stands for it when one block's counts are taken out.
LEAST_BLOCKS = 10


def token_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a text (A-Z in lower case, split at ASCII white space) and of its end."""
    digest = xxhash.xxh64_intdigest
    return np.array([*map(digest, (text or b"").lower().split()), END], dtype=np.uint64)


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token together with the one before it; the first one follows an end."""
    before = np.concatenate([[END], tokens[:-1]])
    mixed = (before * np.uint64(0x9E3779B97F4A7C15)) ^ tokens
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned numbers with their first bytes together, then their second ones: small ones compress well."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


class _Block:
    """The n-grams of a block of texts: its sorted distinct ones, and where each token's is among them."""

    def __init__(self, table: pa.Table):
        texts = [token_hashes(t) for t in table["text"].to_pylist()]
        self.sizes = np.array([len(t) for t in texts])
        # each text ends with an end, which is what the first word of the next one follows
        tokens = np.concatenate(texts)
        self.learn = np.repeat(table["learn"].to_numpy(), self.sizes)
        self.keys, self.place = {}, {}
        for kind, grams in ((WORDS, tokens), (PAIRS, pair_hashes(tokens))):
            self.keys[kind], self.place[kind] = np.unique(grams, return_inverse=True)

    def own_counts(self, kind: int) -> np.ndarray:
        """How often the texts to learn from hold each distinct n-gram."""
        return np.bincount(self.place[kind][self.learn], minlength=len(self.keys[kind]))

    def totals(self, answers: pa.Table) -> dict[int, np.ndarray]:
        """The corpus counts of each distinct n-gram."""
        found = {}
        for kind, keys in self.keys.items():
            own = answers.filter(pa.compute.equal(answers["kind"], kind)).sort_by("bucket")
            found[kind] = np.concatenate([unpacked(t) for t in own["totals"].to_pylist()]).astype(np.int64)
            if len(found[kind]) != len(keys):
                raise RuntimeError("the documents changed while they were scored")
        return found

    def look_up(self, totals: dict[int, np.ndarray]) -> tuple[np.ndarray, int, np.ndarray]:
        """Counts of each token, of ends, and of each token together with the one before it."""
        ends = int(totals[WORDS][np.searchsorted(self.keys[WORDS], END)])
        return totals[WORDS][self.place[WORDS]], ends, totals[PAIRS][self.place[PAIRS]]


def corpus_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block, kind and bucket the corpus counts of the block's n-grams, in the order of their hashes.

    A bucket is a range of hashes, so that buckets in order give the block's n-grams in order.
    ``types`` and ``tokens`` are the distinct and all learned n-grams of the bucket.
    """
    bits = buckets.bit_length() - 1

    def ask(table: pa.Table) -> pa.Table:
        block, rows = _Block(table), []
        for kind, keys in block.keys.items():
            counts = block.own_counts(kind)
            edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(buckets + 1))
            for bucket in np.flatnonzero(np.diff(edges)).tolist():
                part = slice(edges[bucket], edges[bucket + 1])
                steps = np.diff(keys[part], prepend=np.uint64(0))
                rows.append((table["block"][0].as_py(), kind, bucket, packed(steps), packed(counts[part])))
        return pa.table(list(zip(*rows)), schema=asked)

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(k), dtype=np.uint64) for k in table["keys"].to_pylist()]
        counts = np.concatenate([unpacked(c) for c in table["counts"].to_pylist()]).astype(np.int64)
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, place, counts)
        parts = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
        size = table.num_rows
        return pa.table([table["block"], table["kind"], table["bucket"], pa.array([packed(p) for p in parts], pa.binary()),
                         pa.array([int((total > 0).sum())] * size, pa.int64()), pa.array([int(total.sum())] * size, pa.int64())],
                        names=["block", "kind", "bucket", "totals", "types", "tokens"])

    asked = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
    questions = blocks.select("block", "text", "learn").groupBy("block").applyInArrow(
        ask, "block long, kind int, bucket int, keys binary, counts binary")
    return questions.groupBy("kind", "bucket").applyInArrow(
        answer, "block long, kind int, bucket int, totals binary, types long, tokens long")


def _levels(words: np.ndarray, ends: int, pairs: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequency bucket of each token's context, and its relative frequencies after that and overall."""
    before = np.concatenate([[ends], words[:-1]])
    return np.log2(before + 1.0).astype(np.int64), pairs / np.maximum(before, 1), words / max(tokens, 1)


def learn_weights(profile: list[tuple[int, float, float, int]], uniform: float, rounds: int = 50) -> np.ndarray:
    """Mixture weights (after the context, overall, uniform) for each frequency bucket of the context.

    ``profile`` has rows of bucket, both relative frequencies and the number of held-out tokens.
    Buckets without tokens keep the weights of the nearest lower bucket that has some.
    """
    weights = np.tile([0.0, 0.9, 0.1], (64, 1))
    known = sorted({row[0] for row in profile})
    for bucket in known:
        rows = np.array([row[1:] for row in profile if row[0] == bucket])
        parts, n = np.column_stack([rows[:, :2], np.full(len(rows), uniform)]), rows[:, 2]
        own = np.array([0.3, 0.6, 0.1])
        for _ in range(rounds):
            shares = parts * own
            shares /= shares.sum(1, keepdims=True)
            # one token for each part, so that none is ruled out
            own = n @ shares + 1
            own /= own.sum()
        weights[bucket:] = own
    return weights


def score_texts(documents: DataFrame, learn: Column, block_chars: int = 8_000_000) -> DataFrame:
    """Replace ``text`` by its scores under a model of the texts where ``learn`` is true.

    Adds ``n_tokens`` and ``n_known`` (tokens, and those seen in training), ``train_tokens``,
    ``base_score`` (additively smoothed word frequencies) and ``score`` (the interpolated model),
    both as log10 probabilities of the whole text.  A null text counts as an empty one, which has
    just its end.  If there is nothing to learn from, all tokens are unknown.  Blocks hold about
    ``block_chars`` characters, which bounds the memory of a task.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [c for c in documents.columns if c != "text" and c not in added]
    size = documents.agg(F.sum(F.length("text")).alias("chars")).first()["chars"] or 0
    count = max(LEAST_BLOCKS, math.ceil(size / block_chars))
    buckets = 1 << max(4, (2 * count - 1).bit_length())
    block = F.pmod(F.xxhash64(*others, "text"), F.lit(count)).alias("block")
    blocks = documents.select(block, F.struct(*others, F.lit(0).alias("_")).alias("row"), F.col("text").cast("binary").alias("text"),
                              F.coalesce(learn, F.lit(False)).alias("learn"))
    answers = materialize(corpus_counts(blocks, buckets), "ngrams")
    words = answers.where(F.col("kind") == WORDS).groupBy("bucket").agg(F.first("types").alias("types"), F.first("tokens").alias("tokens"))
    total = words.agg(F.sum("types").alias("types"), F.sum("tokens").alias("tokens")).first()
    types, tokens = total["types"] or 0, total["tokens"] or 0
    uniform = 1 / (types + 1)

    def look_up(_: tuple, table: pa.Table, own: pa.Table) -> pa.Table:
        block = _Block(table)
        totals = block.totals(own)
        words, ends, pairs = block.look_up(totals)
        # what the texts to learn from look like to a model that hasn't seen this block
        unseen = block.look_up({kind: total - block.own_counts(kind) for kind, total in totals.items()})
        bucket, after, overall = (level[block.learn] for level in _levels(*unseen, tokens))
        # frequencies to a quarter of a power of two, 0 for none
        steps = [np.where(f > 0, np.round(4 * np.log2(np.maximum(f, 1e-18))) - 1, 0).astype(np.int64) for f in (after, overall)]
        seen, n = np.unique(np.column_stack([bucket, *steps]), axis=0, return_counts=True)
        profile = [{"b": b, "p": p, "w": w, "n": k} for (b, p, w), k in zip(seen.tolist(), n.tolist())]
        cuts = np.cumsum(block.sizes)[:-1]
        parts = [pa.array([packed(c) for c in np.split(counts, cuts)], pa.binary()) for counts in (words, pairs)]
        profiles = pa.array([profile] + [None] * (table.num_rows - 1), pa.list_(pa.struct([(c, pa.int64()) for c in "bpwn"])))
        return pa.table([table["row"], *parts, pa.array([ends] * table.num_rows, pa.int64()), profiles], names=["row", "words", "pairs", "ends", "profile"])

    schema = T.StructType([blocks.schema["row"], *(T.StructField(c, T.BinaryType()) for c in ("words", "pairs")), T.StructField("ends", T.LongType()),
                           T.StructField("profile", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in "bpwn"])))])
    # stored, so that no text is read again once the weights are known
    looked = materialize(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(look_up, schema), "looked_up")
    seen = looked.select(F.inline("profile")).groupBy("b", "p", "w").agg(F.sum("n").alias("n")).collect()
    frequency = lambda step: 2 ** ((step + 1) / 4) if step else 0.0
    weights = learn_weights([(r["b"], frequency(r["p"]), frequency(r["w"]), r["n"]) for r in seen], uniform)

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(words: pd.Series, pairs: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for own, both, first in zip(words, pairs, ends):
            own = unpacked(own).astype(np.int64)
            bucket, after, overall = _levels(own, first, unpacked(both).astype(np.int64), tokens)
            mixed = weights[bucket]
            model = np.log10(mixed[:, 0] * after + mixed[:, 1] * overall + mixed[:, 2] * uniform).sum()
            base = np.log10((own + 0.5) / (tokens + 0.5 * (types + 1))).sum()
            rows.append((len(own), int((own > 0).sum()), float(base), float(model)))
        return pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score"])

    bound_batches()
    scored = looked.select("row", score("words", "pairs", "ends").alias("s"))
    return scored.select(*(F.col("row")[c].alias(c) for c in others), "s.n_tokens", "s.n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "s.base_score", "s.score")
