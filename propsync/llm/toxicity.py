"""Toxicity scores by weak supervision.

Many voters say whether a text looks toxic: small lexicons of words, and patterns that look for
beginnings of words, once or in several different words of a text.  A generative label model
estimates from their votes alone how accurate and how correlated they are and gives each text a
posterior label.  A linear classifier learned on these labels scores all texts.  Labels that came
with the texts only choose the entries of the lexicons.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .batches import bound_batches
from .folds import hashed_share

WORD = re.compile(r"[^\W\d_]+")
STEM = 5
REPEATED = 3


def entries(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and their beginnings.

    Beginnings are marked with ``*``, and once more with ``**`` if several different words have them.
    """
    words = set(WORD.findall((text or "").lower()))
    stems = Counter(w[:STEM] for w in words if len(w) > STEM)
    return words | {s + "*" for s in stems} | {s + "**" for s, n in stems.items() if n >= REPEATED}


def lexicon(labelled: DataFrame, size: int, min_documents: int = 3, min_ratio: float = 6.0, min_share: float = 0.35) -> list[str]:
    """Entries at least ``min_ratio`` times as frequent in toxic texts, the most telling ones first.

    Surely (at the lower end of the 95 % interval) ``min_share`` of the texts with an entry are toxic.
    """
    def count(batches):
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update(entries(text))
            yield pd.DataFrame([(e, t, n) for t, own in seen.items() for e, n in own.items()], columns=["entry", "toxic", "n"])

    counts = labelled.mapInPandas(count, "entry string, toxic int, n long").groupBy("entry").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean"))
    total = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    ratio = (toxic / ((total["toxic"] or 0) + 1)) / (clean / ((total["clean"] or 0) + 1))
    surely = F.log(toxic / clean) - 1.96 * F.sqrt(1 / toxic + 1 / clean)
    telling = counts.where((F.col("toxic") >= min_documents) & (ratio >= min_ratio) & (surely >= math.log(min_share / (1 - min_share))))
    return [r["entry"] for r in telling.orderBy((F.col("toxic") * F.log(ratio)).desc(), "entry").limit(size).collect()]


def hits(text: str | None, index: dict[str, int]) -> list[int]:
    """Numbers of the lexicon entries that the text holds."""
    return sorted(index[e] for e in index.keys() & entries(text))


def cast_votes(features: np.ndarray, index: dict[str, int], voters: int) -> np.ndarray:
    """Votes of about ``voters`` voters on rows of entry hits.

    Words, beginnings and repeated beginnings vote apart; the entries of each kind are dealt out over a
    third of the voters, so that every voter has strong ones.
    """
    own, seen = voters // 3, Counter()
    votes = np.zeros((len(features), 3 * own))
    for entry, i in index.items():
        kind = entry.count("*")
        voter = kind * own + seen[kind] % own
        seen[kind] += 1
        votes[:, voter] = np.maximum(votes[:, voter], features[:, i])
    return votes[:, votes.any(0)]


def label_model(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Posterior probability of the positive class for each row of 0/1 ``votes``.

    Expectation-maximisation of a two-class model: each voter fires with one rate on positive and
    another on negative rows.  Votes that still go together within a class are correlated; a
    voter's evidence is divided by how many voters its own excess correlation amounts to.  A voter
    at rest may just not know the text's language: beside others that fire, that counts half.
    """
    voters = votes.shape[1]
    silent = ~votes.any(1)
    belief = np.where(silent, 0.02, 0.6)
    at_rest = (1 - votes) * np.where(silent, 1.0, 0.5)[:, None]
    worth = np.ones(voters)
    for step in range(rounds):
        rates = []
        for weight in (belief, 1 - belief):
            rates.append((weight @ votes + 0.1) / (weight.sum() + 1.0))
        fires, rests = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        evidence = votes @ (worth * fires) + at_rest @ (worth * rests)
        belief = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
        if step % 5 == 4:
            left = votes - np.outer(belief, rates[0]) - np.outer(1 - belief, rates[1])
            spread = np.sqrt((left * left).mean(0)) + 1e-6
            together = np.clip((left.T @ left) / len(votes) / np.outer(spread, spread), 0, 1)
            np.fill_diagonal(together, 1)
            worth = 1 / together.sum(1)
    return belief


def linear_classifier(features: np.ndarray, labels: np.ndarray, ridge: float = 0.5, rounds: int = 15) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the intercept."""
    x = np.hstack([features, np.ones((len(features), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - penalty * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return weights


def labelled_sample(documents: DataFrame, labels: DataFrame, sample_documents: int = 20_000) -> DataFrame:
    """Rows of ``documents`` with the ``toxic`` label of about ``sample_documents`` labelled ids, chosen by hash.

    The sampled labels are stored before the join: a small table of known size, for which no text
    has to be shuffled.  ``labels`` has one row per ``doc_id``; ids without a document are ignored, as
    is a column ``toxic`` of the documents.
    """
    chosen = labels.where(hashed_share(sample_documents / max(labels.count(), 1), "doc_id"))
    return documents.drop("toxic").join(materialize(chosen.select("doc_id", "toxic"), "labels"), "doc_id")


def train(labelled: DataFrame, sample_documents: int = 20_000, lexicon_size: int = 300, voters: int = 24) -> tuple[dict[str, int], np.ndarray]:
    """Lexicon and classifier weights from rows of ``text`` and ``toxic`` (0 or 1).

    Learns from a bounded sample of about ``sample_documents`` labelled texts, chosen by hash.
    Rows without text or label are ignored.  The labels choose the lexicon and
    give the share of toxic texts; the classifier learns from the label model's posteriors.
    Without any toxic example every text scores near 0.
    """
    bound_batches()
    known = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = known.where(hashed_share(sample_documents / max(known.count(), 1), "text"))
    index = {entry: i for i, entry in enumerate(lexicon(sample, lexicon_size))}
    if not index:
        return {}, np.array([-5.0])

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([hits(t, index) for t in texts], dtype=object)

    # a few numbers for each text of the bounded sample
    rows = sample.select(found("text").alias("hits"), "toxic").collect()
    features = np.zeros((len(rows), len(index)))
    for i, row in enumerate(rows):
        features[i, row["hits"]] = 1
    prior = float(np.clip(np.mean([row["toxic"] for row in rows]), 0.01, 0.99))
    return index, linear_classifier(features, label_model(cast_votes(features, index, voters), prior))


def toxicity(text: Column, model: tuple[dict[str, int], np.ndarray]) -> Column:
    """Probability (0 to 1) that a text is toxic; texts that are null or empty hold no evidence."""
    index, weights = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        total = [weights[-1] + weights[hits(t, index)].sum() for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(total, dtype=float), -30, 30))))

    return score(text)
