"""Personal data in texts: exact patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Other strings that might
be personal data (loosely written numbers, broken addresses, repeats of a found user name) are
the open nodes of a conditional random field over the document's mentions:

* a node potential says how often mentions of that shape, after that word, are personal data,
* a chain potential ties neighbouring mentions,
* a skip potential ties mentions with the same digits or user name, however far apart.

Loopy message passing spreads the labels of the found mentions to the open ones, so that one
entity gets one label throughout a document.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .batches import bound_batches

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
# Where nothing else is known, a mention is most likely nothing personal.
NOTHING_PERSONAL = np.array([0.8] + [0.2 / len(KINDS)] * len(KINDS))
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats keep the search linear in long runs of digits; they match what greedy ones would.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+(?![0-9A-Za-z])")
# starts only where a word starts, so that long words are read once
HANDLE = re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]+")
ANY = re.compile(r"[0-9@]")
LAST_WORD = re.compile(r"([^\W\d_]+)[\W\d_]*$")


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every pattern match: by kind, then start; code points, end exclusive.

    Matches of one kind are leftmost and don't overlap.  One that fails its check (parts of an
    IP address over 255, digits or check sum of a card, digits of a phone number) is dropped whole.
    """
    found, end = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m.group())) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def open_mentions(text: str, found: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Spans that the patterns left open: loose numbers, broken addresses, repeats of found user names."""
    spans = [m.span() for pattern in (NUMBER, HANDLE) for m in pattern.finditer(text)]
    names = {text[s:e].partition("@")[0] for kind, s, e in found if kind == "email"}
    # a plain word isn't telling enough to be looked for again
    if names := sorted(n for n in names if len(n) >= 5 and not n.isalpha()):
        repeats = re.compile(r"(?<![\w@.])(?:" + "|".join(map(re.escape, names)) + r")(?![\w@]|\.\w)")
        spans += [m.span() for m in repeats.finditer(text)]
    taken = sorted((s, e) for _, s, e in found)
    kept, at, end = [], 0, -1
    for s, e in sorted(set(spans)):
        while at < len(taken) and taken[at][1] <= s:
            at += 1
        if s >= end and not (at < len(taken) and taken[at][0] < e):
            kept.append((s, e))
            end = e
    return kept


def shape(mention: str) -> str:
    """What a mention looks like, without the signs that the patterns themselves rely on."""
    if "@" in mention:
        return "address"
    digits = _digits(mention)
    if sum(map(str.isalpha, mention)):
        return "name"
    if 13 <= len(digits) <= 19:
        return f"long number, check sum {'right' if passes_luhn(digits) else 'wrong'}"
    groups = re.findall("[0-9]+", mention)
    if mention.count(".") == 3 and len(groups) == 4:
        return f"four parts, {'right' if all(len(g) <= 3 and int(g) <= 255 for g in groups) else 'wrong'}"
    # a country code in front makes no difference
    return f"{'too long' if len(digits) > 15 else 'groups of'} {' '.join(str(min(len(g), 20)) for g in groups[-3:])}"


def word_before(text: str, start: int) -> str:
    """The last word in the 40 characters before a mention, in lower case; empty without one."""
    found = LAST_WORD.search(text[max(0, start - 40):start])
    return found.group(1).lower() if found else ""


def identity(mention: str) -> str:
    """Equal for mentions that may be one entity written twice: the last digits, or the user name."""
    digits = _digits(mention)
    if "@" in mention or any(map(str.isalpha, mention)):
        return mention.partition("@")[0].lower()
    return digits[-9:] if len(digits) >= 7 else mention


def mentions(text: str) -> list[tuple[int, int, int | None]]:
    """(start, end, label) of all mentions in text order; the label is None where it is open."""
    found = base_spans(text)
    nodes = [(s, e, LABELS.index(kind)) for kind, s, e in found]
    return sorted(nodes + [(s, e, None) for s, e in open_mentions(text, found)], key=lambda n: n[:2])


def _skip_links(text: str, nodes: list[tuple[int, int, int | None]]) -> list[tuple[int, int]]:
    """Each mention with the first found one of the same identity, or else with the one before it.

    That makes as many links as mentions at most, and a found label reaches every repeat directly.
    """
    keys = [identity(text[s:e]) for s, e, _ in nodes]
    first: dict[str, int] = {}
    for i, key in enumerate(keys):
        if nodes[i][2] is not None:
            first.setdefault(key, i)
    last: dict[str, int] = {}
    links = []
    for i, key in enumerate(keys):
        other = first.get(key, last.get(key, i))
        if other != i:
            links.append((other, i))
        last[key] = i
    return links


def _repeats(nodes: list[tuple[int, int, int | None]], skip: list[tuple[int, int]]) -> set[int]:
    """The open mentions that are linked to a found one."""
    return {b for a, b in skip if nodes[a][2] is not None and nodes[b][2] is None}


def estimate_labels(seen: list[tuple[str, str, int | None, int]], rounds: int = 20) -> dict:
    """Expected counts of labels by shape and by word before, from rows of shape, word, label and number.

    Labels of None are unknown and estimated by expectation-maximisation: a mention is likely what
    others of its shape after its word are.  Shapes that no pattern ever found start out, and mostly
    stay, as nothing personal.
    """
    size = len(LABELS)
    shapes = {row[0]: i for i, row in enumerate(seen)}
    words = {row[1]: i for i, row in enumerate(seen)}
    s, w = np.array([shapes[r[0]] for r in seen], dtype=int), np.array([words[r[1]] for r in seen], dtype=int)
    n = np.array([r[3] for r in seen], dtype=float)
    known = np.array([r[2] is not None for r in seen], dtype=bool)
    belief = np.array([np.eye(size)[r[2]] if r[2] is not None else NOTHING_PERSONAL for r in seen]).reshape(-1, size)
    by_shape, by_word = np.zeros((len(seen), size)), np.zeros((len(seen), size))
    found = np.zeros((len(seen), size))
    np.add.at(found, s[known], belief[known] * n[known, None])
    for _ in range(rounds):
        by_shape[:], by_word[:] = found + NOTHING_PERSONAL, 0
        np.add.at(by_word, w, belief * n[:, None])
        # only what was found can make a shape personal; open mentions can speak against it
        np.add.at(by_shape[:, 0], s[~known], (belief[:, 0] * n)[~known])
        own = by_shape[s] / by_shape[s].sum(1, keepdims=True) * word_weights(by_word[w], by_word.sum(0))
        belief[~known] = (own / own.sum(1, keepdims=True))[~known]
    return ({("node", name, label): float(by_shape[i, label]) for name, i in shapes.items() for label in range(size)}
            | {("before", name, label): float(by_word[i, label]) for name, i in words.items() for label in range(size)})


def word_weights(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How much more often a word stands before each label than before all mentions; near 1 for rare words."""
    share = (totals + 1) / (totals + 1).sum()
    return (counts + 5 * share) / (counts.sum(-1, keepdims=True) + 5) / share


def train(documents: DataFrame, context_words: int = 2000) -> dict:
    """Potentials from the corpus itself, each factor fitted on its own.

    The labels are the pattern matches; those of open mentions are estimated, except for mentions
    that may repeat a found one: their links decide.  Chain and skip links count between found mentions
    only.  Counts cover all texts; the ``context_words`` most frequent words before a mention are told
    apart.  Returns smoothed counts only; an empty table gives none.
    """
    bound_batches()

    def count(batches):
        for batch in batches:
            seen: Counter = Counter()
            for text in batch["text"]:
                if text is None or not ANY.search(text):
                    continue
                nodes = mentions(text)
                skip = _skip_links(text, nodes)
                repeats = _repeats(nodes, skip)
                seen.update(("mention", shape(text[s:e]), word_before(text, s), -1 if label is None else label)
                            for i, (s, e, label) in enumerate(nodes) if i not in repeats)
                seen.update(("chain", str(a), "", b) for (_, _, a), (_, _, b) in zip(nodes, nodes[1:]) if a is not None and b is not None)
                seen.update(("skip", "", "", int(nodes[i][2] == nodes[j][2])) for i, j in skip if nodes[i][2] and nodes[j][2])
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["factor", "given", "before", "label", "n"])

    keys = ["factor", "given", "before", "label"]
    counts = materialize(documents.select("text").mapInPandas(count, "factor string, given string, before string, label int, n long")
                         .groupBy(*keys).agg(F.sum("n").alias("n")), "mentions")
    frequent = counts.groupBy("before").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "before").limit(context_words)
    known = F.col("before").isin([r["before"] for r in frequent.collect()])
    rows = counts.withColumn("before", F.when(known, F.col("before")).otherwise("")).groupBy(*keys).agg(F.sum("n").alias("n")).orderBy(*keys).collect()
    seen = [(r["given"], r["before"], None if r["label"] < 0 else r["label"], r["n"]) for r in rows if r["factor"] == "mention"]
    return estimate_labels(seen) | {(r["factor"], r["given"], r["label"]): r["n"] for r in rows if r["factor"] != "mention"}


class SkipChain:
    """Potentials of the field and inference by loopy message passing."""

    def __init__(self, counts: dict):
        size = len(LABELS)
        own: dict[str, dict[str, np.ndarray]] = {"node": {}, "before": {}}
        for (factor, given, label), n in counts.items():
            if factor in own:
                own[factor].setdefault(given, np.zeros(size))[label] += n
        self.shapes = {k: v / v.sum() for k, v in own["node"].items()}
        totals = sum(own["before"].values(), np.zeros(size))
        self.words = {k: word_weights(v, totals) for k, v in own["before"].items()}
        chain = np.array([[counts.get(("chain", str(a), b), 0) + 1.0 for b in range(size)] for a in range(size)])
        # pointwise dependence, damped: a neighbour alone shouldn't settle a label
        self.chain = np.sqrt(chain * chain.sum() / chain.sum(1, keepdims=True) / chain.sum(0, keepdims=True))
        # what is nothing personal says nothing about its neighbours
        self.chain[0, :] = self.chain[:, 0] = 1
        agree, differ = counts.get(("skip", "", 1), 0) + 19.0, counts.get(("skip", "", 0), 0) + 1.0
        self.skip = np.where(np.eye(size, dtype=bool), agree / (agree + differ), differ / (agree + differ) / (size - 1))

    def marginals(self, text: str, nodes: list[tuple[int, int, int | None]], rounds: int = 12) -> np.ndarray:
        """Label probabilities of each mention after ``rounds`` of messages over chain and skip links.

        How often a shape is personal data says nothing about a repeat of a found mention, so only
        its links speak for it.
        """
        size = len(LABELS)
        own = np.array([np.eye(size)[label] if label is not None else
                        self.shapes.get(shape(text[s:e]), NOTHING_PERSONAL) * self.words.get(word_before(text, s), 1)
                        for s, e, label in nodes])
        chain, skip = [(i, i + 1) for i in range(len(nodes) - 1)], _skip_links(text, nodes)
        own[list(_repeats(nodes, skip))] = 1 / size
        # minus infinity keeps a found label, however many messages speak against it
        with np.errstate(divide="ignore"):
            own = np.log(own)
        links = np.array(chain + skip, dtype=np.int64).reshape(-1, 2)
        tables = np.concatenate([np.broadcast_to(self.chain, (len(chain), size, size)),
                                 np.broadcast_to(self.skip, (len(skip), size, size))])
        # messages run along each link and back
        source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        sent = np.full((len(source), size), 1 / size)

        def beliefs() -> np.ndarray:
            total = own.copy()
            np.add.at(total, target, np.log(sent + 1e-12))
            return total

        for _ in range(rounds):
            without = beliefs()[source] - np.log(sent[back] + 1e-12)
            without = np.exp(without - without.max(1, keepdims=True))
            sent = np.einsum("ma,mab->mb", without, tables)
            sent /= sent.sum(1, keepdims=True)
        total = beliefs()
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)

    def added_spans(self, text: str, nodes: list[tuple[int, int, int | None]], threshold: float) -> list[tuple[str, int, int]]:
        """Open mentions that are personal data with at least the given probability."""
        found = []
        for (s, e, label), p in zip(nodes, self.marginals(text, nodes)):
            if label is None and (best := int(p.argmax())) and p[best] >= threshold:
                found.append((LABELS[best], s, e))
        return found


def personal_data(text: Column, counts: dict, threshold: float = 0.9) -> Column:
    """All spans of personal data in a text, by kind in the order of ``KINDS``, then by start.

    Each has ``kind``, ``start``, ``end`` (code points, end exclusive) and ``base``: whether a
    pattern found it; the others were added by the field trained as ``counts``.  Null and empty
    texts have none.
    """
    field = SkipChain(counts)

    def spans(value: str | None) -> list[dict]:
        if not value or not ANY.search(value):
            return []
        nodes = mentions(value)
        found = [(LABELS[label], s, e, True) for s, e, label in nodes if label is not None]
        if len(found) < len(nodes):
            found += [(*span, False) for span in field.added_spans(value, nodes, threshold)]
        found.sort(key=lambda f: (KINDS.index(f[0]), f[1]))
        return [dict(zip(("kind", "start", "end", "base"), f)) for f in found]

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(spans, na_action=None)

    return find(text)


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for value, own in zip(texts, found):
            if own is not None and len(own):
                parts, end = [], 0
                for span in sorted(own, key=lambda s: (s["start"], -s["end"])):
                    if span["start"] >= end:
                        parts += [value[end:span["start"]], f"<{span['kind']}>"]
                    end = max(end, span["end"])
                value = "".join([*parts, value[end:]])
            out.append(value)
        return pd.Series(out, dtype=object)

    return F.when(F.size(spans) > 0, mask(text, spans)).otherwise(text)
