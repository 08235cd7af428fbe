"""Language identification by compression.

A text is compressed once per language with a dictionary of raw text in that language.
The language whose dictionary gives the smallest output wins; a margin narrower than nearly all
texts of that language and length have is a rejection.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import bound_batches

UNDETERMINED = "und"


def _drawn(labelled: DataFrame, texts: int) -> DataFrame | None:
    """``lang``, ``text`` and ``draw`` of about ``texts`` distinct texts of each language, lowest draws first; None without any."""
    known = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts / max(n, 1)))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    return known.where(draw < share[F.col("lang")]).select("lang", "text", draw.alias("draw"))


def _passage(chars: int) -> Column:
    """The middle of a text."""
    return F.col("text").substr(F.greatest(F.lit(1), ((F.length("text") - chars) / 2).cast("int")), F.lit(chars))


def language_dictionaries(labelled: DataFrame, passages: int = 64, passage_chars: int = 1000) -> dict[str, bytes]:
    """Raw-content dictionaries from rows with ``text`` and ``lang``.

    The sample is bounded: at most ``passages`` passages of ``passage_chars`` characters per
    language, one from the middle of each chosen document, chosen by hash so that reruns agree.
    Copies of a text count once, so that they can't crowd out a language's other texts.  Rows
    without language or text are ignored.
    """
    drawn = _drawn(labelled, 4 * passages)
    if drawn is None:
        return {}
    chosen = drawn.select("lang", "draw", _passage(passage_chars).alias("passage")).distinct()
    first = Window.partitionBy("lang").orderBy("draw", "passage")
    rows = chosen.withColumn("place", F.row_number().over(first)).where(F.col("place") <= passages).collect()
    found: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], -r["place"])):
        found.setdefault(r["lang"], []).append(r["passage"])
    return {lang: "\n".join(texts).lower().encode() for lang, texts in found.items()}


# Short matches tell languages apart; the preset levels that find them are several times slower.
SEARCH = {"window_log": 17, "hash_log": 16, "chain_log": 16, "search_log": 2, "min_match": 4, "target_length": 0,
          "strategy": zstandard.STRATEGY_LAZY}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters(write_content_size=False, write_checksum=False, write_dict_id=False, **SEARCH)
    found = []
    for _, content in dictionaries:
        if not content:
            found.append(zstandard.ZstdCompressor(compression_params=settings))
            continue
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=settings)
        found.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=data))
    return found


def compressed_sizes(text: bytes, dictionaries: tuple[tuple[str, bytes], ...], block_bytes: int) -> list[int]:
    """Bytes that the text takes with each dictionary, block by block, so that a long text can't become its own dictionary."""
    blocks = [text[at:at + block_bytes] for at in range(0, len(text), block_bytes)]
    return [sum(len(c.compress(block)) for block in blocks) for c in _compressors(dictionaries)]


def usual_margins(labelled: DataFrame, dictionaries: dict[str, bytes], lost: float = 0.005, texts: int = 3000,
                  passage_chars: int = 1000) -> dict[str, dict[int, float]]:
    """By language and bit length of the text's size: the score that all but a share ``lost`` of rightly named texts reach.

    Learns from about ``texts`` distinct texts of each language in ``labelled`` that aren't in the
    dictionaries, which were made with the same ``passage_chars``.  A length with few texts is
    judged with the lengths next to it, and a language with few texts with the other languages.
    Where all texts together are too few to show the share, the margin shrinks with their number.
    """
    drawn = _drawn(labelled, texts)
    if drawn is None:
        return {}

    @F.pandas_udf("boolean")
    def fresh(passages: pd.Series) -> pd.Series:
        return passages.map(lambda p: not any(p.lower().encode() in known for known in dictionaries.values())).astype(bool)

    bound_batches()
    named = (drawn.distinct().where(fresh(_passage(passage_chars)))
             .select("lang", F.octet_length(F.lower("text")).alias("bytes"), identify(F.col("text"), dictionaries).alias("found")))
    right = named.where("found.lang = lang").select("lang", "bytes", "found.score").toPandas()
    if right.empty:
        return {}
    least = min(round(1 / lost), len(right))
    scores, bits = right["score"].to_numpy(), np.array([int(n).bit_length() for n in right["bytes"]])
    longest, margins = int(bits.max()), {}
    for lang in dictionaries:
        # texts of other languages come after all of its own
        other = (right["lang"] != lang).to_numpy() * (longest + 1)
        margins[lang] = {}
        for length in range(longest + 1):
            away = np.abs(bits - length) + other
            near = scores[away <= np.partition(away, least - 1)[least - 1]]
            margins[lang][length] = float(np.quantile(near, lost, method="higher")) * min(1.0, lost * len(right)) ** 0.5
    return margins


def identify(text: Column, dictionaries: dict[str, bytes], margins: dict[str, dict[int, float]] | None = None,
             min_margin: float = 0.002, block_bytes: int = 4096) -> Column:
    """Struct of ``lang``, ``score`` and ``accepted`` for a text column.

    ``score`` (0 to 1) is the share of bytes that the best dictionary saves against the
    second best.  The row is accepted if that reaches ``min_margin`` and what ``margins``, as from
    ``usual_margins``, say of the language and the text's length.  With one learned language the
    second best is no dictionary at all.  A text that is null or has no letter is ``und``
    with score 0, never accepted, as is every text if nothing was learned.  Ties go to the
    language that sorts first, with score 0.
    """
    bound_batches()
    models = tuple(sorted(dictionaries.items()))
    usual = margins or {}
    rivals = models if len(models) != 1 else (*models, (UNDETERMINED, b""))

    def margin(lang: str, size: int) -> float:
        known = usual.get(lang)
        return max(min_margin, known[min(size.bit_length(), max(known))]) if known else min_margin

    @F.pandas_udf("lang string, score double, accepted boolean")
    def smallest(texts: pd.Series) -> pd.DataFrame:
        out = []
        for data in texts:
            if data is None or not models:
                out.append((UNDETERMINED, 0.0, False))
                continue
            sizes = compressed_sizes(data, rivals, block_bytes)
            best, second = sorted(sizes)[:2]
            lang, score = rivals[sizes.index(best)][0], 1 - best / second
            out.append((lang, score, lang != UNDETERMINED and score >= margin(lang, len(data))))
        return pd.DataFrame(out, columns=["lang", "score", "accepted"])

    # case doesn't tell languages apart; a text without letters reaches the compressors as null
    return smallest(F.when(text.rlike(r"\p{L}"), F.lower(text)).cast("binary"))
