"""Corpus operators against brute force, round trips and held-out texts, on small rows that include odd ones."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from propsync.llm import (
    ann,
    byte_bpe,
    embedding_dedup,
    host_reputation,
    language_id,
    mixing,
    ngram_lm,
    personal_data,
    simhash,
    toxicity,
)
from propsync.functions.components import connected_components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Invented sentences for the tests.
ENGLISH = "the weather in the north of the island was colder than the people who lived there had thought it would be"
GERMAN = "das wetter im norden der insel war kälter als die leute die dort wohnten es sich vorher gedacht hatten"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, f"s{i % 3}" if i % 7 else None, 0) for i, t in enumerate(texts)], DOCUMENTS)


def sentences(seed, words, count, length=60):
    pick = random.Random(seed)
    return [" ".join(pick.choices(words.split(), k=length)) for _ in range(count)]


def test_components(spark):
    links = [(5, 3), (3, 9), (9, 5), (1, 1), (20, 21), (21, 22), (22, 23), (None, 4)] + [(100, i) for i in range(101, 160)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {5: 3, 9: 3, 21: 20, 22: 20, 23: 20} | dict.fromkeys(range(101, 160), 100)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_follows_its_definition():
    for text in ("", "  ", "One", "one two THREE", "a b c d", "Ä b\tc d e a b c d"):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
        assert simhash.fingerprint_of(text.encode(), 4) % (1 << 64) == want
    assert simhash.fingerprint_of(None, 4) == 0


@pytest.mark.parametrize("max_bits", [0, 3, 4])
def test_close_pairs_equal_brute_force(spark, max_bits):
    pick = random.Random(3)
    values = {0, -1}
    for _ in range(30):
        base = pick.getrandbits(64)
        values |= {(base ^ sum(1 << b for b in pick.sample(range(64), k)) ^ (1 << 63)) - (1 << 63) for k in range(7)}
    values = sorted(values)
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) % (1 << 64)).bit_count() <= max_bits}
    got = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "f long"), max_bits)
    assert {(r.a, r.b) for r in got.collect()} == want


def test_one_document_of_each_group_stays(spark):
    text = sentences(1, ENGLISH, 1)[0]
    rows = documents(spark, [text, text, None, "", "another thing entirely that nobody wrote before"]).union(documents(spark, [text]))
    kept = simhash.one_per_group(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]
    assert simhash.one_per_group(rows.limit(0)).count() == 0


def test_language_of_held_out_texts(spark):
    labelled = spark.createDataFrame([(t, lang) for lang, words in (("en", ENGLISH), ("de", GERMAN)) for t in sentences(2, words, 40)]
                                     + [(None, "en"), ("text", None)], "text string, lang string")
    dictionaries = language_id.language_dictionaries(labelled)
    assert set(dictionaries) == {"de", "en"}
    held_out = [(t, "en") for t in sentences(9, ENGLISH, 10)] + [(t.upper(), "de") for t in sentences(9, GERMAN, 10)]
    rows = spark.createDataFrame([*held_out, (None, "und"), ("", "und"), ("12 !", "und"), (held_out[0][0] * 300, "en")], "text string, want string")
    for r in rows.select("want", language_id.identify(F.col("text"), dictionaries).alias("found")).collect():
        assert r.found.lang == r.want and 0 <= r.found.score <= 1 and r.found.accepted == (r.want != "und")
    assert rows.select(language_id.identify(F.col("text"), {}).alias("f")).where("f.lang <> 'und'").count() == 0


def test_texts_in_an_unlearned_language_are_rejected(spark):
    # invented words
    italian = "il tempo nel nord della isola era più freddo di quanto la gente che ci viveva avesse pensato prima"
    labelled = spark.createDataFrame([(t, lang) for lang, words in (("en", ENGLISH), ("de", GERMAN)) for t in sentences(2, words, 400)], "text string, lang string")
    dictionaries = language_id.language_dictionaries(labelled)
    margins = language_id.usual_margins(labelled, dictionaries)
    letters = [" ".join("".join(random.Random(f"{i} {j}").choices("abcdefghijklmnopqrstuvwxyz", k=6)) for j in range(60)) for i in range(100)]
    texts = [(t, "none") for t in sentences(5, italian, 100) + letters] + [(t, "en") for t in sentences(5, ENGLISH, 100)] + [(t, "de") for t in sentences(5, GERMAN, 100)]
    found = spark.createDataFrame(texts, "text string, want string").select("want", language_id.identify(F.col("text"), dictionaries, margins).alias("f"))
    accepted = {r.want: r.n for r in found.groupBy("want").agg(F.sum(F.col("f.accepted").cast("int")).alias("n")).collect()}
    assert accepted["none"] <= 4 and accepted["en"] >= 96 and accepted["de"] >= 96


def test_few_labelled_texts_are_enough_to_reject(spark):
    # invented words; one language has far fewer texts than the share of rejections needs
    italian = "il tempo nel nord della isola era più freddo di quanto la gente che ci viveva avesse pensato prima"
    labelled = spark.createDataFrame([(t, lang) for lang, words, n in (("en", ENGLISH, 250), ("de", GERMAN, 80)) for t in sentences(2, words, n)], "text string, lang string")
    dictionaries = language_id.language_dictionaries(labelled)
    margins = language_id.usual_margins(labelled, dictionaries)
    assert set(margins) == {"de", "en"}
    texts = [(t, "none") for t in sentences(5, italian, 100)] + [(t, "de") for t in sentences(5, GERMAN, 100)]
    found = spark.createDataFrame(texts, "text string, want string").select("want", language_id.identify(F.col("text"), dictionaries, margins).alias("f"))
    accepted = {r.want: r.n for r in found.groupBy("want").agg(F.sum(F.col("f.accepted").cast("int")).alias("n")).collect()}
    assert accepted["none"] <= 5 and accepted["de"] >= 95


def test_copies_do_not_hide_a_language(spark):
    texts = [(GERMAN, "de")] * 3000 + [(t, "de") for t in sentences(3, GERMAN, 20)] + [(t, "en") for t in sentences(3, ENGLISH, 5)]
    dictionaries = language_id.language_dictionaries(spark.createDataFrame(texts, "text string, lang string"))
    assert dictionaries["de"].count(b"\n") == 20 and dictionaries["en"].count(b"\n") == 4


# Invented addresses and numbers.
PERSONAL = ["write to a.b@mail.example.com. or a@b.c@d.e now", "1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8", "4539 1488 0343 6467 and 4539 1488 0343 6468",
            "call +1 (456) 555-2186 or +12", "x@y @example.com ä@b.de", "+((((( 12345678901234567890 ", "1" * 5000 + "." * 50, "@" * 300, ""]


def test_base_spans_equal_plain_patterns():
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    pick = random.Random(4)
    for text in PERSONAL + ["".join(pick.choices("0123456789.. -+@a()b", k=60)) for _ in range(3000)]:
        want = [(kind, *m.span()) for kind, (pattern, ok) in rules.items() for m in re.finditer(pattern, text) if ok(m.group())]
        assert personal_data.base_spans(text) == want, text


def test_repeated_entities_get_one_label(spark):
    found = "reach me at +1 (456) 555-2186 any time"
    rows = documents(spark, [found, found + " or 1 (456) 555-2186 at night", "nothing here in 2024", None, *PERSONAL])
    counts = personal_data.train(rows.union(documents(spark, [found] * 40)))
    spans = rows.select("text", "doc_id", personal_data.personal_data(F.col("text"), counts).alias("spans"))
    by_id = {r.doc_id: r for r in spans.collect()}
    assert [(s.kind, s.base) for s in by_id[1].spans] == [("phone", True), ("phone", False)]
    assert by_id[2].spans == by_id[3].spans == []
    masked = {r.doc_id: r.m for r in spans.select("doc_id", personal_data.masked(F.col("text"), F.col("spans")).alias("m")).collect()}
    assert masked[0] == "reach me at <phone> any time" and masked[2] == "nothing here in 2024" and masked[3] is None


def test_lone_loose_numbers_are_judged_by_shape_and_word(spark):
    # made-up numbers; no pattern finds those without a plus sign
    pick = random.Random(12)
    number = lambda: (pick.randint(200, 999), pick.randint(200, 999), pick.randint(1000, 9999))
    texts = ["call me on +1 ({}) {}-{} today".format(*number()) for _ in range(200)]
    texts += ["your order {}{}{} left".format(*number()) for _ in range(200)]
    counts = personal_data.train(documents(spark, texts))
    rows = documents(spark, ["call me on 456-555-2186", "your order 4565552186 left", "your order 456-555-2187 left", "call me on 456555218612345678901"])
    found = {r.doc_id: [(s.kind, s.start, s.base) for s in r.spans] for r in rows.select("doc_id", personal_data.personal_data(F.col("text"), counts).alias("spans")).collect()}
    assert found == {0: [("phone", 11, False)], 1: [], 2: [], 3: []}
    assert personal_data.train(documents(spark, texts).limit(0)) == {}


def test_long_broken_addresses_are_whole_mentions():
    # made-up addresses without a valid domain
    for name in ("a", "é" * 64, "first.last-" * 20, "x" * 1_000_000):
        assert personal_data.open_mentions(f"to {name}@host now", []) == [(3, 8 + len(name))]
    assert personal_data.open_mentions("@b@c@d @ e@ " + "y" * 1_000_000, []) == [(1, 4)]


def test_frequent_repeats_in_another_spelling_are_found(spark):
    # made-up numbers and addresses; no pattern finds the second spelling or anything of its shape
    pick = random.Random(10)
    texts = []
    for i in range(300):
        a, b, c = pick.randint(200, 999), pick.randint(200, 999), pick.randint(1000, 9999)
        texts.append(f"call +1 ({a}) {b}-{c} or " + f"{a}-{b}-{c}, " * (1 + i % 30) + f"order {pick.randint(10 ** 9, 10 ** 10 - 1)}")
        texts.append(f"write to user_{i}@mail.example.com, known as user_{i} here")
    rows = documents(spark, texts)
    spans = personal_data.personal_data(F.col("text"), personal_data.train(rows))
    for r in rows.select("doc_id", spans.alias("spans")).collect():
        repeats = 1 if r.doc_id % 2 else 1 + r.doc_id // 2 % 30
        assert [(s.kind, s.base) for s in r.spans] == [("email" if r.doc_id % 2 else "phone", i == 0) for i in range(1 + repeats)]


def test_mix_meets_its_targets(spark):
    pick = random.Random(5)
    rows = [(i, pick.choice(["a", "a", "a", "b", "c", None]), pick.randint(0, 60)) for i in range(2000)] + [(7, "a", 5)] * 3
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(table).collect()
    assert len(mixed) == len(rows) and sorted(mixed, key=str) == sorted(mixing.mix(table).collect(), key=str)
    sizes, weights = {}, dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    targets, free = {}, set(sizes)
    while free:
        left, shares = sum(sizes.values()) - sum(targets.values()), sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / shares > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] for s in over} if over else {s: left * weights[s] / shares for s in free}
        free = free - over if over else set()
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert own[0].target == pytest.approx(target) and all(r.copies <= 3 for r in own)
        assert abs(sum(r.copies * r["size"] for r in own) - target) <= 60
    assert mixing.mix(table.limit(0)).count() == 0
    names = ["share", "whole", "rest", "liking", "last", "before", "target"]
    extra = mixing.mix(table.select("*", *(F.lit(i).alias(n) for i, n in enumerate(names))))
    assert sorted(extra.drop(*names[:-1]).select(mixing.mix(table).columns).collect(), key=str) == sorted(mixed, key=str)


def test_encoding_equals_the_library_and_round_trips(spark):
    vocabulary = byte_bpe.read_vocabulary()
    own = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe._ranks(vocabulary), special_tokens={})
    pick = random.Random(6)
    texts = ["", None, "Hello  world's\n\n end ", "a" * 900, " " * 700, "x" * 300 + " word" * 100, "<|endoftext|>",
             *("".join(pick.choices("ab 'ß1!\n\t😀", weights=[9, 9, 9, 1, 1, 3, 1, 2, 1, 1], k=pick.randint(50, 800))) for _ in range(60))]
    rows = documents(spark, texts + texts[-3:])
    encoded = byte_bpe.encode_texts(rows, vocabulary, chunk_chars=100, overlap_chars=20)
    assert encoded.count() == len(texts) + 3
    for r in encoded.select("doc_id", "ids", byte_bpe.decoded(F.col("ids"), vocabulary).alias("back")).collect():
        text = (texts + texts[-3:])[r.doc_id] or ""
        assert r.ids == own.encode_ordinary(text) and bytes(r.back) == text.encode()


def test_long_white_space_is_encoded_like_short():
    vocabulary = byte_bpe.read_vocabulary()
    own = byte_bpe.encoding(vocabulary)
    for text in (" " * 150_000, "a's" + " \n" * 60_000 + "b" + "\t" * 120_000 + "!", "\u2003" * 100_001 + "x  y"):
        assert byte_bpe.token_ids(text, vocabulary).tolist() == own.encode_ordinary(text)
    ids = byte_bpe.token_ids("x" + " " * 2_000_000 + "y", vocabulary)
    table = byte_bpe.token_bytes(vocabulary)
    assert b"".join(table[i] for i in ids) == b"x" + b" " * 2_000_000 + b"y"


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(7)
    # made-up insults
    rude = ["blargh", "snorkface", "grumblewit"]
    texts = [(t + " " + pick.choice(rude) * i, i) for i in (0, 1) for t in sentences(7 + i, ENGLISH, 60)]
    model = toxicity.train(spark.createDataFrame([*texts, (None, 1), ("x", None)], "text string, toxic int"))
    fresh = [(t, 0) for t in sentences(20, ENGLISH, 10)] + [(t + " Snorkface!", 1) for t in sentences(21, ENGLISH, 10)] + [(None, 0), ("", 0)]
    rows = spark.createDataFrame(fresh, "text string, toxic int").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.5) == r.toxic and 0 <= r.score <= 1 for r in rows)
    assert toxicity.train(spark.createDataFrame([], "text string, toxic int"))[0] == {}


def test_toxicity_learns_from_votes_not_from_given_labels(spark):
    # made-up insults; one rude text in ten was labelled clean by mistake
    pick = random.Random(8)
    rude = ["blargh", "snorkface", "grumblewit", "dorkle"]
    texts = [(t, 0) for t in sentences(30, ENGLISH, 200)] + [(t + " " + " ".join(pick.sample(rude, 3)), int(i % 10 > 0)) for i, t in enumerate(sentences(31, ENGLISH, 60))]
    model = toxicity.train(spark.createDataFrame(texts, "text string, toxic int"))
    scores = spark.createDataFrame(texts, "text string, toxic int").select("text", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.5) == any(w in r.text for w in rude) for r in scores)


def test_labelled_sample_is_bounded(spark):
    rows = documents(spark, [f"text {i}" for i in range(400)] + [None])
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 500, 2)] + [(None, 1)], "doc_id long, toxic int")
    every = toxicity.labelled_sample(rows, labels, 1000)
    assert {r.doc_id for r in every.collect()} == set(range(0, 401, 2))
    assert 0 < toxicity.labelled_sample(rows, labels, 50).count() < 100
    assert toxicity.labelled_sample(rows, labels.limit(0)).count() == 0
    assert toxicity.labelled_sample(rows.withColumn("toxic", F.lit(None)), labels, 1000).agg(F.sum("toxic")).first()[0] == 0


def test_language_model_counts_and_prefers_known_order(spark):
    texts = [ENGLISH] * 30 + sentences(8, ENGLISH, 20) + [None, "", " ".join(reversed(ENGLISH.split())), ENGLISH.upper(), "unseen"]
    learn = 50
    rows = {r.doc_id: r for r in ngram_lm.score_texts(documents(spark, texts), F.col("doc_id") < learn, block_chars=500).collect()}
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = {}
    for t in tokens[:learn]:
        for word in t:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert rows[i].base_score == pytest.approx(base)
    assert rows[53].score > rows[52].score and rows[53].score > rows[53].base_score
    assert ngram_lm.score_texts(documents(spark, texts).limit(0), F.lit(True)).count() == 0


def test_language_model_scores_equal_plain_sums(spark, monkeypatch):
    """Scores under the learned weights, counted anew word by word."""
    learned, learn_weights = [], ngram_lm.learn_weights
    monkeypatch.setattr(ngram_lm, "learn_weights", lambda *args: learned.append(learn_weights(*args)) or learned[-1])
    texts = sentences(3, ENGLISH, 40, 12) + ["", None, "wholly unseen", ENGLISH + " " + ENGLISH]
    rows = {r.doc_id: r.score for r in ngram_lm.score_texts(documents(spark, texts), F.col("doc_id") < 30, block_chars=400).collect()}
    tokens = [(t or "").lower().split() + [None] for t in texts]
    pairs = [list(zip([None, *own], own)) for own in tokens]
    words, after = Counter(w for own in tokens[:30] for w in own), Counter(p for own in pairs[:30] for p in own)
    total = sum(words.values())
    for i, own in enumerate(pairs):
        want = 0
        for before, word in own:
            a, b, c = learned[0][int(np.log2(words[before] + 1))]
            want += np.log10(a * after[before, word] / max(words[before], 1) + b * words[word] / total + c / (len(words) + 1))
        assert rows[i] == pytest.approx(want)


def test_mixture_weights_rest_on_all_training_texts(spark, monkeypatch):
    profiles, learn_weights = [], ngram_lm.learn_weights
    monkeypatch.setattr(ngram_lm, "learn_weights", lambda profile, uniform: profiles.append(profile) or learn_weights(profile, uniform))
    scored = ngram_lm.score_texts(documents(spark, sentences(8, ENGLISH, 60)), F.col("doc_id") < 50, block_chars=500)
    assert sum(row[3] for row in profiles[0]) == scored.first().train_tokens == 50 * 61


def test_hosts_rules_and_reputations(spark):
    pages = ([(f"http://bad.example.com/{i}", 1) for i in range(60)] + [(f"https://Good.example.com/{i}?x#y", 0) for i in range(200)]
             + [("http://a.net/x", None), ("http://a.example.net/en/1", 1), ("no address", None), (None, 0), ("http://new.example.org", None)])
    judged = host_reputation.judge(spark.createDataFrame(pages, "url string, bad int"), ("example.net/en/",), ("net/",)).collect()
    assert len(judged) == len(pages)
    by_url = {r.url: r for r in judged}
    assert by_url["http://bad.example.com/1"].verdict == "block" and by_url["http://bad.example.com/1"].rule is None
    assert (by_url["https://Good.example.com/1?x#y"].host, by_url["https://Good.example.com/1?x#y"].path) == ("good.example.com", "/1")
    assert by_url["https://Good.example.com/1?x#y"].verdict == "allow"
    assert [by_url[u].rule for u in ("http://a.net/x", "http://a.example.net/en/1")] == ["net/", "example.net/en/"]
    assert by_url["no address"].host == by_url[None].path == "" and by_url[None].verdict == "allow"


def vectors(spark, count, seed=9):
    pick = np.random.default_rng(seed)
    base = pick.standard_normal((count // 4, 16))
    rows = np.concatenate([base, base + 0.05 * pick.standard_normal(base.shape), pick.standard_normal((count - 2 * len(base), 16))])
    rows = [(i, v.tolist(), int(i % len(base) % 3)) for i, v in enumerate(rows)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, rows[0][1], None), (1004, rows[0][1], rows[0][2]), (1005, [1.0], 1)]
    return rows + odd, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")


def usable(rows):
    kept = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows if v and len(v) == 16 and np.isfinite(v).all() and any(v)]
    return kept


def test_personal_data_is_counted_in_all_texts(spark):
    # made up for the test
    texts = spark.range(25_000).select(F.format_string("m%d@mail.example 10.0.0.1", "id").alias("text"))
    counts = personal_data.train(texts)
    assert counts["chain", str(personal_data.LABELS.index("email")), personal_data.LABELS.index("ip")] == 25_000


def test_vector_links_equal_brute_force(spark):
    rows, table = vectors(spark, 200)
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(table, window=16).collect()}
    assert len(got) == len(rows)
    links = {i: set() for i, _, _ in rows}
    for i, a, own in usable(rows):
        for j, b, other in usable(rows):
            if i != j and own is not None and own == other and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i].add(j)
    assert {i: r.n_links for i, r in got.items()} == {i: len(found) for i, found in links.items()}
    assert all(r.component_id <= i and r.kept == (r.component_id == i) for i, r in got.items())
    assert got[1004].component_id == 0 and got[1003].component_id == 1003


def test_vector_links_in_a_common_direction(spark):
    pick = np.random.default_rng(11)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    # unit vectors with a mean cosine of 0.8; the last 300 have a cosine of 0.981 to the first ones
    base = unit(2 * np.eye(64)[0] + unit(pick.standard_normal((2700, 64)) * (np.arange(64) > 0)))
    aside = pick.standard_normal((300, 64))
    aside = unit(aside - (aside * base[:300]).sum(1, keepdims=True) * base[:300])
    points = np.concatenate([base, 0.981 * base[:300] + (1 - 0.981 ** 2) ** 0.5 * aside])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(points)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(table, window=16).collect()}
    want = (points @ points.T >= 0.98).sum(1) - 1
    assert want.sum() >= 600 and sum(got.values()) >= 0.995 * want.sum()
    assert all(n <= want[i] for i, n in got.items())


def test_every_link_is_found_beside_a_crowd(spark):
    pick = np.random.default_rng(13)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    # a crowd of near copies; 40 of them have one more neighbour each, too far from the rest of the crowd
    crowd = unit(np.eye(64)[0] + 0.002 * pick.standard_normal((400, 64)))
    turned = lambda angle: np.cos(angle) * np.eye(64)[0] + np.sin(angle) * np.eye(64)[1:41]
    points = np.concatenate([unit(pick.standard_normal((400, 64))), crowd, turned(0.05), turned(0.05 + np.arccos(0.981))])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(points)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(table, window=16).collect()}
    assert got == {i: (0, i) if i < 400 else (439 + (i >= 800), 400) if i < 840 else (1, 400) for i in range(880)}


def test_vectors_of_each_length_are_linked(spark):
    pick = np.random.default_rng(12)
    rows = [v.tolist() for length, n in ((8, 60), (5, 40)) for v in pick.standard_normal((n, length))]
    # the last one equals the first but for a zero at its end
    rows = [(i, v, 1) for i, v in enumerate(rows + rows + [rows[0] + [0.0]])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(table, window=16).collect()}
    near = lambda a, b: len(a) == len(b) and np.dot(a, b) >= 0.98 * np.linalg.norm(a) * np.linalg.norm(b)
    assert got == {i: (sum(near(v, w) for _, w, _ in rows) - 1, min(j for j, w, _ in rows if near(v, w))) for i, v, _ in rows}


def test_neighbours_recall(spark):
    rows, table = vectors(spark, 400)
    found = ann.nearest(table.where("vec_id % 20 = 0"), table, k=10, block_rows=100).collect()
    kept, hits, total = usable(rows), 0, 0
    for query, vector, _ in kept:
        if query % 20 == 0:
            near = sorted(((-(vector @ v), i) for i, v, _ in kept if i != query))[:10]
            own = [(r.rank, r.vec_id, r.score) for r in found if r.query_id == query]
            assert sorted(r[0] for r in own) == list(range(1, 11))
            hits, total = hits + len({i for _, i in near} & {r[1] for r in own}), total + 10
    assert hits / total >= 0.9
    assert ann.nearest(table.limit(0), table.limit(0)).count() == 0


def test_pipeline_on_a_small_folder(spark, tmp_path):
    import corpus_pipeline

    texts = sentences(1, ENGLISH, 30) + sentences(2, GERMAN, 30)
    rows = documents(spark, texts + texts[:5] + [None, ""]).withColumn("lang", F.when(F.col("doc_id") % 65 < 30, "en").otherwise("de"))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "ids" in result.columns and 0 < result.count()
