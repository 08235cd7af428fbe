"""Conversation repair, centroid clustering and quality rules against brute force, on small rows that include odd ones."""

import hashlib
import heapq
import random
import re

import numpy as np
from pyspark.sql import functions as F

from propsync.llm import centroids, conversation_repair, quality_rules

TURNS = "conv_id long, turn long, role string, text string, audit string"


def cheapest(turns):
    """(cost, audit) by trying the edits of (role initial, fault) pairs in order of cost, then of the audit."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, due))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, due))
                if role == due or (role == "s" and last == ""):
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role))


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        words = text.split()
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1][-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def edited(turns, audit):
    """The turns after the edits, as ``role:text`` lines."""
    left, role, out = list(turns), "", []
    for edit in audit:
        own = None if edit == "I" else left.pop(0)
        if edit != "D":
            role = own[0] if edit == "K" else "assistant" if role.startswith("u") else "user"
            out.append(f"{role}:{own[1] if own else ''}")
    assert not left
    return out


def test_block_tables_find_the_cheapest_edits():
    pick = random.Random(1)
    for length in [*range(14)] * 100:
        symbols = "".join(pick.choices(conversation_repair.SYMBOLS, k=length))
        turns = [(s.lower(), "blank" if s == "X" else "truncated" if s.isupper() else None) for s in symbols]
        assert conversation_repair.cheapest_edits(symbols) == cheapest(turns), symbols


def test_repaired_conversations_equal_brute_force(spark):
    pick = random.Random(2)
    # made-up turns, one conversation much longer than the others
    rows = [(conv, turn, pick.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             pick.choice(["Yes.", "no", "Why? ", "", None, " \t", f"Number {pick.randint(0, 99)}!", f"and {pick.randint(0, 9)}"]), None)
            for conv in range(60) for turn in range(9000 if conv == 7 else pick.randint(1, 9)) if pick.random() < 0.9]
    table = spark.createDataFrame(rows, TURNS).repartition(7)
    plan = {r.conv_id: r for r in conversation_repair.plans(table).collect()}
    stored = conversation_repair.plans(table)
    digests = {r.conv_id: r.sha256 for r in conversation_repair.repaired_digests(table, stored).collect()}
    after = {}
    for r in conversation_repair.repaired_turns(table, stored).orderBy("conv_id", "turn").collect():
        after.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert set(plan) == {r[0] for r in rows}
    for conv, own in plan.items():
        turns = [(role or "", text or "") for c, _, role, text, _ in rows if c == conv]
        numbers = [t for c, t, *_ in rows if c == conv]
        found, initials = faults(turns), [role[:1] for role, _ in turns]
        assert (own.blank, own.duplicate, own.truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
        assert own.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert own.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        assert (own.cost, own.audit) == cheapest(list(zip(initials, found)))
        want = edited(turns, own.audit)
        assert after.get(conv, []) == want
        assert digests.get(conv) == (hashlib.sha256("\n".join(want).encode()).hexdigest() if want else None)


def test_odd_conversations(spark):
    rows = [(1, None, "user", "Hi.", None), (1, 5, "assistant", "Yes.", None), (1, 5, "assistant", "Yes.", None), (2, None, None, None, None),
            (None, 1, "user", "Hi.", None), (None, 2, "assistant", "Hi.", None)]
    table = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: (r.gaps, r.cost, r.audit) for r in conversation_repair.plans(table).collect()}
    assert found == {1: (0, 3, "KKD"), 2: (0, 3, "D"), None: (0, 0, "KK")}
    assert conversation_repair.plans(table.limit(0)).count() == 0
    assert conversation_repair.repaired_turns(table, conversation_repair.plans(table)).count() == 4


def lloyd(points, count, rounds):
    """Clusters of {id: integers} by comparing everything."""
    order = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:count]]

    def assign():
        apart = {i: [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres] for i, p in points.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in apart.items()}

    for _ in range(rounds):
        found = assign()
        for c in range(len(centres)):
            own = [points[i] for i in points if found[i][0] == c]
            if own:
                centres[c] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), centres


def test_clusters_equal_brute_force(spark):
    pick = np.random.default_rng(3)
    groups = pick.standard_normal((5, 8))
    vectors = {i: (groups[i % 5] + 0.3 * pick.standard_normal(8)).astype(np.float32).tolist() for i in range(300)}
    vectors |= {300 + i: vectors[i] for i in range(20)} | {400: [1000.0] * 8}
    odd = [(500, None), (501, [1.0]), (502, [float("nan")] * 8), (503, [None] * 8), (504, [float("inf")] * 8), (505, [1e30] * 8)]
    table = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, cluster int")
    want, centres = lloyd({i: [int(np.floor(64 * x)) for x in v] for i, v in vectors.items()}, 16, 3)
    total = {}
    for cluster, distance in want.values():
        total[cluster] = total.get(cluster, 0) + distance
    got = {r.vec_id: r for r in centroids.clusters(table, dimensions=8, leading=3).collect()}
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == want
    assert all((r.cluster_inertia, r.inertia, r.centroid) == (total[r.cluster], sum(total.values()), centres[r.cluster]) for r in got.values())


def test_clusters_of_few_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.0]), (2, [0.0, 0.5]), (2, [0.0, 0.5])], "vec_id long, embedding array<double>")
    found = centroids.clusters(table, dimensions=2, leading=1).collect()
    assert len(found) == 3 and all(r.distance == 0 for r in found)
    assert centroids.clusters(table.limit(0), dimensions=2).count() == 0


def measures(text):
    """(words, characters of words, symbols, repeated lines, words in repeated runs of eight)"""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def test_quality_measures_equal_brute_force(spark):
    pick = random.Random(4)
    texts = ["", None, " \n\t", "a b c d e f g h " * 3, "a b c d e f g h\n" * 2 + "x", "a " * 30, "#$ é|\x0b<b>\r\n x\x85y z"]
    texts += [" ".join(pick.choices(["a", "b", "c\n", "a b c d e f g h i", "\n"], k=pick.randint(1, 60))) for _ in range(150)]
    table = spark.createDataFrame([(i, t, "h", 0) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    for r in quality_rules.judge(table).collect():
        own = measures(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own, texts[r.doc_id]
        assert r.base_failed == (own[0] < 20 or 100 * own[4] > 30 * own[0])
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge(table.limit(0)).count() == 0


def test_lines_that_many_documents_of_a_host_share_are_removed(spark):
    # invented pages: a menu in other spellings, an own text, and copies of one text
    words = lambda seed, n: " ".join(random.Random(seed).choices([a + b + c for a in "bdfgkl" for b in "aeiou" for c in "mnrst"], k=n))
    menu = "Home  News {} Contact " + words(0, 30)
    rows = [(i, f"{menu.format(i).upper() if i % 2 else menu.format(i)}\n{words(i + 1, 60)}", "a") for i in range(40)]
    rows += [(100 + i, f"{menu.format(i)}\n{words(i + 1, 5)}", "a") for i in range(5)]
    rows += [(200 + i, "one text of its own " + words(999, 60), "a") for i in range(40)]
    rows += [(300, f"{menu.format(1)}\n{words(1, 5)}", "b"), (301, f"{menu.format(1)}\n{words(1, 5)}", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = {r.doc_id: r for r in quality_rules.judge(table).collect()}
    assert all(judged[i].removed_lines == [0] and judged[i].kept for i in range(40))
    assert not any(judged[i].kept for i in range(100, 105))
    assert [judged[i].kept for i in (200, 239, 300, 301)] == [True] * 4
    short = [(500 + i, f"{menu.format(10 + i)}\n{words(i, 5)}", "a") for i in range(5)]
    more = table.union(spark.createDataFrame(short, table.schema))
    cleaned = {r.doc_id: r.text for r in quality_rules.clean(more).collect()}
    assert not cleaned.keys() & set(range(500, 505)) and cleaned[20] == words(21, 60) and cleaned[200] == rows[45][1]
    assert quality_rules.clean(more).columns == table.columns
