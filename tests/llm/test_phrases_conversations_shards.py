"""Collocations, conversation repair and sharding against plain versions on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiclass.llm import conversations, phrases, sharding

# Collocations ---------------------------------------------------------------------


def plain_collocations(rows, longest, least, absorbed, most):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                found = (tuple(words[i : i + size]) for i in range(len(words) - size + 1))
                counts.setdefault(lang, Counter()).update(found)
    result = []
    for lang, count in counts.items():
        frequent = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        gone = {p[i:j] for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * n >= absorbed * frequent[p[i:j]]}
        best = []
        for p, a in frequent.items():
            if p not in gone:
                score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
                   for i, (s, a, p, l, r) in enumerate(sorted(best)[:most])]
    return sorted(result)


@pytest.mark.parametrize("longest", [2, 3, 5])
@pytest.mark.parametrize("block", [200, 8 << 20])
def test_collocations_equal_plain_counting(spark, monkeypatch, longest, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    draw = random.Random(longest)
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x1c"]
    texts = ["".join(draw.choice(["New", "york", "é", "of", "\x00", "The"]) + draw.choice(marks) for _ in range(draw.randint(0, 90)))
             for _ in range(60)]
    rows = [(draw.choice(["en", "de", None, ""]), text) for text in texts] + [("en", None), ("en", ""), (None, "word " * 500)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string").repartition(5)
    found = phrases.collocations(docs, longest, least=4, absorbed=50, most=20)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, longest, 4, 50, 20)


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


# Conversations --------------------------------------------------------------------


def plain_repair(rows):
    """Best (cost, audit, lines) by trying every edit at every state, in order of the turns."""
    seen, best, counts = set(), {"": (0, "", ())}, Counter()
    for number, (role, text) in enumerate([*rows, (None, None)]):
        for _ in range(3):
            for state, (cost, audit, lines) in list(best.items()):
                new = "assistant" if state == "u" else "user"
                offer(best, new[0], (cost + 5, audit + "I", (*lines, new + ":")))
        if number == len(rows):
            break
        core = text.strip(" \t\n\v\f\r")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else ""
        counts[fault] += 1
        seen.add((role, text))
        after = {}
        for state, (cost, audit, lines) in best.items():
            new = "assistant" if state == "u" else "user"
            offer(after, state, (cost + 2, audit + "D", lines))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] == new[0] or (role[:1] == "s" and not state):
                    offer(after, role[:1], (cost + extra, audit + "K", (*lines, f"{role}:{text}")))
                offer(after, new[0], (cost + extra + 1, audit + "R", (*lines, f"{new}:{text}")))
        best = after
    cost, audit, lines = min(best[state] for state in ("", "a") if state in best)
    return counts["blank"], counts["duplicate"], counts["truncated"], cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def offer(best, state, way):
    if state not in best or way < best[state]:
        best[state] = way


@pytest.fixture(scope="module")
def chats():
    """Made-up chats: mostly in order, with missing, repeated, cut and blank turns, and long runs of one role."""
    draw = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(draw.randint(1, 12) if conv else 400):
            role = ["user", "assistant"][turn % 2] if draw.random() < 0.8 else draw.choice(["system", "user", "tool", "", None])
            rows.append((conv, turn, role, draw.choice([f"Text {turn}.", f"Text {turn}", "Same.", " \n", "", None, f"Why {turn}? \t"])))
    rows += [(100, turn, "user", f"Turn {turn}.") for turn in range(300)] + [(101, turn, "user", "Again.") for turn in range(300)]
    return rows + [(102, None, "user", "No turn."), (102, None, None, None), (None, 3, "assistant", "No conversation.")]


@pytest.mark.parametrize("chunk_bits", [2, 13])
def test_repairs_are_the_cheapest(spark, chats, chunk_bits):
    table = spark.createDataFrame([(*row, 1, "x") for row in chats], "conv_id int, turn int, role string, text string, place int, edit string")
    report, turns = conversations.repair(table.repartition(3), chunk_bits)
    digests = {row.conv_id: row.sha256 for row in conversations.transcript_digests(turns).collect()}
    found = {row.conv_id: row for row in report.collect()}
    groups = {}
    for conv, turn, role, text in chats:
        role, text = " " if role is None else role, " " if text is None else text
        groups.setdefault(conv, []).append((turn is not None, turn or 0, role, hashlib.md5(text.encode()).digest(), text))
    empty = hashlib.sha256(b"").hexdigest()
    for conv, rows in groups.items():
        if conv is None:
            continue
        rows = [(row[2], row[4]) for row in sorted(rows)]
        row = found[conv]
        own = row.blank, row.duplicate, row.truncated, row.cost, row.audit, digests.get(conv, empty)
        assert own == plain_repair(rows), conv
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert row.gaps == 0


def test_gaps_and_empty_conversations(spark):
    schema = "conv_id string, turn bigint, role string, text string"
    report, turns = conversations.repair(spark.createDataFrame([], schema))
    assert report.count() == turns.count() == conversations.transcript_digests(turns).count() == 0
    rows = [("a", 1, "user", "Hi."), ("a", 1, "user", "Hi!"), ("a", 5, "assistant", "Yes."), ("a", None, "user", "?")]
    report, _ = conversations.repair(spark.createDataFrame(rows, schema))
    assert report.first().gaps == 3


# Shards ---------------------------------------------------------------------------


def test_shards_are_exact_and_keep_all_rows(spark):
    rows = [(i % 50 or None, "same" if i % 3 else None, i) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id int, Shard string, part int").repartition(40)
    found = sharding.shuffled_shards(docs, 7)
    assert found.columns == ["doc_id", "part", "shard", "slot"]
    found = found.collect()
    assert sorted(row.part for row in found) == list(range(1003))
    slots = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
    assert {shard: len(own) for shard, own in slots.items()} == {i: 144 if i < 2 else 143 for i in range(7)}
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_shards_of_few_and_no_rows(spark):
    docs = spark.range(3).repartition(5)
    assert sorted(row.shard for row in sharding.shuffled_shards(docs, 8).collect()) == [0, 1, 2]
    assert sharding.shuffled_shards(docs.where("id < 0"), 8).count() == 0


def test_draws_follow_the_hypergeometric_distribution(spark):
    good, bad, n, draws = 7, 9, 6, 20_000
    number = sharding.hypergeometric(*[F.lit(x).cast("bigint") for x in (good, bad, n)], F.col("id"))
    found = Counter(row.k for row in spark.range(draws).select(number.alias("k")).collect())
    for k in range(n + 1):
        share = comb(good, k) * comb(bad, n - k) / comb(good + bad, n)
        assert abs(found[k] - draws * share) < 5 * np.sqrt(draws * share) + 5


def test_matrix_adds_up_over_several_levels(spark):
    parts = spark.range(1100).select(F.col("id").cast("int").alias("part"), (F.col("id") % 7).alias("n"))
    total = sum(i % 7 for i in range(1100))
    shards = [total // 3, total // 3, total - 2 * (total // 3)]
    rows = {row.part: row.counts for row in sharding.communication_matrix(parts, shards, 1).collect()}
    assert all(sum(rows[i]) == i % 7 and min(rows[i]) >= 0 for i in range(1100))
    assert np.sum(list(rows.values()), axis=0).tolist() == shards
