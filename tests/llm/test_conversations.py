"""Conversation repair against a plain search over whole conversations.  All turns are made up for these
tests, damaged ones included."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from quarry.llm import conversations

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, segment STRING, cost STRING"
WHITE = " \t\n\v\f\r"


def plain_repair(rows):
    """(counts, cost, audit, digest) of one conversation's rows, by Dijkstra's algorithm over all of them."""
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows))
    seen, faults = set(), []
    for _, _, role, text in rows:
        last = text.rstrip(WHITE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    turns = [t for there, t, _, _ in rows if there]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            break
        wanted = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", at, wanted))
        if at < len(rows):
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last))
            if faults[at] not in ("blank", "duplicate"):
                extra, who = 5 * (faults[at] == "truncated"), rows[at][2][:1]
                heapq.heappush(heap, (cost + 1 + extra, audit + "R", at + 1, wanted))
                if who == wanted or (who == "s" and last == ""):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, who))
    out, at, last = [], 0, ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else rows[at][2:]
        at += edit != "I"
        if edit != "D":
            role = role if edit == "K" else {"u": "assistant"}.get(last, "user")
            last = role[:1]
            out.append(f"{role}:{text}")
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up():
    rnd = random.Random(3)
    texts = ["One.", "Two!", "Three? ", "cut off", "", " \n", None, "é.", "Four.\n", "Five.", "Six."]
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None]
    rows = []
    for conv in range(60):
        for turn in range(rnd.randint(1, 9)):
            rows.append((conv, rnd.choice([turn] * 9 + [None, 40]), rnd.choice(roles), rnd.choice(texts) if rnd.random() < 0.6 else f"{rnd.random()}."))
    long = [(99, t, rnd.choice(roles), rnd.choice(["cut", "", f"{t}."] + [f"{t} {rnd.random()}."] * 5)) for t in range(700)]
    copies = [(100, 1, "user", "Again.")] * 150 + [(100, 2, "assistant", "Again.")] * 3
    whole = [(101, t, "assistant" if t % 2 else "user", "word " * (200_000 if t == 3 else 3) + f"{t}.") for t in range(6)]
    return rows + long + copies + whole + [(None, 1, "user", "Whose?"), (None, 2, "assistant", "Nobody's.")]


@pytest.fixture(scope="module")
def rows():
    return made_up()


def test_repair_is_the_cheapest(spark, rows):
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(5)
    reports, turns = conversations.repaired(df)
    got = {r.conv_id: tuple(r[1:]) for r in reports.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.digests(turns).collect()}
    by_id = defaultdict(list)
    for conv, *row in rows:
        by_id[conv].append(row)
    assert got.keys() == digests.keys() == by_id.keys()
    for conv, said in by_id.items():
        assert (*got[conv], digests[conv]) == plain_repair(said), conv


def test_no_conversations(spark):
    reports, turns = conversations.repaired(spark.createDataFrame([], SCHEMA))
    assert reports.count() == turns.count() == conversations.digests(turns).count() == 0


def test_single_columns_can_be_read(spark, rows):
    reports, turns = conversations.repaired(spark.createDataFrame(rows[:50], SCHEMA.rsplit(",", 2)[0]))
    assert reports.select("audit").count() == reports.count() == conversations.digests(turns).select("repaired_sha256").count()
