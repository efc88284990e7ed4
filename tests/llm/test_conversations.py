"""Conversation repair equals a plain search; all turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from codecensus.llm import conversations
from codecensus.llm.conversations import repair_report, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string, place string"
SOUND_ROLES = re.compile(r"(s?(ua)+)?")


def plain_repair(turns):
    """(cost, audit, roles and texts) by trying edits in order of cost and letters."""
    faults, seen = [], []
    for role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else
                      "truncated" if last[0] not in ".!?" else "")
        seen.append((role, text))
    heap, known = [(0, "", 0, ())], set()
    while True:
        cost, audit, i, made = heapq.heappop(heap)
        roles = "".join(role[:1] or "?" for role, _ in made)
        if i == len(turns) and SOUND_ROLES.fullmatch(roles):
            return cost, audit, made, faults
        # What may follow depends on the last role and on whether there is one.
        if not re.fullmatch(r"s?(ua)*u?", roles) or (i, roles[-1:], len(roles) > 0) in known:
            continue
        known.add((i, roles[-1:], len(roles) > 0))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", i, (*made, (role, ""))))
        if i < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, made))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, (*made, turns[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 3, audit + "R", i + 1, (*made, (role, turns[i][1]))))


def plain_report(rows):
    """One report row per conversation of (conv_id, turn, role, text) rows."""
    by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_id[conv_id].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv_id, found in by_id.items():
        found.sort()
        turns = [row[2:] for row in found]
        cost, audit, made, faults = plain_repair(turns)
        numbers = {row[1] for row in found if row[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        text = "\n".join(f"{role}:{text}" for role, text in made)
        yield (conv_id, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
               hashlib.sha256(text.encode()).hexdigest())


def check(spark, rows):
    df = spark.createDataFrame([(*row, "e", "p") for row in rows], SCHEMA).repartition(3)
    got = [tuple(row) for row in repair_report(repaired_turns(df)).collect()]
    assert sorted(got, key=str) == sorted(plain_report(rows), key=str)


def random_turns(seed, conversations, longest):
    pick = random.Random(seed)
    texts = ["Yes.", "No!", "Cut off", " \n", "", "Why? \t", "é.", "漢字"]
    return [(c, turn, pick.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]),
             pick.choice(texts[:3] if c % 2 else texts) + pick.choice(["", "", str(turn) + "."]))
            for c in range(conversations) for turn in range(pick.randint(1, longest))]


@pytest.mark.parametrize("seed", range(3))
def test_random_conversations_equal_a_plain_search(spark, seed):
    check(spark, random_turns(seed, 150, 9))


def test_nulls_repeated_numbers_and_gaps(spark):
    rows = [(1, None, "user", "Hi."), (1, 5, None, "Text."), (1, 9, "assistant", None), (1, 9, "assistant", "B."),
            (1, 9, "assistant", "A."), (None, 0, "user", "Hello."), (None, 1, "assistant", "Hello."), (2, None, None, None),
            (3, 1, "user", "Same."), (3, 1, "user", "Same."), (3, 2, "assistant", "Other.")]
    check(spark, rows)


def test_no_turns(spark):
    assert repair_report(repaired_turns(spark.createDataFrame([], SCHEMA))).collect() == []


def test_a_long_conversation_is_mended_in_one_pass():
    kinds = bytes(random.Random(1).randrange(12) for _ in range(100_000))
    cost, audit = conversations.cheapest_edits(kinds)
    assert len(audit) - audit.count(conversations.INSERT) == len(kinds)
    assert cost <= conversations.DELETE_COST * len(kinds)


def test_texts_that_do_not_fit_in_memory_go_to_disk(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SPOOL_BYTES", 100)
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i} " + "long text " * 5000 + ".") for i in range(20)]
    turns = list(conversations.repaired(iter(rows)))
    assert [(t[0], t[2], t[-2], t[-1]) for t in turns] == rows
    assert {t[3] for t in turns} == {"keep"}


def test_edits_are_listed_with_their_texts(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "user", "Hi?"), (1, 3, "user", "Still there?")]
    df = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    got = [tuple(r) for r in repaired_turns(df).select("edit", "fault", "role", "text").collect()]
    assert got == [("keep", None, "system", "Be brief."), ("keep", None, "user", "Hi?"),
                   ("delete", "duplicate", "user", "Hi?"), ("rerole", None, "assistant", "Still there?")]
