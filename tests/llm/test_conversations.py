"""Repairs of invented conversations: hand-written results, odd rows, and one long chat in many parts."""

import random
from hashlib import sha256

import pytest

from tidepool.llm.conversations import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, part long"


def repaired(spark, rows):
    """Messages by conversation, and (gaps, blank, duplicate, truncated, illegal, cost, audit)."""
    messages, report = repair_conversations(spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA))
    made = {}
    for r in messages.orderBy("conv_id", "place").collect():
        made.setdefault(r.conv_id, []).append((r.role, r.text))
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return made, {r.conv_id: tuple(r[n] for n in names) for r in report.collect()}


def test_small_conversations(spark):
    # made up for the test: each conversation has other faults
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Yes?")],
        2: [(0, "user", "Hi!"), (3, "user", "Hi!"), (4, "assistant", " \t"), (5, "assistant", "Cut o")],
        3: [(None, None, None), (None, "tool", "Odd."), (2, "user", "Well.")],
        4: [(0, "assistant", "First."), (0, "assistant", "First."), (1, "user", "Then.")],
        5: [(0, "user", "One."), (1, "user", "Two."), (2, "user", "Three."), (3, "assistant", "Four.")],
    }
    made, report = repaired(spark, [(c, *m) for c, rows in chats.items() for m in rows])
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 7, "KDDK"), 3: (0, 1, 0, 0, 2, 7, "DRR"),
        4: (0, 0, 1, 0, 1, 7, "IKDKI"), 5: (0, 0, 0, 0, 2, 2, "KRKK"),
    }
    assert made[4] == [("user", ""), ("assistant", "First."), ("user", "Then."), ("assistant", "")]
    assert made[2] == [("user", "Hi!"), ("assistant", "Cut o")]
    assert made[5] == [("user", "One."), ("assistant", "Two."), ("user", "Three."), ("assistant", "Four.")]
    assert repaired(spark, []) == ({}, {})


@pytest.mark.parametrize("seed", range(2))
def test_a_long_conversation_in_many_parts(spark, seed):
    # made up for the test: a chat of random roles, cut into 40 parts, beside short ones
    chance = random.Random(seed)
    roles, ends = ["user", "assistant", "system", "tool"], [".", "", "?"]
    rows = [(1, i, chance.choice(roles[: 2 + 2 * (i < 200)]), f"m{chance.randrange(500)}{chance.choice(ends)}") for i in range(600)]
    rows += [(c, i, chance.choice(roles), f"m{i}.") for c in range(2, 12) for i in range(5)]
    whole = repaired(spark, rows)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert repaired(spark, rows) == whole
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert all("".join(r[0][0] for r in chat).removeprefix("s").replace("ua", "") == "" for chat in whole[0].values())


def test_digests_follow_the_order(spark):
    rows = [(1, 2, "b", "y"), (1, 1, "a", "x"), (2, 1, "c", "")]
    found = conversation_digests(spark.createDataFrame(rows, "conv_id long, place long, role string, text string"))
    assert dict(map(tuple, found.collect())) == {1: sha256(b"a:x\nb:y").hexdigest(), 2: sha256(b"c:").hexdigest()}
