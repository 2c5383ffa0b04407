"""The conversation trie against plain counting of beginnings.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from orderpulse.llm.conversation_trie import end_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, n_convs int"


def plain(convs):
    """(conv_id, depth) -> the node's other values, and the ids that end there."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = {}
    for beginning, inside in members.items():
        below = [b for b in members if b[:len(beginning)] == beginning]
        leaves = [b for b in below if not any(o[:-1] == b and o for o in members)]
        saved = sum((len(members[b]) - 1) * len(b[-1][1].split()) for b in below if b)
        parent = min(members[beginning[:-1]]) if beginning else None
        children = [b for b in below if len(b) == len(beginning) + 1]
        ends = sorted(c for c in inside if len(convs[c]) == len(beginning))
        out[min(inside), len(beginning)] = (parent, len(inside), len(children), len(leaves), saved), ends
    return out


def made_up(seed, n):
    rng = random.Random(seed)
    convs = {c: [(rng.choice(["user", ""]), rng.choice(["", "a", "a b", "c  d\ne"])) for _ in range(rng.choice([0, 1, 2, 3, 6]))]
             for c in rng.sample(range(1000), n)}
    ids = sorted(convs)
    for c in ids[::3]:  # copies, and conversations that go on behind a long common beginning
        convs[c] = convs[ids[-1]]
    for c in ids[::4]:
        convs[c] = [("user", f"{i} x") for i in range(9)] + convs[c]
    return convs


@pytest.mark.parametrize("container, n", [(1, 60), (12, 90), (1 << 17, 90), (1, 1)])
def test_nodes_and_ends(spark, container, n):
    """Small containers burst many times."""
    convs = made_up(container, n)
    rows = [(c, i or None, role or None, text or None, 0, 0) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    nodes, ends = prefix_trie(spark.createDataFrame(rows + [(None, 1, "a", "b", 0, 0)], SCHEMA), ids, container)
    want = plain(convs)
    got = nodes.collect()
    assert len(got) == len(want)
    assert {(r.conv_id, r.depth): tuple(r)[2:7] for r in got} == {k: v[0] for k, v in want.items()}
    of = {r.end_id: r.ends_sha256 for r in end_digests(ends).collect()}
    digests = {(r.conv_id, r.depth): of[r.end_id] for r in got if r.end_id is not None}
    assert digests == {k: hashlib.sha256(",".join(map(str, e)).encode()).hexdigest() for k, (_, e) in want.items() if e}


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "hi", 0, 0)] * 2 + [(2, 0, "user", "hi", 0, 0)]
    nodes, _ = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert {(r.conv_id, r.depth, r.n_convs) for r in nodes.collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}


def test_a_very_long_conversation(spark):
    turns = spark.range(30_000).selectExpr("7L conv_id", "id turn", "'user' role", "'a b' text")
    nodes, ends = prefix_trie(turns, container=100)
    assert nodes.count() == 30_001 and nodes.selectExpr("sum(saved_tokens)").first()[0] == 0
    assert [tuple(r) for r in ends.collect()] == [(7, 7)]


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == end_digests(ends).count() == 0
