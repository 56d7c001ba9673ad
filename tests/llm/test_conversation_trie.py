import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from framesight.llm.conversation_trie import prefix_trie, roll_up

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(conversations: dict[int, list]) -> list[tuple]:
    """The same rows as ``prefix_trie``, by walking every beginning of every conversation."""
    members, below = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            for k in range(d + 1):
                below[tuple(turns[:k])].add(tuple(turns[:d]))
    rows = []
    for node, convs in members.items():
        inside = below[node]
        leaves = [x for x in inside if len(below[x]) == 1]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in inside if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(x) == len(node) + 1 for x in inside),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def made_up_conversations(n: int, seed: int = 3) -> dict[int, list]:
    """Invented turns of one letter, so that beginnings are often shared; one conversation is long."""
    rng = random.Random(seed)
    found = {c: [("user", rng.choice("ab") * rng.randint(1, 2)) for _ in range(rng.randint(1, 7))] for c in range(5, n)}
    found[3] = [("user", str(k % 3)) for k in range(60)]
    return found


def frame(spark, conversations):
    rows = [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("most_nodes", [8, 20_000])
def test_equals_plain_trie(spark, most_nodes):
    conversations = made_up_conversations(120)
    assert sorted(map(tuple, prefix_trie(frame(spark, conversations), most_nodes=most_nodes).collect())) == plain_trie(conversations)


def test_long_conversation_in_blocks(spark):
    conversations = {2: [("user", str(k)) for k in range(2500)], 1: [("user", str(k)) for k in range(1500)]}
    found = {(r["conv_id"], r["depth"]): r for r in prefix_trie(frame(spark, conversations), most_nodes=900).collect()}
    assert len(found) == 2501 and found[1, 1500]["n_convs"] == 2 and found[2, 1501]["parent_conv_id"] == 1
    assert found[1, 0]["saved_tokens"] == sum(len(str(k)) for k in range(1500)) and found[1, 0]["n_leaves"] == 1


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (1, 0, "user", None), (1, 0, "user", None), (2, 4, "", "x"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as depth", "2 as part")
    more = spark.createDataFrame([(7,), (1,)], "conv_id bigint")
    want = plain_trie({1: [("", "x"), ("user", ""), ("user", "")], 2: [("", "x")], 7: []})
    assert sorted(map(tuple, prefix_trie(turns, more).collect())) == want


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_roll_up_of_a_chain_and_a_star():
    values = np.arange(1, 7)[:, None]
    assert roll_up([-1, 0, 1, 2, 3, 4], values)[:, 0].tolist() == [21, 20, 18, 15, 11, 6]
    assert roll_up([-1, 0, 0, 0, 0, 0], values)[:, 0].tolist() == [21, 2, 3, 4, 5, 6]
