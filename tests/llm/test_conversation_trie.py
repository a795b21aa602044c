"""The conversation trie against a brute-force trie. All conversations are made up for the test."""

import collections
import hashlib
import random

from tracklens.llm.conversation_trie import gather_turns, trie_report

TURNS = "conv_id long, turn long, role string, text string, node string"


def brute_force(conversations):
    """``conversations``: (conv_id, [(role, text), ...]) pairs; one result row per distinct prefix."""
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        found, todo = [], [node]
        while todo:
            found.append(todo.pop())
            todo += children[found[-1]]
        return found

    return sorted(
        (
            min(members[n]),
            len(n),
            min(members[n[:-1]]) if n else None,
            len(members[n]),
            len(children[n]),
            sum(not children[m] for m in below(n)),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below(n) if m),
            hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest(),
        )
        for n in members
    )


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def report(conversations):
    return sorted(tuple(r) for r in trie_report(conversations).select(COLUMNS).collect())


def test_nodes_equal_brute_force(spark):
    chance = random.Random(3)
    said = ["hi", "", "é ü", "yes", "a long answer " * 50]
    made = [(i, [(chance.choice("ua"), chance.choice(said)) for _ in range(chance.choice([0, 1, 2, 3, 3, 5]))]) for i in range(-5, 300)]
    made += [(1000 + i, [("u", "hi"), ("a", "yes")]) for i in range(400)] + [made[0], made[9], made[9]]
    made.append((7777, [("u", str(i % 3)) for i in range(90)]))
    rows = spark.createDataFrame(made, "conv_id long, turns array<struct<role:string,text:string>>")
    assert report(rows) == brute_force(made)
    assert report(rows.limit(0)) == []


def test_turns_are_gathered_in_order(spark):
    rows = [
        (1, 2, "u", "third", None),
        (1, None, None, "first", "x"),
        (1, 1, "a", None, None),
        (1, 1, "a", None, None),
        (None, 1, "u", "of no conversation", None),
        (2, 5, "b", "later", None),
        (2, 5, "a", "tie", None),
    ]
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {1: [("", "first"), ("a", ""), ("a", ""), ("u", "third")], 2: [("a", "tie"), ("b", "later")]}
