import hashlib
import random

import pytest

from tarmac.llm.conversation_tree import DoubleArray, opening_tree

TURNS = "conv_id long, turn long, role string, text string, depth int"


def nodes(turns: list, more: tuple = ()) -> list:
    """All nodes from the members of every opening."""
    found = {c: [] for c in [*more, *[t[0] for t in turns if t[0] is not None]]}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {c: tuple(t[2:] for t in sorted(v)) for c, v in found.items()}
    members, children = {}, {}
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    for opening in members:
        if opening:
            children.setdefault(opening[:-1], []).append(opening)
    leaves, saved, out = {}, {}, []
    for opening in sorted(members, key=len, reverse=True):
        held, below = members[opening], children.get(opening, [])
        leaves[opening] = sum(leaves[c] for c in below) or 1
        saved[opening] = sum(saved[c] for c in below) + (len(held) - 1) * (len(opening[-1][1]) if opening else 0)
        ends = ",".join(str(c) for c in sorted(held) if sequences[c] == opening)
        out.append(
            (min(held), len(opening), min(members[opening[:-1]]) if opening else None, len(held), len(below))
            + (leaves[opening], saved[opening], hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(out, key=str)


def built(spark, turns: list, more: tuple = (), **options) -> list:
    frame = spark.createDataFrame([(*t, 7) for t in turns], TURNS)
    ids = spark.createDataFrame([(c,) for c in more], "conv_id long") if more else None
    return sorted(map(tuple, opening_tree(frame, ids, **options).collect()), key=str)


@pytest.mark.parametrize("shard_turns", [1, 7, 1 << 18])
def test_nodes_are_the_same_for_any_shard_size(spark, shard_turns):
    # Short random chats made up for the test; one opening is shared by most.
    draw = random.Random(3)
    turns = []
    for conv_id in range(-40, 260):
        length = draw.choice([1, 2, 3, 4, 9])
        said = ["Hello"] * (draw.random() < 0.8) + [draw.choice(["yes", "no", "why?", "é" * 30]) for _ in range(length)]
        turns += [(conv_id, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(said)]
    assert built(spark, turns, shard_turns=shard_turns) == nodes(turns)


def test_odd_rows(spark):
    turns = [
        (1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "", ""), (2, 9, "user", "a"),
        (3, 0, "us", "era"), (4, 0, "user", "a"), (None, 0, "user", "lost"), (6, 0, "user", "long " * 200_000),
    ]
    turns = [*turns, *[(7, n, "user", "on") for n in range(700)]]
    more = (8, 9, 10)
    assert built(spark, turns, more) == nodes(turns, more)
    assert built(spark, []) == []


def test_double_array_holds_exactly_its_sequences():
    draw = random.Random(1)
    rows = sorted({tuple(draw.choices(range(40), k=draw.randrange(6))) for _ in range(500)})
    tree = DoubleArray([list(r) for r in rows])
    openings = {r[:n] for r in rows for n in range(len(r) + 1)}
    assert len(tree.nodes) == len(set(tree.nodes)) == len(openings)
    ends = [tree.walk(list(r))[-1] for r in rows]
    assert len(set(ends)) == len(rows)
    with pytest.raises(KeyError):
        tree.walk([41])
