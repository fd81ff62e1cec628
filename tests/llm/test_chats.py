"""Collapse and rendering of conversations; all chat turns are made up for the tests."""

from collections import defaultdict

from crimescope.llm import chats


def plain(rows):
    """Maximal conversations by comparing every pair."""
    turns = defaultdict(set)
    for r in rows:
        turns[r.conv_id].add((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    talks = {k: [t[2:] for t in sorted(v)] for k, v in turns.items()}
    order = lambda k: (k is None, k or 0)
    return {
        k: "".join(chats.TURN % t for t in a)
        for k, a in talks.items()
        if not any(b[: len(a)] == a and (len(b) > len(a) or order(j) < order(k)) for j, b in talks.items() if j != k)
    }


def found(spark, rows):
    rolled = chats.roll_turns(rows)
    parts = defaultdict(dict)
    for r in chats.render(rolled, chats.maximal(rolled)).collect():
        parts[r.conversation][r.part] = r.text
    return {k: "".join(v[p] for p in sorted(v)) for k, v in parts.items()}


def test_whole_table(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    assert found(spark, rows) == plain(rows.collect())
    assert chats.render_conversations(spark, odd_dir).count() == len(plain(rows.collect()))


def test_snapshots_copies_nulls_and_long_conversations(spark, monkeypatch):
    monkeypatch.setattr(chats, "PART_TURNS", 3)
    talk = [("user", "hi"), ("assistant", None), (None, "how?"), ("assistant", "so"), ("user", "ok")]
    logs = {1: talk[:2], 2: talk, 3: talk, 4: talk[:4], 5: [("user", "hi")], 6: [("user", "bye")], 7: talk[1:3], None: [("user", "")]}
    rows = [(k, i, *t, 0) for k, v in logs.items() for i, t in enumerate(v)]
    rows += rows[:3]  # turns logged twice
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    got = found(spark, table)
    assert got == plain(table.collect())
    assert got.keys() == {2, 6, 7, None}
    assert found(spark, table.limit(0)) == {}
