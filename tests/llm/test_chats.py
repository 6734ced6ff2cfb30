"""Snapshots of a chat collapse into the longest one. All turns are made up for the tests."""

from scanvault.llm.chats import maximal_conversations, render

COLUMNS = "conv_id long, turn long, role string, text string"


def test_snapshots_and_copies_go(spark):
    chat = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "<|user|>")]
    logs = {1: chat[:2], 2: chat, 3: chat, 4: [("user", "hi"), ("assistant", "other")], 5: chat[:1]}
    rows = [(c, i, *turn) for c, turns in logs.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "x")], COLUMNS)
    out = {r.conv_id: r for r in render(maximal_conversations(turns)).collect()}
    assert sorted(out) == [2, 4]
    assert out[2].n_turns == 4 and out[2].text.count("<|user|>") == 2
    assert out[4].text == "<|user|>\nhi\n<|end|>\n<|assistant|>\nother\n<|end|>\n"
    assert render(maximal_conversations(turns.limit(0))).count() == 0
