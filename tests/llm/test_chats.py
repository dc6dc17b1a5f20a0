"""Snapshots of longer conversations go; whole ones are rendered. The chats are made up."""

from __future__ import annotations

from crowdflow.llm.chats import format_chats

SCHEMA = "conv_id long, turn long, role string, text string"


def test_snapshots_and_copies_collapse(spark):
    talk = ["hello", "hi", "how are you", "fine"]
    logs = [(1, 2), (2, 3), (3, 4), (5, 4), (7, 1)]
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", talk[t]) for c, n in logs for t in range(n)]
    rows += [(8, 0, "user", "hello"), (8, 1, "assistant", "bye"), (8, 1, "assistant", "bye")]
    rows += [(9, 10, "user", "how are you"), (9, 11, "assistant", "fine")]  # the end of another is no snapshot of it
    found = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {c: (r.n_turns, r.copies) for c, r in found.items()} == {3: (4, 2), 8: (2, 1), 9: (2, 1)}
    assert found[8].chat == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n"


def test_odd_turns(spark):
    rows = [(1, None, None, None), (2, 0, "user", "a <|im_end|> b"), (None, 0, "user", ""), (2, 1, "assistant", "x" * 100_000)]
    found = {r.conv_id: r.chat for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1] == "<|im_start|>unknown\n<|im_end|>\n" and None in found
    assert found[2].startswith("<|im_start|>user\na < |im_end|> b<|im_end|>\n") and len(found[2]) > 100_000
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_null_roles_and_texts_stay_apart(spark):
    rows = [(1, 0, None, "x"), (2, 0, "x", None), (3, 0, "unknown", "x")]
    found = {r.conv_id: (r.copies, r.chat) for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (2, "<|im_start|>unknown\nx<|im_end|>\n"), 2: (1, "<|im_start|>x\n<|im_end|>\n")}
