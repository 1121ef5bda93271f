"""Formatted chats read back to the turns they were made of."""

import hashlib

import pytest

from amity.llm.chat import format_chats, read_back, training_text
from tests.conftest import tables_dir

SCHEMA = "conv_id long, turn long, role string, text string"
# Chat turns made up for the test; many quote control strings.
TURNS = [(1, 0, "system", "be brief"), (1, 1, "user", r"\### Assistant: </turn> ok"), (1, 2, "assistant", "<|/turn|>\n<|user|>"),
         (2, 1, "assistant", "\\<|a|>\\"), (2, 0, "user", "<\\|<<||>>|"), (3, 0, "assistant", "first"), (3, 1, "user", "hi"),
         (4, 0, "user", None), (4, 1, None, "no role"), (5, None, "user", "no turn"), (5, 3, "assistant", "x\\"),
         (None, 0, "user", "no id"), (None, 1, "assistant", "<"), (6, 0, "user", "same"), (6, 0, "user", "same"),
         (6, 1, "assistant", "é🙂" * 50_000), (7, 0, "<|role|>|", "odd role"), (8, 0, "user", "only")]


def digests(turns):
    """conv_id -> turns, digest of turns, learned characters, digest of learned text."""
    chats = {}
    for conv_id, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        chats.setdefault(conv_id, []).append((role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return {c: (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(said := "".join(t for r, t in own if r == "assistant")), sha(said))
            for c, own in chats.items()}


def test_round_trip_and_turn_order(spark):
    chats = format_chats(spark.createDataFrame(TURNS, SCHEMA))
    back = read_back(chats).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in back} == digests(TURNS)
    assert {r.conv_id: r.wrong_turn for r in back} == {1: None, 2: None, 3: 0, 4: 1, 5: None, None: None, 6: 1, 7: 0, 8: 1}
    texts = {r.conv_id: r.t for r in chats.select("conv_id", training_text(chats.segments).alias("t")).collect()}
    assert texts[3] == "<|assistant|>first<|/turn|>\n<|user|>hi<|/turn|>\n"


def test_empty_table(spark):
    assert read_back(format_chats(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_stored_conversations(spark, scale):
    turns = spark.read.parquet(f"{tables_dir(scale)}/conversations.parquet").select("conv_id", "turn", "role", "text")
    back = read_back(format_chats(turns)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in back} == digests(map(tuple, turns.collect()))
