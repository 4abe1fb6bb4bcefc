"""Formatted conversations read back exactly, with the loss on assistant texts only."""

import hashlib

from ordercraft.llm import chat

# Made-up turns; some imitate the template's own control strings.
TURNS = [
    (1, 0, "system", "be <b>brief</b>"), (1, 1, "user", r"\l \b </turn>"), (1, 2, "assistant", "<assistant>ok</turn>\n"),
    (2, 1, "assistant", None), (2, 0, "user", ""),
    (3, 0, "assistant", "out of order"), (3, 0, "user", "same turn"), (3, 0, "user", "same turn"),
    (4, 0, None, "no role"), (4, None, "to<ol>", "first"), (None, 0, "user", "x"), (5, 0, "/turn", "a"),
    (6, 0, "user", "long " * 50_000), (6, 1, "assistant", "\\" * 1001)]


def test_round_trip(spark):
    df = spark.createDataFrame([(*t, "clash") for t in TURNS],
                               "conv_id long, turn long, role string, text string, formatted string")
    out = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    assert set(out) == {t[0] for t in TURNS}
    for conv, row in out.items():
        own = sorted((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        joined = "".join(f"{role}\n{text}\n" for _, _, role, text in own)
        loss = "".join(text for _, _, role, text in own if role == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row["formatted_chars"] > len(joined)
    assert {c for c, r in out.items() if r["in_order"]} == {1, 2, 6}


def test_segments_make_up_the_text(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    for row in chat.format_conversations(df).collect():
        assert "".join(s["text"] for s in row["segments"]) == row["formatted"]
    assert chat.format_conversations(df.limit(0)).count() == 0
