from collections import defaultdict

from sourcehealth.llm.chat import perspectives

SCHEMA = "conv_id long, turn long, role string, text string, speaker string"

#: Made-up chat turns.
TURNS = [
    (1, 0, "system", "Be kind.", "x"), (1, 1, "ann", "Hi <|im_end|>", "x"), (1, 2, "bob", "Hello\nAnn", "x"), (1, 3, "ann", None, "x"),
    (1, 2, "bob", "Hello\nAnn", "x"), (1, None, "cy", "late \U0001f600", "x"), (2, 0, "system", "alone", "x"), (None, 0, "ann", "lost", "x"),
    (3, 0, None, "who?", "x"), (3, 0, "bob", "", "x"), *[(4, k, ("ann", "bob", "cy")[k % 3], f"t{k}", "x") for k in range(600)],
]


def test_every_speaker_sees_every_turn(spark):
    rows = perspectives(spark.createDataFrame(TURNS, SCHEMA)).collect()
    expected = defaultdict(set)
    for conv, turn, role, text, _ in TURNS:
        if conv is not None:
            expected[conv].add((turn, role, text or ""))
    speakers = {(conv, role) for conv, turns in expected.items() for _, role, _ in turns} - {(conv, role) for conv in expected for role in (None, "system")}
    assert {(r.conv_id, r.speaker) for r in rows} == speakers and len(rows) == len(speakers)
    for r in rows:
        turns = sorted(expected[r.conv_id], key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2]))
        assert [(m.role, m.name, m.content, m.trained) for m in r.messages] == [
            ("assistant", None, text, True) if role == r.speaker else ("system", None, text, False) if role == "system"
            else ("user", role, text, False) for _, role, text in turns]


def test_long_dialogues_stay_whole(spark):
    # Made-up chat turns, many of them without a number.
    turns = [(1, None if k % 2 else k, ("ann", "bob")[k % 3 % 2], f"t{k}", "x") for k in range(3000)] + [(1, -1, "system", "Be kind.", "x"), (1, 0, "cy", "Hi", "x")]
    rows = perspectives(spark.createDataFrame(turns, SCHEMA)).collect()
    assert [r.speaker for r in sorted(rows, key=lambda r: r.speaker)] == ["ann", "bob", "cy"]
    for r in rows:
        assert len(r.messages) == 3002 and [m.content for m in r.messages][1500:1503] == ["Be kind.", "t0", "Hi"]
        assert [r.text[s.start : s.stop] for s in r.trained_spans] == [m.content + "<|im_end|>" for m in r.messages if m.trained]


def test_masks_cover_the_speakers_words(spark):
    for r in perspectives(spark.createDataFrame(TURNS, SCHEMA)).collect():
        own = [m.content.replace("<|", "< |") + "<|im_end|>" for m in r.messages if m.trained]
        assert [r.text[s.start : s.stop] for s in r.trained_spans] == own
        assert r.text.count("<|im_start|>") == r.text.count("<|im_end|>") == len(r.messages)


def test_rendered_text(spark):
    found = {r.speaker: r.text for r in perspectives(spark.createDataFrame(TURNS[:3], SCHEMA)).collect()}
    assert found["bob"] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi < |im_end|><|im_end|>\n"
                            "<|im_start|>assistant\nHello\nAnn<|im_end|>\n")


def test_empty_table(spark):
    assert perspectives(spark.createDataFrame([], SCHEMA)).collect() == []
