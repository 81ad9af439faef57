"""Chat examples read back to the same turns. All chat turns here are made up."""

import hashlib

from tidewell.llm.chat import format_examples, summarize_examples

SCHEMA = "conv_id long, turn long, role string, text string, example int"
ROWS = [
    (1, 0, "user", "hi", 9), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nx", 9), (1, 2, "user", "a<\\|b<", 9),
    (1, 3, "assistant", "", 9), (1, 4, "user", "|tail", 9),
    (2, 0, "user", None, 9), (3, 5, None, "no reply é", 9), (4, 0, "assist%0Aant\n<", "x", 9),
    (5, 1, "assistant", "same", 9), (5, 1, "assistant", "same", 9), (None, None, "user", "lost", 9),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_turn_and_reply_is_read_back(spark):
    got = {r.conv_id: r for r in summarize_examples(format_examples(spark.createDataFrame(ROWS, SCHEMA))).collect()}
    for conv in {r[0] for r in ROWS}:
        turns = [(r[2] or "", r[3] or "") for r in ROWS if r[0] == conv]
        replies = "".join(t for role, t in turns if role == "assistant")
        row = got.pop(conv)
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role}\n{t}\n" for role, t in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), sha(replies))
    assert not got


def test_one_example_per_reply_with_only_its_text_trainable(spark):
    rows = format_examples(spark.createDataFrame(ROWS, SCHEMA)).where("conv_id = 1").orderBy("example").collect()
    assert len(rows) == 3 and rows[1].text.startswith(rows[0].text)
    assert [r.text[r.loss_start:r.loss_end].replace("<\\|", "<|") for r in rows] == [ROWS[1][3], "", ""]


def test_empty_table(spark):
    assert summarize_examples(format_examples(spark.createDataFrame([], SCHEMA))).count() == 0
