import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from lakemend.llm.chat import conversation_digests, format_conversations, parse_conversation

# Made-up turns; several imitate the template's own markers and escapes.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 1, "user", "<|end|> <\\|end|> \\<|start|>user<|message|>"),
    (1, 2, "user", "again\\"),
    (1, 3, "assistant", "a"),
    (1, 4, "assistant", "é😀<|next|>"),
    (1, 10, "user", None),
    (2, 1, "assistant", "\\\\<|\\|"),
    (2, 0, "us<|message|>er\n", ""),
    (3, None, None, "no role"),
    (3, 5, "user", "same"),
    (3, 5, "user", "same"),
    (None, 1, "assistant", "lost"),
]


def expected():
    groups = defaultdict(list)
    for conv, turn, role, text in TURNS:
        groups[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [(r, t) for _, _, r, t in sorted(turns)] for conv, turns in groups.items()}


def test_turns_read_back(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1)).withColumn("pieces", F.lit(1))
    formatted = format_conversations(df)
    got = {r.conv_id: [tuple(t) for t in r.t] for r in formatted.select("conv_id", parse_conversation(F.col("formatted")).alias("t")).collect()}
    assert got == expected()
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    for conv, turns in expected().items():
        loss = "".join(t for r, t in turns if r == "assistant")
        assert digests[conv].n_turns == len(turns)
        assert digests[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (digests[conv].loss_chars, digests[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_adjacent_turns_of_one_role_share_a_message(spark):
    df = spark.createDataFrame(TURNS[:5], "conv_id long, turn long, role string, text string")
    text = format_conversations(df).first().formatted
    assert text.count("<|start|>") == text.count("<|end|>") == 3


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
