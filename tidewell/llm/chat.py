"""Chat formatting: one training example per assistant turn.

Every assistant turn becomes an example of its own: all preceding turns are
context and only that reply is trainable.  Turns are marked as

    <|im_start|>ROLE\\nTEXT<|im_end|>\\n

and control strings inside roles and texts are escaped reversibly, so that an
example can always be read back.  Turns after the last reply (or all turns of a
conversation without one) form a final example with an empty trainable span, so
no turn is lost.

The examples of a conversation repeat its earlier turns, so the output grows
with the square of a conversation's length; that is what the format asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def escape_text(text: Column) -> Column:
    """Put one more backslash between every ``<`` and ``|``, so no control string remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Percent-encode what would end a role: line feeds and ``<``."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def format_examples(conversations: DataFrame, trainable_role: str = "assistant") -> DataFrame:
    """One row per example: ``conv_id, example, text, loss_start, loss_end``.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are
    ignored.  Turns are ordered by ``turn``, ties by role and text; repeated rows
    stay.  A null role or text counts as empty, a null ``turn`` comes first, and
    rows with a null ``conv_id`` form one conversation.  ``example`` counts from 0
    and the trainable span is ``[loss_start, loss_end)`` in code points.  An empty
    table gives no rows.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.select("conv_id", F.struct(
        "turn", "role", "text",
        F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n")).alias("head"),
        escape_text(F.col("text")).alias("body")).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    # A target is the position of a reply, or 0 for the turns that follow the last one.
    whole = whole.withColumn("replies", F.filter(
        F.sequence(F.lit(1), F.size("turns")), lambda i: F.get(F.col("turns.role"), i - 1) == trainable_role))
    rest = F.when(F.coalesce(F.element_at("turns.role", -1) != trainable_role, F.lit(False)), F.array(F.lit(0)))
    whole = whole.withColumn("targets", F.concat("replies", F.coalesce(rest, F.array().cast("array<int>"))))
    each = whole.select("conv_id", "turns", F.posexplode("targets").alias("example", "target"))
    used = F.when(F.col("target") == 0, F.size("turns")).otherwise(F.col("target"))
    rendered = F.transform(F.slice("turns", F.lit(1), used), lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n")))
    each = each.select("conv_id", "example", "target", F.array_join(rendered, "").alias("text"),
                       F.length(F.get(F.col("turns.body"), used - 1)).alias("reply"))
    end = F.length("text") - len(END) - 1
    return each.select(
        "conv_id", "example", "text",
        F.when(F.col("target") == 0, end).otherwise(end - F.col("reply")).alias("loss_start"), end.alias("loss_end"))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and trainable texts read back from its examples.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line
    feed per turn), ``loss_chars, loss_sha256`` (of all trainable texts in order)
    and ``formatted_chars``.  The last example holds every turn.
    """
    trained = unescape_text(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("last"),
        F.array_sort(F.collect_list(F.struct("example", trained.alias("trained")))).alias("parts"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"))
    roles = F.regexp_extract_all("last", F.lit(TURN_PATTERN), F.lit(1))
    texts = F.regexp_extract_all("last", F.lit(TURN_PATTERN), F.lit(2))
    lines = F.zip_with(roles, texts, lambda r, t: F.concat(unescape_role(r), F.lit("\n"), unescape_text(t), F.lit("\n")))
    loss = F.array_join("parts.trained", "")
    return whole.select(
        "conv_id", F.size(roles).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
