"""Chat formatting: every reply becomes a training example of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# A turn reads: <turn>ROLE, a line break, TEXT, </turn>, a line break.
OPEN, CLOSE = "<turn>", "</turn>"
# What stands for a character or mark inside a role or text.
ESCAPES = (("\\", "\\s"), (OPEN, "\\lturn>"), (CLOSE, "\\l/turn>"))
LINE_BREAK = ("\n", "\\n")


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    """Text in which no turn mark occurs; ``unescape`` gives the text back."""
    for old, new in ESCAPES:
        text = _replace(text, old, new)
    return text


def unescape(text: Column) -> Column:
    return _replace(_replace(text, "\\l", "<"), "\\s", "\\")


def reply_examples(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One example per reply: all turns before it as context, then the reply.

    Takes ``conv_id, turn, role, text``; a conversation's turns are ordered by
    turn, then role and text where turn numbers repeat. Null text or role counts
    as empty. Returns ``conv_id, position`` (of the last turn shown, from 0),
    ``text, loss_start, loss_end``: code points of the example's text; only
    those from ``loss_start`` up to ``loss_end`` are trained on, which is the
    reply without its marks. Turns after a conversation's last reply come in one
    more example without any trained text, so that nothing is lost. An empty
    table gives no examples.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    shown = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"), role.alias("role"), text.alias("raw"),
            F.concat(F.lit(OPEN), _replace(escape(role), *LINE_BREAK), F.lit("\n"), escape(text),
                     F.lit(CLOSE + "\n")).alias("shown"),
            F.when(role == trained_role, F.length(escape(text))).alias("reply_chars")).alias("t"))
    talks = shown.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    ends = F.expr("filter(sequence(0, size(t) - 1), i -> t[i].reply_chars is not null or i = size(t) - 1)")
    examples = talks.select("conv_id", "t", F.explode(ends).alias("position"))
    whole = F.array_join(F.expr("transform(slice(t, 1, position + 1), x -> x.shown)"), "")
    end = F.length("text") - len(CLOSE + "\n")
    return (examples
            .select("conv_id", "position", whole.alias("text"), F.expr("t[position].reply_chars").alias("reply"))
            .select("conv_id", "position", "text",
                    F.when(F.col("reply").isNull(), F.length("text")).otherwise(end - F.col("reply")).alias("loss_start"),
                    F.when(F.col("reply").isNull(), F.length("text")).otherwise(end).alias("loss_end")))


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of (role, text), marks and escapes undone."""
    parts = F.filter(F.split(text, OPEN), lambda p: p != "")

    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(1), F.length(part) - len(CLOSE + "\n"))
        role = F.substring_index(body, "\n", 1)
        return F.struct(
            unescape(_replace(role, LINE_BREAK[1], LINE_BREAK[0])).alias("role"),
            unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    return F.transform(parts, turn)


def trained_text(text: str = "text", start: str = "loss_start", end: str = "loss_end") -> Column:
    """What an example trains on, escapes undone."""
    return unescape(F.substring(F.col(text), F.col(start) + 1, F.col(end) - F.col(start)))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and trained text as the examples give them.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``. The turns are read from the longest example, the trained
    text from each example in order.
    """
    parts = examples.select(
        "conv_id", F.length("text").cast("long").alias("chars"),
        F.struct("position", trained_text().alias("trained")).alias("loss"),
        F.struct("position", "text").alias("example"))
    talks = parts.groupBy("conv_id").agg(
        F.max("example").alias("last"), F.sort_array(F.collect_list("loss")).alias("losses"), F.sum("chars").alias("chars"))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (talks
            .select("conv_id", "chars", read_turns(F.col("last.text")).alias("turns"),
                    F.array_join(F.col("losses.trained"), "").alias("trained"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"), F.col("chars").alias("formatted_chars")))
