"""Chat training examples, one per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are context and
only its reply is trained on. The template marks each turn with control strings; where a
text holds one of them, or one that other chat templates use, a ``%`` is slipped in
after its first character. Further ``%`` signs at that place are kept apart by adding one
more, so the texts can be read back exactly. All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_REST = r"(\||/?s>|/?INST\])"  # what makes a control string of a preceding < or [


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(%*)" + _REST, "$1%$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])%(%*)" + _REST, "$1$2$3")


def chat_examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Examples ``(id_col, turn_no, text, loss_start, loss_chars, last)`` of all conversations.

    ``text`` is the formatted conversation up to the reply; the ``loss_chars`` characters
    from ``loss_start`` (counted from 1) are the reply to train on. A conversation that
    does not end with an assistant turn has a last example with nothing to train on, so
    no turn is lost; ``last`` marks the example that holds the whole conversation.

    Turns are ordered by ``turn_col``, nulls first, then role and text. Null roles and
    texts count as empty; rows with a null id form one conversation; repeated turns are
    kept; other columns are ignored.
    """
    row = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    chats = turns.select(F.col(id_col).alias("id"), row.alias("row")).groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    formatted = F.transform(
        "rows",
        lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"),
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
            escape(t["text"]).alias("body"),
        ),
    )
    ended = chats.select("id", formatted.alias("turns")).withColumn("n", F.size("turns"))
    each = ended.select("id", "turns", "n", F.posexplode("turns").alias("at", "turn")).filter("turn.reply or at = n - 1")
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("at")), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    prompt = each.select("id", "n", "at", "turn", F.concat(before, "turn.head").alias("prompt"))
    return prompt.select(
        F.col("id").alias(id_col),
        F.col("at").alias("turn_no"),
        F.concat("prompt", "turn.body", F.lit(END)).alias("text"),
        (F.length("prompt") + 1).alias("loss_start"),
        F.when(F.col("turn.reply"), F.length("turn.body")).otherwise(0).alias("loss_chars"),
        (F.col("at") == F.col("n") - 1).alias("last"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation as lines: role, then text."""
    plain = F.replace(F.replace(F.replace(text, F.lit(TURN), F.lit("")), F.lit(TEXT), F.lit("\n")), F.lit(END), F.lit("\n"))
    return unescape(plain)


def count_turns(text: Column) -> Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit(TURN), F.lit("")))) / len(TURN)).cast("long")
