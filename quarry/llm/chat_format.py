"""Chat formatting: one training example per assistant turn.

Every assistant turn becomes an example of its own, with all turns before it as
context and only the reply under the loss mask. Turns after the last reply form
a closing example without a loss span, so that no turn is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Control strings of common chat templates, cut after their first character.
_TAIL = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Text in which no control string is left: a backslash follows its first
    character, one more than there were."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAIL, "$1$2$3")


def expand_replies(conversations: DataFrame) -> DataFrame:
    """Examples of ``conv_id, example, text, loss_start, loss_end``.

    ``text`` is the formatted conversation up to the reply; the reply alone is
    the code points from ``loss_start`` to before ``loss_end``. Turns go by
    ``turn``, then role and text; repeated rows are turns of their own. Null
    text and null roles are empty. A conversation without a reply gives only
    the closing example, and an empty table no rows."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    shown = F.transform(
        "turns",
        lambda t: F.struct(F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)).alias("head"), escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("reply")),
    )
    n = F.size("shown")
    targets = F.filter(F.sequence(F.lit(1), n), lambda i: F.element_at("shown", i)["reply"] | (i == n))
    rows = turns.select("conv_id", shown.alias("shown")).select("conv_id", "shown", F.posexplode(targets).alias("example", "at"))
    context = F.array_join(F.transform(F.slice("shown", F.lit(1), F.col("at") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "")
    rows = rows.select("conv_id", "example", F.element_at("shown", F.col("at")).alias("last"), context.alias("context"))
    start = F.char_length("context") + F.char_length("last.head")
    size = F.when(F.col("last.reply"), F.char_length("last.body")).otherwise(0)
    return rows.select("conv_id", "example", F.concat("context", "last.head", "last.body", F.lit(END + "\n")).alias("text"), start.alias("loss_start"), (start + size).alias("loss_end"))


def read_turns(text: Column) -> Column:
    """Roles and texts of a formatted conversation, as an array of structs."""
    pattern = r"(?s)<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n"
    roles, texts = (F.regexp_extract_all(text, F.lit(pattern), F.lit(k)) for k in (1, 2))
    return F.arrays_zip(F.transform(roles, unescape).alias("role"), F.transform(texts, unescape).alias("text"))


def summarize(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from its examples: ``conv_id,
    n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``."""
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))), lambda x: x["loss"]), "").alias("loss"),
        F.sum(F.char_length("text")).alias("formatted_chars"),
    )
    read = whole.withColumn("turns", read_turns(F.col("longest")))
    digest = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(digest, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
