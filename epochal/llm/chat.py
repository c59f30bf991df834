"""Conversations as training text, in windows of a token budget.

A turn is written ``<role>text</>``. In roles and texts ``&``, ``<`` and ``>`` become ``&amp;``,
``&lt;`` and ``&gt;``, so nothing that a person typed can pass for a mark, and every text can be
read back exactly.

Running sums of the turns' tokens cut a conversation into spans of whole turns. Every window
opens with the system turns, then repeats the last turns of the window before as far as the
history budget goes, then holds its own span. Only assistant turns of that span count for the
loss: each is learned once, however often it is repeated as history.

Everything is made of built-in functions: window sums, grouped lists and string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of new turns in a window, and of repeated ones before them.
SPAN_TOKENS = 1536
HISTORY_TOKENS = 512


def escaped(text: Column) -> Column:
    """``text`` without mark characters; see ``unescaped``."""
    for plain, safe in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    for plain, safe in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def token_count(text: Column) -> Column:
    """Words and signs: an estimate that needs no tokenizer."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + 1


def format_windows(turns: DataFrame, span_tokens: int = SPAN_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Formatted windows of every conversation.

    ``turns`` holds conv_id, turn, role and text, one row per turn; other columns are ignored. Null
    texts and roles count as empty. Turns are ordered by number (null first), equal numbers by role
    and text; repeated rows are turns of their own. A turn is never cut: a window is longer than
    its budget where its last turn is.

    Returns conv_id, window (from 1), text, repeated (turns at its start that an earlier window
    has taught) and loss (begin and length, in characters of ``text``, of what is learned). An
    empty table gives an empty result.
    """
    turns = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("tokens", token_count(F.col("text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    is_system = F.col("role") == "system"
    counted = F.when(is_system, 0).otherwise(F.col("tokens"))  # system turns are in every window
    turns = (
        turns.withColumn("place", F.row_number().over(order))
        .withColumn("end", F.sum(counted).over(upto))
        .withColumn("span", F.floor((F.col("end") - counted) / span_tokens))
    )
    numbered = turns.withColumn("window", F.dense_rank().over(Window.partitionBy("conv_id").orderBy("span")))
    whole = Window.partitionBy("conv_id")
    numbered = numbered.withColumn("windows", F.max("window").over(whole)).withColumn(
        "span_end", F.max("end").over(Window.partitionBy("conv_id", "window"))
    )
    follows = (F.col("window") < F.col("windows")) & (F.col("span_end") - F.col("end") + F.col("tokens") <= history_tokens)
    last = F.when(is_system, F.col("windows")).when(follows, F.col("window") + 1).otherwise(F.col("window"))
    placed = numbered.withColumn("first", F.col("window")).withColumn("window", F.explode(F.sequence("first", last)))

    opening = F.concat(F.lit("<"), escaped(F.col("role")), F.lit(">"))
    body = escaped(F.col("text"))
    again = F.col("window") > F.col("first")
    piece = F.struct(
        (~again).alias("new"), (~is_system).alias("spoken"), "place", F.concat(opening, body, F.lit("</>")).alias("text"),
        F.when(~again & (F.col("role") == "assistant"), F.struct(F.char_length(opening).alias("begin"), F.char_length(body).alias("length"))).alias("loss"),
    )
    inside = Window.partitionBy("conv_id", "window").orderBy("piece.new", F.when(F.col("piece.new"), F.lit(False)).otherwise(F.col("piece.spoken")), "piece.place")
    pieces = placed.select("conv_id", "window", piece.alias("piece"))
    pieces = pieces.withColumn("n", F.row_number().over(inside)).withColumn(
        "before", F.sum(F.char_length("piece.text")).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.char_length("piece.text")
    )
    loss = F.when(F.col("piece.loss").isNotNull(), F.struct((F.col("before") + F.col("piece.loss.begin")).alias("begin"), F.col("piece.loss.length").cast("long").alias("length")))
    return pieces.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n", "piece.text"))), lambda p: p.text), "").alias("text"),
        F.sum(F.when(F.col("piece.new"), 0).otherwise(1)).alias("repeated"),
        F.sort_array(F.collect_list(loss)).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """The conversations in formatted windows: conv_id, turns (role and text, in order), learned
    (the texts under the loss mask, in order) and formatted_chars."""
    marked = F.slice(F.split("text", "</>"), F.col("repeated") + 1, F.size(F.split("text", "</>")) - 1 - F.col("repeated"))
    turns = F.transform(
        marked,
        lambda t: F.struct(
            unescaped(F.substring_index(F.substr(t, F.lit(2)), ">", 1)).alias("role"),
            unescaped(F.substr(t, F.instr(t, F.lit(">")) + 1)).alias("text"),
        ),
    )
    learned = F.transform("loss", lambda s: unescaped(F.substr(F.col("text"), (s.begin + 1).cast("int"), s.length.cast("int"))))
    each = F.struct("window", turns.alias("turns"), learned.alias("learned"))
    return (
        windows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(each)).alias("w"), F.sum(F.char_length("text")).alias("formatted_chars"))
        .select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.learned").alias("learned"), "formatted_chars")
    )
