"""Exact duplicates, found by splitting documents on successive pieces of their text.

This is a most-significant-digit radix partition that runs as Spark jobs. All documents begin
in one group. Each round splits every group by the next piece of text (the digit); documents
that are alone in their new group are finished, and so are groups whose texts have ended:
their members are equal, piece by piece, without any digest being trusted. Digits grow eightfold
from round to round, so a text of n characters takes a logarithmic number of rounds.

Per round, tasks first count the groups they see, so a text copied a million times reaches the
shuffle as one row per task; the counts then return to the members by a join whose hot keys
adaptive execution splits. Only texts that still share all pieces so far go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochal.llm.scratch import Scratch, numbered

FIRST_DIGIT = 64
DIGIT_GROWTH = 8


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", "")


def _split(rows: DataFrame, width: int) -> DataFrame:
    """The groups of two or more that the next ``width`` characters of ``rest`` make."""
    return (
        rows.groupBy("part", "digit", "ended")
        .agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("next"))
        .filter(F.col("n") > 1)
        .drop("n")
    )


def _digit(rest: Column, width: int) -> list[Column]:
    return [F.substring(rest, 1, width).alias("digit"), (F.char_length(rest) <= width).alias("ended")]


def equal_texts(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Groups of equal texts. ``texts`` holds ``row`` (unique) and ``rest`` (the text); the result
    has row and part, one row for each text that equals another one."""
    width, level = FIRST_DIGIT, 0
    heads = scratch.save(texts.select("row", F.lit(0).cast("long").alias("part"), *_digit(F.col("rest"), width)), "heads")
    keys = ["part", "digit", "ended"]
    placed = heads.join(_split(heads, width), keys).select("row", F.col("next").alias("part"), "ended")
    placed = scratch.save(placed, "placed-0")
    done = placed.filter("ended").select("row", "part")
    open_rows = placed.filter("not ended").select("row", "part")
    # At scale neither side is small. Saying so keeps the plan, and its use of disk, alike at every size.
    left = texts.join(open_rows.hint("merge"), "row").select("row", "part", F.expr(f"substring(rest, {width + 1})").alias("rest"))
    while True:
        left = scratch.save(left, f"left-{level}")
        if left.isEmpty():
            return done
        if level:
            scratch.drop(f"left-{level - 1}")
        level, width = level + 1, width * DIGIT_GROWTH
        digits = left.select("row", "part", "rest", *_digit(F.col("rest"), width))
        placed = digits.join(_split(digits, width), keys).select(
            "row",
            F.col("next").alias("part"),
            "ended",
            F.when(~F.col("ended"), F.expr(f"substring(rest, {width + 1})")).alias("rest"),
        )
        placed = scratch.save(placed, f"placed-{level}")
        done = done.union(placed.filter("ended").select("row", "part"))
        left = placed.filter("not ended").select("row", "part", "rest")


def mark_exact_duplicates(docs: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when they agree after removal of ASCII white space; null counts as empty, and
    empty texts equal each other. Of equal texts the row with the most characters in its original
    text stays, then the smallest doc_id (null last), then the first row. ``docs`` needs doc_id and
    text, and may hold repeated rows; other columns are ignored. Returns one row per input row:
    row, doc_id, keep_id (doc_id of the row that stays), group_size, kept, text_sha256 (of the
    text without white space, in UTF-8). An empty table gives an empty result.
    """
    scratch = scratch or Scratch(docs.sparkSession, "exact")
    return mark_numbered(numbered(docs, scratch, ["doc_id", "text"]), scratch)


def mark_numbered(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``mark_exact_duplicates`` for a table with ``row`` and ``doc`` (see ``numbered``)."""
    groups = equal_texts(rows.select("row", without_space(F.col("doc.text")).alias("rest")), scratch)
    facts = rows.select(
        "row",
        F.col("doc.doc_id").alias("doc_id"),
        F.char_length(F.coalesce("doc.text", F.lit(""))).alias("n_chars"),
        F.sha2(without_space(F.col("doc.text")).cast("binary"), 256).alias("text_sha256"),
    )
    found = facts.join(groups, "row", "left").withColumn("shared", F.col("part").isNotNull())
    # Without a part of their own, all single documents would meet in one task of the last join.
    members = scratch.save(found.withColumn("part", F.coalesce("part", "row")), "members")
    rank = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    best = (
        members.filter("shared")
        .groupBy("part")
        .agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("size"))
    )
    alone = F.col("size").isNull()
    return members.join(best, "part", "left").select(
        "row",
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("best.row"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of equal texts, all its columns unchanged."""
    scratch = Scratch(docs.sparkSession, "exact")
    rows = numbered(docs, scratch)
    kept = mark_numbered(rows, scratch).filter("kept").select("row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
