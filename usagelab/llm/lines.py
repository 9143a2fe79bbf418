"""Remove lines that occurred before, exactly or with one character changed.

Lines one edit apart become equal when the edited place is cut out of both.
Cutting out every single character of every line would cost far too much, so
lines first meet with a whole window cut out: a few keys for each line.  Only
lines that share such a key with a different line go on, with ever smaller
windows until all are short, and at last with each single character of the
window cut out in turn.  All of this runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelab.llm.order import with_order_key
from usagelab.session import reliable_checkpoint

#: A filter of 16 million bits, held as rows of 64 bits; small enough to broadcast.
FILTER_ROWS = 1 << 18
#: Shorter lines count as repeated only if they are equal.
NEAR_CHARS = 16
#: So many of the most common lines are looked up without a shuffle; any other line has less than a thousandth of all rows.
COMMON_LINES = 1000


def cut_windows(rows: DataFrame) -> DataFrame:
    """Each row once for every window of its ``text``: ``key`` stands for the old key and the text around the window.

    ``before`` and ``after`` are the characters on either side.  A window has
    a power of two of characters and a text has four to seven of them.  A text
    also gets the windows of one a character shorter where those differ, so
    that texts of unequal length can meet.
    """
    power = "greatest(length(bin({0})) - 3, 0)"
    same = f"{power} = {power.replace('{0}', '{0} - 1')} AND {{0}} % shiftleft(1, {power}) > 0".format("chars")
    sized = (rows.withColumn("chars", F.char_length("text"))
             .withColumn("like", F.explode(F.expr(f"CASE WHEN {same} THEN array(chars) ELSE array(chars, chars - 1) END")))
             .withColumn("size", F.expr(f"shiftleft(1, {power.format('`like`')})")).withColumn("last", F.expr("int(`like` div size) - 1")))
    windows = F.array(*[F.when(F.col("last") >= i, F.struct(
        F.expr(f"xxhash64(key, size, {i}, substring(text, 1, {i} * size), substring(text, chars - (last - {i}) * size + 1))").alias("key"),
        F.expr(f"{i} * size").alias("before"), F.expr(f"(last - {i}) * size").alias("after"))) for i in range(7)])
    return sized.select("hash", "place", "text", F.explode(windows).alias("window")).where("window IS NOT NULL").select("hash", "place", "text", "window.*")


def shared_keys(windows: DataFrame) -> DataFrame:
    """Keys that different lines have."""
    return windows.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high").select("key")


def inner_texts(windows: DataFrame) -> DataFrame:
    """The text of each window, once for each line, with the line's first place."""
    inner = F.expr("substring(text, before + 1, char_length(text) - before - after)")
    return windows.groupBy("hash", "key").agg(F.min("place").alias("place"), F.first(inner).alias("text"))


def bit_rows(keys: DataFrame) -> DataFrame:
    """``word, bits``: a bit is set for each key; at most FILTER_ROWS rows."""
    return keys.groupBy(F.pmod(F.shiftright("key", 6), F.lit(FILTER_ROWS)).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(key & 63))")).alias("bits"))


def near_lines(lines: DataFrame) -> DataFrame:
    """``place``: the first places of lines that are one edit away from an earlier line."""
    usable = lines.where(F.char_length("line") >= NEAR_CHARS)
    windows = cut_windows(usable.select("hash", "place", F.lit(0).alias("key"), F.col("line").alias("text")))
    # texts are read again rather than shuffled: the filter leaves few of them
    hits = (windows.withColumn("word", F.pmod(F.shiftright("key", 6), F.lit(FILTER_ROWS))).join(F.broadcast(bit_rows(shared_keys(windows))), "word")
            .where("shiftright(bits, int(key & 63)) & 1 = 1"))
    inner = reliable_checkpoint(inner_texts(hits))
    short = inner.where(F.char_length("text") <= NEAR_CHARS)
    while not inner.where(F.char_length("text") > NEAR_CHARS).isEmpty():  # each round at least halves the longest
        # smaller windows within those that lines share; texts at the limit may have a partner on either side
        windows = cut_windows(inner.where(F.char_length("text") >= NEAR_CHARS))
        inner = reliable_checkpoint(inner_texts(windows.join(shared_keys(windows), "key")))
        short = short.unionByName(inner.where(F.char_length("text") <= NEAR_CHARS))
    # one character cut out, or the place where the other line has one more
    variants = F.expr("""concat(
        transform(sequence(1, char_length(text)), i -> xxhash64(key, i, substring(text, 1, i - 1), substring(text, i + 1))),
        transform(sequence(1, char_length(text) + 1), i -> xxhash64(key, i, substring(text, 1, i - 1), substring(text, i))))""")
    cut = short.where("text <> ''").select("place", "text", F.explode(variants).alias("variant"))
    first = cut.groupBy("variant").agg(F.min(F.struct("place", "text")).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    return (cut.join(first, "variant").where("place > first.place")
            .where(F.levenshtein(F.col("text"), F.col("first.text"), 1) >= 0).select("place").distinct())


def equal_lines(lines: DataFrame) -> DataFrame:
    """``place``: the places of lines that an earlier line equals.

    The rows of a very common line would all meet in one task.  Its first
    place is broadcast instead, and its rows are dealt out evenly.
    """
    first = lines.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("lines")).where("lines > 1")
    common = first.orderBy(F.desc("lines"), "hash").limit(COMMON_LINES).select("hash", F.col("first").alias("common"))
    dealt = (lines.select("hash", "place").join(F.broadcast(common), "hash", "left")
             .select("place", "common", F.when(F.col("common").isNull(), F.col("hash")).otherwise(F.xxhash64("place")).alias("hash")))
    return dealt.join(first, "hash", "left").where(F.col("place") > F.coalesce("common", "first")).select("place")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` cut to its new lines, and ``n_lines`` and ``n_removed`` added; all rows stay.

    A line goes if an earlier line equals it, or if both have at least
    NEAR_CHARS characters and the earlier one is a single inserted, deleted or
    replaced character away.  Earlier means in a document of smaller
    ``doc_id``, or before in the same one; it does not matter whether the
    earlier line stays itself.  Blank lines always stay.  A null text stays
    null and has no lines.  Rows that share an id, or have none, are ordered
    by text, so a repeated row loses its lines to the first.
    """
    keyed = with_order_key(docs, "__key").drop("n_lines", "n_removed")
    lines = (keyed.select("__key", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.trim("line") != "")
             .select(F.struct("__key", "at").alias("place"), "line", F.xxhash64("line").alias("hash")))
    gone = equal_lines(lines).union(near_lines(lines)).groupBy("place.__key").agg(F.collect_set("place.at").alias("__gone"))
    parts = F.split("text", "\n")
    left = F.array_join(F.filter(parts, lambda line, at: ~F.array_contains("__gone", at)), "\n")
    return keyed.join(gone, "__key", "left").select(
        *[F.when(F.col("__gone").isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else F.col(c) for c in keyed.columns if c != "__key"],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)).alias("n_lines"),
        F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")).alias("n_removed"))
