"""Chat transcripts as training texts in windows of bounded length, with a loss mask.

Prefix sums of the turns' tokens cut a conversation between turns. Each window after the first repeats the
system turn and as much of the last turns as still fits. Repeated turns carry no loss, so each answer of the
assistant is learned once. Control strings inside texts are escaped, and the windows can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwatch.session import new_run_dir

START, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"
BUDGET = 2048
HISTORY = 512
TURN_TOKENS = 4  # what the marks of a turn cost
BLOCK_TURNS = 1024
IS_HEAD = "start = 0 and role = 'system'"
# What follows the first bracket of control strings, in this template and in common others.
CONTROL = r"(?=\||/?s>|/?INST\]|/?<?/?SYS>>)"


def escaped(text: Column) -> Column:
    """The text with one backslash more after the first bracket of each control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2")


def tokens(text: Column) -> Column:
    """An estimate of a text's tokens: words and single marks."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def placed(conversations: DataFrame) -> DataFrame:
    """Turns with their tokens, how many tokens stand before them, and those of the conversation's system turn."""
    text = lambda name: escaped(F.coalesce(name, F.lit("")))
    size = (tokens(F.coalesce("text", F.lit(""))) + TURN_TOKENS).cast("long")
    turns = conversations.select("conv_id", "turn", text("role").alias("role"), text("text").alias("text"), size.alias("size"))
    # Sums of blocks first, so that a very long conversation isn't summed in one task.
    turns = turns.withColumn("block", F.floor(F.coalesce("turn", F.lit(0)) / BLOCK_TURNS))
    order = ["turn", "role", "text"]
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("size").alias("total"))
    blocks = blocks.withColumn("before", F.sum("total").over(Window.partitionBy("conv_id").orderBy("block")) - F.col("total"))
    rows = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = turns.withColumn("inside", F.sum("size").over(rows) - F.col("size"))
    found = inside.join(blocks, ["conv_id", "block"]).select("conv_id", "block", "role", "text", "size", (F.col("before") + F.col("inside")).alias("start"))
    # Joined by block, so that a very long conversation isn't joined in one task.
    heads = blocks.select("conv_id", "block").join(found.where(IS_HEAD).select("conv_id", F.col("size").alias("head")), "conv_id")
    return found.join(heads, ["conv_id", "block"], "left").drop("block").fillna(0, ["head"])


def windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training texts of conversations: conv_id, window, formatted, repeated, loss.

    Turns are ordered by turn, then role and text; null roles and texts count as empty. ``repeated`` is how
    many turns at the head were in earlier windows. ``loss`` holds the spans (start, end) of what the
    assistant says for the first time, in code points. A window exceeds ``budget`` tokens only where the
    system turn and a single long turn need it. Repeated rows are turns of their own.
    """
    is_head, start, head = F.expr(IS_HEAD), F.col("start"), F.col("head")
    turns = placed(conversations).withColumn("own", F.when(is_head, 0).otherwise(F.col("size")))
    # Only the last turn that starts in a stride can exceed the budget; it then gets a window of its own.
    stride = F.greatest(F.lit(1), F.lit(budget - history) - head)
    turns = turns.withColumn("stride", F.floor(F.greatest(F.lit(0), start - head) / stride))
    inside = Window.partitionBy("conv_id", "stride")
    total, last = F.sum("own").over(inside), F.max("start").over(inside)
    alone = (start == last) & (total + head > budget) & (total > F.col("own"))
    turns = turns.withColumn("window", 2 * F.col("stride") + alone.cast("long"))
    # Stored, as windows, system turns and repeated turns are all built from it.
    folder = new_run_dir(conversations.sparkSession, "chats")
    turns.drop("stride").write.parquet(folder)
    turns = conversations.sparkSession.read.parquet(folder)
    cells = turns.groupBy("conv_id", "window").agg(F.min("start").alias("base"), F.sum("own").alias("new"), F.max("head").alias("head"))
    room = F.greatest(F.lit(0), F.least(F.lit(history), F.lit(budget) - F.col("new") - head))
    later = cells.where("base > 0").select("conv_id", F.col("window").alias("later"), "base", F.greatest(F.lit(0), F.col("base") - room).alias("since"))
    row = lambda df, window, part: df.select("conv_id", F.col(window).alias("window"), F.lit(part).alias("part"), "start", "role", "text")
    heads = row(turns.where(is_head).drop("window").join(later.select("conv_id", "later"), "conv_id"), "later", 0)
    # Repeated turns can come from several windows, so they are found by their place.
    near = lambda place: F.floor(place / max(history, 1))
    places = later.where("since < base").withColumn("near", F.explode(F.sequence(near(F.col("since")), near(F.col("base") - 1))))
    again = turns.where(~is_head).drop("window").withColumn("near", near(start)).join(places, ["conv_id", "near"])
    repeats = row(again.where((start >= F.col("since")) & (start < F.col("base"))), "later", 1)
    parts = row(turns, "window", 2).unionByName(heads).unionByName(repeats)

    lead = F.concat(F.lit(START), "role", F.lit(MIDDLE))
    shown = parts.select("conv_id", "window", "part", "start", "role", lead.alias("lead"), "text")
    length = F.char_length("lead") + F.char_length("text") + len(END)
    before = Window.partitionBy("conv_id", "window").orderBy("part", "start").rowsBetween(Window.unboundedPreceding, 0)
    at = F.sum(length).over(before) - F.char_length("text") - len(END)
    learned = (F.col("part") == 2) & (F.col("role") == "assistant")
    turn = F.struct("part", "start", at.alias("at"), F.char_length("text").alias("n"), learned.alias("learned"), F.concat("lead", "text", F.lit(END)).alias("shown"))
    grouped = shown.select("conv_id", "window", turn.alias("t")).groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return grouped.select(
        "conv_id",
        "window",
        F.array_join(F.transform("t", lambda x: x["shown"]), "").alias("formatted"),
        F.size(F.filter("t", lambda x: x["part"] < 2)).alias("repeated"),
        F.transform(F.filter("t", lambda x: x["learned"]), lambda x: F.struct(x["at"].alias("start"), (x["at"] + x["n"]).alias("end"))).alias("loss"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Add to windows what they say: ``turns`` (role, text) that are new in them, and ``learned`` texts."""
    shown = F.split("formatted", r"<\|end\|>")
    new = F.slice(shown, F.col("repeated") + 1, F.size(shown) - 1 - F.col("repeated"))
    side = lambda x, i: unescaped(F.element_at(F.split(F.substr(x, F.lit(len(START) + 1)), r"<\|text\|>"), i))
    turns = F.transform(new, lambda x: F.struct(side(x, 1).alias("role"), side(x, 2).alias("text")))
    learned = F.transform("loss", lambda x: unescaped(F.substr("formatted", (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int"))))
    return formatted.withColumns({"turns": turns, "learned": learned})


def digests(formatted: DataFrame) -> DataFrame:
    """What windows say, read back per conversation.

    Columns: conv_id, n_turns, turns_sha256 (role and text of each turn, each with a line break),
    loss_chars and loss_sha256 (all text under the loss mask) and formatted_chars.
    """
    said = read_back(formatted).select(
        "conv_id",
        F.char_length("formatted").alias("chars"),
        F.struct("window", "turns", "learned").alias("w"),
    )
    whole = said.groupBy("conv_id").agg(F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("w")).alias("w"))
    turns, loss = F.flatten(F.col("w.turns")), F.array_join(F.flatten(F.col("w.learned")), "")
    text = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda x: F.sha2(F.encode(x, "UTF-8"), 256)
    return whole.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        digest(text).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        digest(loss).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
