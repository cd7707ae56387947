"""Format conversations as training windows that stay within a token budget.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
A window is the leading system turn, the last turns before its span as far as
they fit the history budget, and the span itself. Only assistant texts of the
span are trained on, so each is a target once, however often it is repeated.

A turn is written as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a
newline. Inside roles and texts `<|` becomes `<||`, so no text can look like a
mark, and the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 512
START, END, LINE = "<|im_start|>", "<|im_end|>", "<|n|>"


def escaped(text: Column) -> Column:
    """text without anything that could be read as a mark."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    """The text that was escaped."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: str | None = None) -> DataFrame:
    """One row per window: conv_id, window, formatted, n_repeated, loss_spans, n_tokens.

    n_repeated turns at the beginning of `formatted` were in earlier windows.
    loss_spans are the starts (from 0) and lengths, in code points, of the
    texts to train on.

    tokens names a column with the number of tokens of each text. Where it is
    null or not given, a text counts as many as it has bytes in UTF-8, since no
    vocabulary makes more of it; so does what formatting adds to a turn. A
    window therefore exceeds the budget only if it holds a single turn that is
    too long by itself, or a system turn that leaves no room.

    Turns go by `turn`, nulls first, then by role and text; a null role
    or text is empty, a null conv_id is a conversation like others, and
    repeated rows are turns of their own. Other columns are ignored.
    """
    talk = Window.partitionBy("conv_id")
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        (F.col(tokens) if tokens else F.lit(None)).cast("long").alias("counted"))
    turns = turns.withColumn("n", F.row_number().over(talk.orderBy("turn", "role", "text", "counted"))).select(
        "conv_id", "n", (F.col("role") == "assistant").alias("target"),
        ((F.col("n") == 1) & (F.col("role") == "system")).alias("lead"),
        F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE)), F.lit("\n")).alias("opening"),
        escaped(F.col("text")).alias("body"), F.octet_length("text").alias("bytes"), "counted",
    )
    turns = turns.withColumn("rendered", F.concat("opening", "body", F.lit(END + "\n"))).withColumn(
        "tokens", F.octet_length("rendered") - F.col("bytes") + F.coalesce("counted", "bytes")).drop("bytes", "counted")
    counted = F.when(F.col("lead"), F.lit(0)).otherwise(F.col("tokens"))
    spans = (
        turns.withColumn("stop", F.sum(counted).over(talk.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("begin", F.col("stop") - counted)
        .withColumn("room", F.greatest(budget - history - F.coalesce(F.max(F.when(F.col("lead"), F.col("tokens"))).over(talk), F.lit(0)), F.lit(1)))
        .withColumn("block", F.floor(F.col("begin") / F.col("room")))
        # a turn that crosses the end of its block makes a span of its own, so that no span outgrows the room
        .withColumn("span", 2 * F.col("block") + (F.col("stop") > (F.col("block") + 1) * F.col("room")).cast("long"))
    )
    # a turn is repeated in every later window whose span begins before the history budget is used up
    starts = F.when(F.col("span") != F.lag("span", 1, -1).over(talk.orderBy("n")), F.col("span"))
    soon = talk.orderBy("begin").rangeBetween(1, history)
    repeats = F.when(F.col("lead"), F.array_except("spans", F.array("span"))).otherwise(F.col("next_spans"))
    shown = (
        spans.withColumn("starts", starts).withColumn("next_spans", F.collect_set("starts").over(soon))
        .withColumn("spans", F.collect_set("span").over(talk))
        .withColumn("window", F.explode(F.concat(F.array("span"), repeats)))
        .withColumn("repeated", F.col("window") != F.col("span"))
    )
    before = Window.partitionBy("conv_id", "window").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    placed = shown.withColumn("at", F.coalesce(F.sum(F.char_length("rendered")).over(before), F.lit(0)) + F.char_length("opening"))
    loss = F.when(F.col("target") & ~F.col("repeated"), F.struct(F.col("at").alias("start"), F.char_length("body").cast("long").alias("length")))
    return placed.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "rendered"))), lambda t: t["rendered"]), "").alias("formatted"),
        F.count_if("repeated").alias("n_repeated"),
        F.array_sort(F.collect_list(loss)).alias("loss_spans"),
        F.sum("tokens").alias("n_tokens"),
    )


def read_turns(formatted: Column, n_repeated: Column) -> Column:
    """The (role, text) turns of a formatted window, without those repeated from earlier ones."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.char_length(role) + 2, F.char_length(part) - F.char_length(role) - len(END) - 2)
        return F.struct(unescaped(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, n_repeated.cast("int") + 2, F.size(parts)), turn)


def conversation_digests(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """What the formatted windows of each conversation hold, read back from them.

    turns_sha256 covers role, newline, text, newline of every turn;
    loss_sha256 the texts to train on, with nothing between them.
    """
    def joined(column: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("window", column))), lambda w: w[column]), "")

    windows = format_windows(conversations, budget, history).select(
        "conv_id", "window", F.char_length("formatted").alias("chars"), read_turns(F.col("formatted"), F.col("n_repeated")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "").alias("loss"),
    ).withColumn("said", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""))
    return windows.groupBy("conv_id").agg(
        F.sum(F.size("turns")).cast("long").alias("n_turns"),
        F.sha2(joined("said"), 256).alias("turns_sha256"),
        F.sum(F.char_length("loss")).cast("long").alias("loss_chars"),
        F.sha2(joined("loss"), 256).alias("loss_sha256"),
        F.sum("chars").cast("long").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
