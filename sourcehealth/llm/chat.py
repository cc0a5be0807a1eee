"""Chat training samples: each dialogue once from the view of each of its speakers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
START, END = "<|im_start|>", "<|im_end|>"


def _head(role: Column | str, name: Column | None = None) -> Column:
    named = F.lit("") if name is None else F.coalesce(F.concat(F.lit(" name="), name), F.lit(""))
    return F.concat(F.lit(START), role if isinstance(role, Column) else F.lit(role), named, F.lit("\n"))


def _body(content: Column) -> Column:
    """What a speaker says, with its end mark; marks inside the text are broken up."""
    return F.concat(F.replace(content, F.lit("<|"), F.lit("< |")), F.lit(END))


def perspectives(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per dialogue and speaker: ``conv_id, speaker, messages, text, trained_spans``.

    Every view holds the whole dialogue, however long.  The speaker's turns become
    the assistant's and are trained on; every other speaker's become those of a
    user with that name; system turns stay and have no view of their own.
    ``messages`` holds ``role, name, content, trained``, ``text`` the rendered
    dialogue and ``trained_spans`` the character ranges (``start, stop``) that count
    for the loss, end marks included.

    Turns go by number, then role and text; turns without a number come first.
    Repeated rows count once. A null text is empty; a null role is a user without
    a name and has no view. Rows without a conversation id are left out, as is a
    dialogue in which only the system speaks.
    """
    turns = conversations.where(F.col(f"`{conv_col}`").isNotNull()).select(
        F.col(f"`{conv_col}`").alias("conv_id"), F.struct(F.col(f"`{turn_col}`").alias("turn"), F.col(f"`{role_col}`").alias("role"),
                                                        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("content")).alias("said"))
    in_order = Window.partitionBy("conv_id").orderBy("said")
    role = F.col("said.role")
    system = role.eqNullSafe(F.lit(SYSTEM))
    # Where a turn stands in its own speaker's view: as in a view of nobody, but each earlier turn of the speaker has the other head.
    shown = F.when(system, _head(SYSTEM)).otherwise(_head("user", role))
    own, body = _head("assistant"), F.length(_body(F.col("said.content")))
    placed = (
        turns.withColumn("repeated", F.lag("said").over(in_order).eqNullSafe(F.col("said"))).where("not repeated")
        .withColumn("before", F.coalesce(F.sum(F.length(shown) + body + 1).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("own_before", F.row_number().over(Window.partitionBy("conv_id", role).orderBy("said")) - 1)
        .withColumn("start", (F.col("before") - F.col("own_before") * (F.length(shown) - F.length(own)) + F.length(own)).cast("int"))
        .select("conv_id", F.struct("said", F.struct("start", (F.col("start") + body).alias("stop")).alias("span")).alias("turn"))
    )
    dialogues = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    speakers = F.array_distinct(F.filter(F.col("turns")["said"]["role"], lambda name: name.isNotNull() & (name != SYSTEM)))
    views = dialogues.select("conv_id", "turns", F.explode(speakers).alias("speaker"))

    def seen(turn: Column) -> Column:
        said = turn["said"]
        trained, system = said["role"].eqNullSafe(F.col("speaker")), said["role"].eqNullSafe(F.lit(SYSTEM))
        return F.struct(F.when(trained, "assistant").when(system, SYSTEM).otherwise("user").alias("role"),
                        F.when(~trained & ~system, said["role"]).alias("name"), said["content"].alias("content"), trained.alias("trained"))

    rendered = F.transform("messages", lambda m: F.concat(_head(m["role"], m["name"]), _body(m["content"]), F.lit("\n")))
    return views.withColumn("messages", F.transform("turns", seen)).select(
        "conv_id", "speaker", "messages", F.array_join(rendered, "").alias("text"),
        F.transform(F.filter("turns", lambda turn: turn["said"]["role"].eqNullSafe(F.col("speaker"))), lambda turn: turn["span"]).alias("trained_spans"))
