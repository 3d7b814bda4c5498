"""Multi-party dialogues rendered from each participant's perspective.

For every participant, the dialogue is written with that speaker as the
assistant and all others as named users. Training on a rendering teaches the
assistant's turns only: their places in the text are listed beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NARRATORS = ("system", "tool")  # they set the scene, and are nobody's perspective
PART_CHARS = 1 << 20  # of rendered text, after which a dialogue goes on in a further part
BEGIN, END = "<|im_start|>", "<|im_end|>\n"
_MARK = r"<\|(im_start|im_end)\|>"


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conversation, perspective, part, messages, text, trained)``.

    ``messages`` lists ``(role, name, content)`` in turn order, ``text`` is
    their rendering, and ``trained`` the ``(begin, length)`` of what the
    assistant says in it, in characters from 0, end mark included.

    A dialogue is one part, 0, unless its rendering is longer than
    ``PART_CHARS``: the next message then begins a further part, in which all
    earlier system messages are repeated. Repeated rows count once; rows that
    share a turn follow each other by speaker and text; a null turn comes first.
    A null speaker is a user without a name and has no perspective; a null text
    is an empty one. A dialogue of narrators only has no rows, as has one with a
    null id. Other columns are ignored; an empty table gives an empty result.

    Marks within a text or name are written with spaces (``<| im_end |>``), and
    line breaks in a name as spaces, so that nobody can open or close a turn.
    """
    def harmless(column: str):
        return F.regexp_replace(F.col(column).cast("string"), _MARK, "<| $1 |>")

    rows = turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("double").alias("turn"),
        F.regexp_replace(harmless(speaker_col), r"[\r\n]", " ").alias("speaker"), F.coalesce(harmless(text_col), F.lit("")).alias("said"),
    ).where("conversation is not null").distinct()
    # Each message's length as others than its speaker see it, and the length of all before it.
    name = F.coalesce(F.when(F.col("speaker").isin(*NARRATORS), F.length("speaker")).otherwise(
        F.length("speaker") + len("user name=")), F.lit(len("user")))
    dialogue = Window.partitionBy("conversation")
    earlier = dialogue.orderBy("turn", "speaker", "said").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("size", (F.length("said") + name + len(BEGIN + "\n" + END)).cast("long"))
    placed = placed.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    placed = placed.withColumn("home", F.floor(F.col("before") / PART_CHARS))
    placed = placed.withColumn("last", F.max("home").over(dialogue)).withColumn("part", F.explode(
        F.when(F.col("speaker") == "system", F.sequence("home", "last")).otherwise(F.array("home"))))
    repeated = F.col("home") < F.col("part")
    parts = placed.groupBy("conversation", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "said", "before"))).alias("turns"),
        (F.coalesce(F.sum(F.when(repeated, F.col("size"))), F.lit(0)) - F.min(F.when(~repeated, F.col("before")))).alias("shift")
    ).where("shift is not null")  # a long message can pass over whole parts
    own = rows.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*NARRATORS))
    people = own.select(F.col("conversation").alias("of"), F.col("speaker").alias("perspective")).distinct()

    def message(turn):
        speaker = turn["speaker"]
        role = (F.when(speaker == F.col("perspective"), "assistant").when(speaker.isin(*NARRATORS), speaker)
                .otherwise("user"))
        return F.struct(role.alias("role"), F.when(role == "user", speaker).alias("name"), turn["said"].alias("content"))

    def head(m):
        return F.concat(F.lit(BEGIN), m["role"], F.coalesce(F.concat(F.lit(" name="), m["name"]), F.lit("")), F.lit("\n"))

    rendered = parts.join(people, F.col("conversation") == F.col("of")).withColumn("messages", F.transform("turns", message))
    # The speaker's own messages have another head than the one that others see.
    longer = len("assistant") - len("user name=") - F.length("perspective")
    trained = F.transform(F.filter("turns", lambda t: t["speaker"] == F.col("perspective")), lambda t, k: F.struct(
        (t["before"] + F.col("shift") + k * longer + len(BEGIN + "assistant\n")).cast("int").alias("begin"),
        (F.length(t["said"]) + len(END)).alias("length")))
    return rendered.select(
        "conversation", "perspective", "part", "messages",
        F.array_join(F.transform("messages", lambda m: F.concat(head(m), m["content"], F.lit(END))), "").alias("text"),
        trained.alias("trained"))
