"""Chat formatting: the best branch of each reply tree as one training text.

Self-joins follow every message up to its root, doubling the distance each
time.  Of the branches from a root to a leaf the one with the highest total
score is chosen and written with one mark before and one after each turn.
Marks that occur inside a text are escaped, so the turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import run_folder

OPEN, CLOSE = "<s>", "</s>\n"
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into every mark, and one more into marks that have some."""
    return F.regexp_replace(text, r"<(\\*)(/?s>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?s>)", "<$1$2")


def reply_chain(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Conversations without branches as reply trees: every turn answers the one before it.

    Turns with the same number follow each other by role and text.
    """
    order = Window.partitionBy("tree_id").orderBy(turn_col, "role", "text")
    numbered = turns.select(F.col(conv_col).alias("tree_id"), turn_col, "role", "text").withColumn(
        "message_id", F.row_number().over(order).cast("long")
    )
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.select("tree_id", "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def best_turns(messages: DataFrame) -> DataFrame:
    """``tree_id``, ``message_id`` and place ``at``, from 0 at the root, of each message of the best branches.

    A branch's score is the sum of its messages' scores, null counting as 0; of
    equal branches the one with the smallest leaf id wins.  A message whose
    parent is missing is a root.  Messages that answer each other in a circle
    have no root and are left out.  Message ids are unique within a tree.

    Table ``k`` links each message to the one 2**k above it, so what is stored
    grows with the messages times the logarithm of the longest branch.
    """
    spark, folder = messages.sparkSession, run_folder(messages.sparkSession, "chat_branches")
    nodes = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    above = nodes.select(F.col("tree_id").alias("_tree"), F.col("message_id").alias("_id"))
    known = nodes.join(above, F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("parent_id") == F.col("_id")), "left")
    known.select("tree_id", "message_id", F.col("_id").alias("up"), F.lit(1).alias("turns"), "score").write.parquet(f"{folder}/0")
    step, before = 0, None
    while True:
        paths = spark.read.parquet(f"{folder}/{step}")
        climbing = paths.where("up is not null").count()
        if climbing in (0, before):  # no message reached a root in this step: the rest go round in circles
            break
        upper = paths.select(*(F.col(c).alias(f"_{c}") for c in paths.columns))
        climbed = paths.where("up is not null").join(
            upper, F.col("tree_id").eqNullSafe(F.col("_tree_id")) & (F.col("up") == F.col("_message_id"))
        ).select(
            "tree_id", "message_id", F.col("_up").alias("up"),
            (F.col("turns") + F.col("_turns")).alias("turns"), (F.col("score") + F.col("_score")).alias("score"),
        )
        step, before = step + 1, climbing
        paths.where("up is null").unionByName(climbed).write.parquet(f"{folder}/{step}")
    answered = nodes.where("parent_id is not null").select(F.col("tree_id").alias("_tree"), F.col("parent_id").alias("_id")).distinct()
    leaves = paths.where("up is null").join(
        answered, F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("message_id") == F.col("_id")), "left_anti"
    )
    leaf = F.struct("message_id", (F.col("turns") - 1).alias("at"))
    found = leaves.groupBy("tree_id").agg(F.min_by(leaf, F.struct(-F.col("score"), "message_id")).alias("leaf")).select("tree_id", "leaf.*")
    for k in reversed(range(step)):
        links = spark.read.parquet(f"{folder}/{k}").where("up is not null").select(
            F.col("tree_id").alias("_tree"), F.col("message_id").alias("_id"), "up"
        )
        own = F.struct("message_id", "at")
        upper = F.struct(F.col("up").alias("message_id"), (F.col("at") - (1 << k)).alias("at"))
        found = found.join(
            links, F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("message_id") == F.col("_id")), "left"
        ).select("tree_id", F.inline(F.when(F.col("up").isNull(), F.array(own)).otherwise(F.array(own, upper))))
    return found


def best_branches(messages: DataFrame) -> DataFrame:
    """``tree_id`` and ``branch``, the message ids from the root to the leaf of the best branch."""
    turns = best_turns(messages).groupBy("tree_id").agg(F.array_sort(F.collect_list(F.struct("at", "message_id"))).alias("turns"))
    return turns.select("tree_id", F.col("turns.message_id").alias("branch"))


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per tree: ``tree_id``, ``formatted`` and ``learned``.

    ``learned`` lists the texts a model learns from: ``start`` and ``length`` in
    characters of ``formatted``, and for readers the number of the ``turn`` and the
    ``offset`` inside it.  Null roles and texts count as empty; columns other than
    those of :func:`reply_chain` are ignored.
    """
    places = best_turns(messages).select(F.col("tree_id").alias("_tree"), "at", F.col("message_id").alias("_id"))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = messages.select("tree_id", "message_id", role.alias("role"), text.alias("text"))
    chosen = own.join(places, F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("message_id") == F.col("_id"))).select(
        "tree_id", "at", (F.col("role") == LEARNED_ROLE).alias("learned"),
        F.concat(F.lit(OPEN), F.url_encode("role"), F.lit("\n")).alias("head"), escape(F.col("text")).alias("body"),
    )
    before = Window.partitionBy("tree_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    offset, length = F.length("head").cast("long"), F.length("body").cast("long")
    start = F.coalesce(F.sum(offset + length + len(CLOSE)).over(before), F.lit(0)) + offset
    span = F.struct(start.alias("start"), length.alias("length"), F.col("at").cast("long").alias("turn"), offset.alias("offset"))
    turns = chosen.select("tree_id", "at", F.concat("head", "body", F.lit(CLOSE)).alias("text"), F.when(F.col("learned"), span).alias("span"))
    chats = turns.groupBy("tree_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "text"))).alias("turns"), F.array_sort(F.collect_list("span")).alias("learned")
    )
    return chats.select("tree_id", F.array_join("turns.text", "").alias("formatted"), "learned")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat as an array of role and text."""
    parts = F.split(formatted, CLOSE)
    heads = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.substring_index(part, "\n", 1))
    return F.zip_with(
        heads,
        F.slice(parts, 1, F.size(parts) - 1),
        lambda head, part: F.struct(
            F.url_decode(head.substr(F.lit(len(OPEN) + 1), F.length(head))).alias("role"),
            unescape(part.substr(F.length(head) + 2, F.length(part))).alias("text"),
        ),
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read formatted chats back: number and checksum of the turns, and of the texts learned from."""
    turns = chats.withColumn("turns", read_turns(F.col("formatted")))
    # The text is split once, as the argument of a lambda, and each span read from its own turn.
    learned = F.transform(
        F.array(F.split("formatted", CLOSE)),
        lambda parts: F.array_join(
            F.transform("learned", lambda s: unescape(parts[s["turn"].cast("int")].substr(s["offset"] + 1, s["length"]))), ""
        ),
    )[0]
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.withColumn("learned_text", learned).select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
