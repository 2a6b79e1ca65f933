r"""Rebuilding conversations from an event log and writing them as training text.

Events of a conversation carry a sequence number ``seq``, the position
``turn`` of the message that they concern, and a ``kind``:

* ``message`` starts a message with a role and its first text (may be empty);
* ``delta`` appends text, as when a reply is streamed;
* ``edit`` replaces the message's text, ``regenerate`` starts it again.  Both
  also restart the conversation from there: what was said at that turn and
  later ones before the event is void.

The final messages are rendered one after another as

    ### role
    text</turn>

The control strings are ``###`` and ``</turn>``; inside roles and texts they
become ``\h`` and ``\t``, a backslash becomes ``\b``, and a line feed in a role
``\n``, so that the output can be read back exactly.  ``loss_spans`` marks the
assistant's texts, in code points of the output.

A conversation is one row of the output and is put together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, TAIL, LEARNED = "### ", "</turn>\n", "assistant"
ESCAPES = [("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t")]
LINE_FEED = ("\n", "\\n")


def _replace(text: Column, pairs) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column) -> Column:
    return _replace(text, ESCAPES)


def unescape(text: Column) -> Column:
    return _replace(text, [(new, old) for old, new in reversed(ESCAPES)])


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) after all events (conv_id, seq, turn, kind, role, text).

    The role is the first one that the surviving events of the turn give; NULL
    roles and texts read as empty.  Events of a turn with equal seq are taken in
    the order of kind and text.  A NULL conv_id is a conversation like any other,
    and a NULL turn comes first.
    """
    restarts = F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))
    so_far = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    alive = (events.withColumn("restart", F.max(restarts).over(so_far))
             .where("restart is null or seq >= restart"))
    entry = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    return (alive.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(entry)).alias("log"))
            .select("conv_id", "turn",
                    F.coalesce(F.get(F.filter(F.col("log.role"), lambda r: r.isNotNull()), F.lit(0)),
                               F.lit("")).alias("role"),
                    F.array_join("log.text", "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) from (conv_id, turn, role, text), one row for
    each conversation; loss_spans holds the start (from 0) and length of each text to learn."""
    ordered = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", _replace(escape(F.coalesce("role", F.lit(""))), [LINE_FEED]).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")))).alias("said"))
    none = F.array().cast("array<struct<start:long,length:long>>")
    head = lambda m: F.length(m["role"]) + len(HEAD) + 1
    span = lambda at, m: F.array(F.struct((at + head(m)).cast("long").alias("start"),
                                          F.length(m["text"]).cast("long").alias("length")))
    walk = F.aggregate(
        "said", F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")),
        lambda s, m: F.struct(
            (s["at"] + head(m) + F.length(m["text"]) + len(TAIL)).cast("long").alias("at"),
            F.when(m["role"] == LEARNED, F.concat(s["spans"], span(s["at"], m))).otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])
    line = lambda m: F.concat(F.lit(HEAD), m["role"], F.lit("\n"), m["text"], F.lit(TAIL))
    return ordered.select("conv_id", F.array_join(F.transform("said", line), "").alias("formatted"),
                          walk.alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The (role, text) messages of a rendered conversation."""
    parts = F.filter(F.split(formatted, TAIL), lambda p: p != "")
    role = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(_replace(F.substr(role(p), F.lit(len(HEAD) + 1)), [LINE_FEED[::-1]])).alias("role"),
        unescape(F.substr(p, F.length(role(p)) + 2)).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def formatted_digests(events: DataFrame) -> DataFrame:
    """Per conversation: what its rendered text and loss mask contain, as read back."""
    text, spans = F.col("formatted"), F.col("loss_spans")
    said = lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))
    return (render(final_messages(events))
            .select("conv_id", F.length(text).cast("long").alias("formatted_chars"),
                    read_back(text).alias("messages"), learned_text(text, spans).alias("learned"))
            .select("conv_id", F.size("messages").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("messages", said), ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))
