"""Chat formatting by event-sourced reconstruction.

A chat log is a table of events: complete messages, streamed deltas, edits
and regenerations.  Events are grouped by conversation and message, sorted by
sequence and folded into final messages; the messages are then rendered into one text per
conversation, with the spans that count for the training loss.

Event kinds: ``message`` starts a message, ``delta`` adds to the last one of
its group, ``edit`` and ``regenerate`` replace the last one's text.

A control string inside a text gets a backslash after its first character;
where some stand there already, one more.  Taking one away restores the text.

Defined results: a NULL text or role is empty; a NULL conversation is one of its own; turns that are NULL come
last; rows that repeat a turn are all kept, ordered by role and text; a
conversation exists once any event names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Control strings of this template and of other common ones.
CONTROL = r"([<\[])(\\*)((?:\|[A-Za-z_]+\|>)|(?:/?s>)|(?:/?INST\])|(?:</?SYS>>))"
ESCAPED = CONTROL.replace(r"(\\*)", r"(\\*)\\")
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _role_line(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))


def _read_role(line: Column) -> Column:
    return unescape(F.replace(F.replace(line, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\")))


def reconstruct(events: DataFrame) -> DataFrame:
    """Final messages of a log with the columns ``conv_id, message, seq, kind, role, text``.

    Returns ``conv_id, message, role, text``, one row per final message.
    """
    event = F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))

    def step(done: Column, e: Column) -> Column:
        new = F.array(F.struct(e["role"].alias("role"), e["text"].alias("text")))
        last = F.element_at(done, -1)
        text = F.when(e["kind"] == "delta", F.concat(last["text"], e["text"])).otherwise(e["text"])
        changed = F.array(F.struct(last["role"].alias("role"), text.alias("text")))
        starts = (F.size(done) == 0) | (e["kind"] == "message")
        return F.when(starts, F.concat(done, new)).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), changed))

    none = F.array().cast("array<struct<role:string,text:string>>")
    folded = F.when(F.size("log") == 1, F.transform("log", lambda e: F.struct(e["role"].alias("role"), e["text"].alias("text"))))
    folded = folded.otherwise(F.aggregate("log", none, step))
    return logs.select("conv_id", "message", F.inline(folded))


def render(messages: DataFrame) -> DataFrame:
    """One formatted text per conversation with its loss spans.

    Returns ``conv_id, formatted, loss_spans``; a span is the start (from 0)
    and length, in code points, of one assistant text.
    """
    head = F.concat(F.lit(START), _role_line(F.col("role")), F.lit("\n"))
    parts = messages.withColumns({"head": head, "body": escape(F.col("text"))})
    parts = parts.withColumn("part", F.concat("head", "body", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy(F.col("message").asc_nulls_last(), "role", "text")
    parts = parts.withColumns({
        "place": F.row_number().over(order),
        "end": F.sum(F.length("part")).over(order.rowsBetween(Window.unboundedPreceding, 0)),
    })
    span = F.struct((F.col("end") - F.length("part") + F.length("head")).alias("start"), F.length("body").alias("length"))
    loss = F.when(F.col("role") == TRAINED_ROLE, span)
    return parts.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("place", "part")))["part"], "").alias("formatted"),
        F.sort_array(F.collect_list(loss)).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        body = F.substring(part, len(START) + 1, 2**31 - 1)
        line = F.substring_index(body, "\n", 1)
        return F.struct(
            _read_role(line).alias("role"), unescape(F.substr(body, F.length(line) + 2)).alias("text")
        )

    return F.transform(parts, turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"]))), ""
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (``conv_id, turn, role, text``) and describe each from the formatted text."""
    events = conversations.select(
        "conv_id", F.col("turn").alias("message"), F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )
    chats = render(reconstruct(events)).withColumn("turns", read_turns(F.col("formatted")))
    chats = chats.withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
