"""Chat formatting: turns of typed content parts as one training text with a loss mask.

A turn is written ``<turn ROLE>BODY</turn>`` and a line break. The body holds the turn's parts in order: text as it is,
and a placeholder such as ``<image 0>`` for each image, audio or document part, whose number points to the
conversation's attachments. Strings in texts that look like these marks are escaped, so the format reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that one unit of an attachment takes: an image patch, a second of audio, a document page.
UNIT_TOKENS = {"image": 1, "audio": 25, "document": 600}
TRAINED_ROLE = "assistant"

PART = "struct<type: string, text: string, ref: string, units: bigint>"
_MARKS = "|".join(["turn", *UNIT_TOKENS])
_END = "</turn>\n"


def escaped(text: Column) -> Column:
    """``text`` without any mark of the format: ``\\s`` stands for a backslash, ``\\l`` for the ``<`` of a mark.

    The beginning of a mark at the text's end counts as well, since the next part may go on with the rest of it.
    """
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\s")), f"<(?=/?(?:{_MARKS})|/?[a-z]*\\z)", r"\\l")


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\s"), F.lit("\\"))


def _escaped_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit(">"), F.lit("\\g"))


def _role_of(turn: Column) -> Column:
    role = F.substring_index(F.substring(turn, 7, 1 << 30), ">", 1)
    return F.replace(F.replace(role, F.lit("\\g"), F.lit(">")), F.lit("\\s"), F.lit("\\"))


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("units")))


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, parts)``; ``parts`` is an array of ``PART``.

    ``formatted``: the text. ``loss_spans``: ``start`` (from 1) and ``length``, in code points, of what the model learns to
    say, the bodies of its own turns. ``attachments``: per placeholder its ``type``, ``ref`` and expanded ``tokens``.

    Turns stand in order of ``turn``; ties by role, then content. Null roles, texts and parts count as empty, parts of
    unknown type as text. Repeated rows are turns of their own. Rows without ``conv_id`` form one conversation.
    """
    parts = F.coalesce("parts", F.expr(f"cast(array() as array<{PART}>)"))
    each = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(each)).alias("turns"))

    attached = lambda part: F.coalesce(part.type, F.lit("text")).isin(*UNIT_TOKENS)
    tokens = lambda part: part.units * F.element_at(F.create_map(*(F.lit(x) for kind in UNIT_TOKENS.items() for x in kind)), part.type)
    attachments = F.transform(F.filter(F.flatten("turns.parts"), attached),
                              lambda p: F.struct(p.type.alias("type"), p.ref.alias("ref"), F.coalesce(tokens(p), F.lit(0)).alias("tokens")))

    # Visits the parts in order; ``n`` counts the placeholders so far.
    text = lambda part: escaped(F.coalesce(part.text, F.lit("")))
    visit = lambda done, part: F.struct(
        F.concat(done.body, F.when(attached(part), F.concat(F.lit("<"), part.type, F.lit(" "), done.n.cast("string"), F.lit(">"))).otherwise(text(part))).alias("body"),
        (done.n + attached(part).cast("int")).alias("n"))
    count = lambda parts: F.size(F.filter(parts, attached))
    before = lambda i: F.aggregate(F.slice("turns", 1, i), F.lit(0), lambda n, t: n + count(t.parts))
    body = lambda t, i: F.aggregate(t.parts, F.struct(F.lit("").alias("body"), before(i).alias("n")), visit, lambda done: done.body)
    heads = F.transform("turns", lambda t, i: F.struct(
        (t.role == TRAINED_ROLE).alias("trained"), F.concat(F.lit("<turn "), _escaped_role(t.role), F.lit(">")).alias("head"), body(t, i).alias("body")))

    long = lambda c: c.cast("long")
    step = lambda done, t: F.struct(
        (done.at + F.length(t.head) + F.length(t.body) + len(_END)).alias("at"),
        F.when(t.trained, F.concat(done.spans, F.array(F.struct((done.at + F.length(t.head)).alias("start"), long(F.length(t.body)).alias("length")))))
        .otherwise(done.spans).alias("spans"))
    start = F.struct(long(F.lit(1)).alias("at"), F.expr("cast(array() as array<struct<start: bigint, length: bigint>>)").alias("spans"))
    return (rows.select("conv_id", attachments.alias("attachments"), heads.alias("heads"))
            .select("conv_id", F.array_join(F.transform("heads", lambda t: F.concat(t.head, t.body, F.lit(_END))), "").alias("formatted"),
                    F.aggregate("heads", start, step, lambda done: done.spans).alias("loss_spans"), "attachments"))


def turns_of(text: Column) -> Column:
    """The turns of a formatted conversation: ``role`` and ``text``, placeholders left in place."""
    turns = F.filter(F.split(text, _END), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(_role_of(t).alias("role"), unescaped(t.substr(F.instr(t, ">") + 1, F.length(t))).alias("text")))


def loss_text(text: Column, spans: Column) -> Column:
    """What stands under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(text, s.start, s.length))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations(conv_id, turn, role, text)`` and report per conversation what reads back."""
    out = formatted(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    read = out.select("conv_id", turns_of(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
