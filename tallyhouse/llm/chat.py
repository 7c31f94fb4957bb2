"""Conversations as training text, with a mask over the assistant's words.

A turn is a list of typed parts.  Formatting visits the parts in order: text is
written as it is, and an image, audio clip or document leaves a numbered
placeholder, an attachment reference and the number of tokens it will expand to.

The template writes each turn as

    <|role|>text<|end|>

Control strings inside roles and texts, those of this template and of other common
ones, get a backslash after their first character (one more if they have some), so
they are plain text to any reader and can be restored exactly.  So does the end of the
mark in a role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"

# A first character, backslashes, and the rest of a control string.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])(\\*)\\(\||/?s>|/?INST\])"

# What a part of each kind expands to: an image per square patch of pixels, audio per
# hundredth of a second (size: milliseconds), a document per page.
PATCH_PIXELS = 28
AUDIO_MS_PER_TOKEN = 40
TOKENS_PER_PAGE = 1024

PART = (
    "struct<type: string, text: string, uri: string, width: int, height: int,"
    " duration_ms: bigint, pages: int>"
)


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, _CONTROL, r"$1$2\\$3")


def restored(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _role_head(role: Column) -> Column:
    """The mark that opens a turn.  The role can't end it early."""
    name = F.regexp_replace(escaped(F.coalesce(role, F.lit(""))), r"\|(\\*)>", r"|$1\\>")
    return F.concat(F.lit("<|"), name, F.lit("|>"))


def _role_of(name: Column) -> Column:
    """The role that ``_role_head`` was given."""
    return restored(F.regexp_replace(name, r"\|(\\*)\\>", "|$1>"))


def _joined_texts(pieces: Column) -> Column:
    """Pieces (mark, text), where texts that follow each other are one.

    A control string may begin in one part of a turn and end in the next.
    """
    kind = "struct<mark: string, text: string>"

    def joined(done: Column, piece: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        together = F.struct(
            F.lit(None).cast("string").alias("mark"), F.concat(last["text"], piece["text"]).alias("text")
        )
        both = (F.size(done) > 0) & last["mark"].isNull() & piece["mark"].isNull()
        before = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(both, F.concat(before, F.array(together))).otherwise(
            F.concat(done, F.array(piece))
        )

    return F.aggregate(pieces, F.array().cast(f"array<{kind}>"), joined)


def text_parts(text: Column) -> Column:
    """A turn's parts when it is only text; NULL is an empty text."""
    names = ("uri", "string"), ("width", "int"), ("height", "int"), ("duration_ms", "bigint")
    rest = [F.lit(None).cast(kind).alias(name) for name, kind in (*names, ("pages", "int"))]
    return F.array(
        F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), *rest)
    )


def _expanded(part: Column) -> Column:
    def patches(side: str) -> Column:
        return F.ceil(F.coalesce(part[side], F.lit(0)) / PATCH_PIXELS)

    return F.greatest(
        F.lit(1),
        F.when(part["type"] == "image", patches("width") * patches("height"))
        .when(part["type"] == "audio", F.ceil(part["duration_ms"] / AUDIO_MS_PER_TOKEN))
        .otherwise(part["pages"].cast("bigint") * TOKENS_PER_PAGE),
    ).cast("bigint")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` has conv_id, turn, role and parts (an array of ``PART``; NULL: none).  Turns
    follow each other by turn, then role and parts, NULL first; repeated rows stay.  A NULL
    role is empty.  Other columns are ignored.  Returns

    conv_id
    formatted    the text
    loss_mask    the assistant's texts: turn index, and start and length in code points
                 within that turn's stretch of ``formatted``
    attachments  type, uri and expanded tokens of each part that isn't text; the
                 placeholder ``<|type:turn.part|>`` names its turn and part

    A conversation is one text, so its rows meet in one task.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts")
    numbered = turns.select("conv_id", "turn", "role", "parts").withColumn(
        "at", F.row_number().over(order) - 1
    )
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))

    def piece(part: Column, index: Column) -> Column:
        place = F.concat_ws(".", F.col("at"), index)
        mark = F.concat(F.lit("<|"), part["type"], F.lit(":"), place, F.lit("|>"))
        is_text = F.coalesce(part["type"] == "text", F.lit(False))
        return F.struct(
            F.when(~is_text, F.coalesce(mark, F.lit(""))).alias("mark"),
            F.when(is_text, F.coalesce(part["text"], F.lit(""))).alias("text"),
        )

    pieces = _joined_texts(F.transform(parts, piece))
    text = F.array_join(F.transform(pieces, lambda p: F.coalesce(p["mark"], escaped(p["text"]))), "")
    head = _role_head(F.col("role"))
    others = F.filter(parts, lambda part: part["type"] != "text")
    written = numbered.select(
        "conv_id",
        F.struct(
            "at",
            F.concat(head, text, F.lit(END)).alias("piece"),
            F.when(
                F.col("role") == "assistant",
                F.struct(
                    F.col("at").alias("turn"),
                    F.length(head).alias("start"),
                    F.length(text).alias("length"),
                ),
            ).alias("loss"),
            F.transform(
                others,
                lambda part: F.struct(part["type"], part["uri"], _expanded(part).alias("n_tokens")),
            ).alias("attachments"),
        ).alias("x"),
    )
    return (
        written.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("x")).alias("x"))
        .select(
            "conv_id",
            F.array_join("x.piece", "").alias("formatted"),
            F.filter("x.loss", lambda loss: loss.isNotNull()).alias("loss_mask"),
            F.flatten("x.attachments").alias("attachments"),
        )
    )


def read_formatted(formatted: DataFrame) -> DataFrame:
    """Turns and masked text read back from the output of ``format_conversations``.

    Returns conv_id, n_turns, turns (an array of role and text), loss_text (all text under
    the mask, restored) and formatted_chars.
    """
    # The end mark can't be part of a text, so the text before each one is a turn.
    pieces = F.split("formatted", r"<\|end\|>")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        return F.struct(
            _role_of(F.regexp_extract(piece, r"(?s)^<\|(.*?)\|>", 1)).alias("role"),
            restored(F.regexp_extract(piece, r"(?s)^<\|.*?\|>(.*)$", 1)).alias("text"),
        )

    def masked(loss: Column) -> Column:
        return restored(
            F.substring(F.get("pieces", loss["turn"]), loss["start"] + 1, loss["length"])
        )

    return formatted.select(
        "conv_id", "formatted", "loss_mask", pieces.alias("pieces")
    ).select(
        "conv_id",
        F.size("pieces").cast("bigint").alias("n_turns"),
        F.transform("pieces", turn).alias("turns"),
        F.array_join(F.transform("loss_mask", masked), "").alias("loss_text"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its training text.

    ``conversations`` has conv_id, turn, role and text.  Returns conv_id, n_turns,
    turns_sha256 (of role, a line end, text and a line end for each turn), loss_chars and
    loss_sha256 (of the text under the loss mask) and formatted_chars.
    """
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return read_formatted(format_conversations(turns)).select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
