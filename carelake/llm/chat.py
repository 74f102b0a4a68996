"""Format conversations for training, and read the formatted text back.

A turn is written as ``<|turn|>role<|says|>content<|end|>`` and a line break. Content is a
list of typed parts; each image, audio clip or document becomes a placeholder, in order,
and an entry in the list of attachments with the number of tokens that will replace it.
Everything is built with SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"

#: Strings that chat models read as commands: ``<|...``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``.
_CONTROL = r"(\||/?s>|/?INST\])"

#: A part's fields beyond its text; a part uses those of its type.
PART_TYPE = (
    "array<struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
)
_PATCH_PIXELS, _AUDIO_TOKENS_PER_SECOND, _TOKENS_PER_PAGE = 28, 12.5, 256


def escape(text: Column) -> Column:
    """Put a backslash into every control string, so that it reads as plain text.

    A control string that already has backslashes there gets one more; ``unescape`` takes
    one away, so any text comes back unchanged.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def text_part(text: Column) -> Column:
    """A message of plain text as a list of one part."""
    null = F.lit(None)
    return F.array(F.struct(
        F.lit("text").alias("type"), text.alias("text"), null.cast("string").alias("uri"),
        null.cast("int").alias("width"), null.cast("int").alias("height"),
        null.cast("double").alias("seconds"), null.cast("int").alias("pages")))


def _is_file(part: Column) -> Column:
    return F.coalesce(part["type"].isin("image", "audio", "document"), F.lit(False))


def _content(parts: Column) -> Column:
    """The parts in order, files as placeholders; a part of another type keeps its text.

    Text parts that follow each other are escaped as one text, since a control string may
    begin in one and end in the next.
    """
    def visit(sofar: Column, part: Column) -> Column:
        text = F.coalesce(part["text"], F.lit(""))
        return F.when(_is_file(part), F.struct(
            F.concat(sofar["done"], escape(sofar["open"]), F.lit("<|"), part["type"], F.lit("|>")).alias("done"),
            F.lit("").alias("open"),
        )).otherwise(F.struct(sofar["done"].alias("done"), F.concat(sofar["open"], text).alias("open")))

    return F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("open")), visit,
                       lambda end: F.concat(end["done"], escape(end["open"])))


def _expanded_tokens(part: Column) -> Column:
    """Tokens that take a placeholder's place: image patches, audio frames or page tokens."""
    patches = F.ceil(part["width"] / _PATCH_PIXELS) * F.ceil(part["height"] / _PATCH_PIXELS)
    tokens = (
        F.when(part["type"] == "image", patches)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * _AUDIO_TOKENS_PER_SECOND))
        .when(part["type"] == "document", part["pages"].cast("bigint") * _TOKENS_PER_PAGE)
    )
    return F.coalesce(tokens, F.lit(0)).cast("bigint")


def format_chat(
    messages: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts_col: str = "parts",
    learned_role: str = "assistant",
) -> DataFrame:
    """Format each conversation as one training text.

    ``parts_col`` holds ``PART_TYPE``. Messages go by turn, then role, then content; equal
    rows stay as often as they occur. A NULL role, text or list of parts reads as empty.
    Returns ``conversation_col``, ``formatted``, ``segments`` (the same text in pieces, each
    with ``learned``, the loss mask), ``attachments`` (type, uri and tokens, in the order of
    their placeholders) and ``attachment_tokens``. Conversations without an id form one.
    Other columns are ignored.
    """
    parts = F.coalesce(F.col(parts_col), F.array().cast(PART_TYPE))
    files = F.filter(parts, _is_file)
    message = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        _content(parts).alias("content"),
        F.transform(files, lambda p: F.struct(
            p["type"].alias("type"), p["uri"].alias("uri"), _expanded_tokens(p).alias("tokens"))).alias("attachments"),
    )
    segments = F.flatten(F.transform("messages", lambda m: F.array(
        F.struct(F.concat(F.lit(TURN), escape(m["role"]), F.lit(SAYS)).alias("text"), F.lit(False).alias("learned")),
        F.struct(m["content"].alias("text"), (m["role"] == learned_role).alias("learned")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")))))
    return (
        messages.select(F.col(conversation_col), message.alias("message"))
        .groupBy(conversation_col).agg(F.array_sort(F.collect_list("message")).alias("messages"))
        .select(conversation_col, segments.alias("segments"),
                F.flatten(F.col("messages.attachments")).alias("attachments"))
        .select(conversation_col, F.array_join("segments.text", "").alias("formatted"), "segments", "attachments",
                F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"])
                .alias("attachment_tokens"))
    )


def read_turns(formatted: Column) -> Column:
    """Roles and unescaped contents of a formatted text, as a list of structs."""
    turns = F.split(formatted, r"<\|end\|>\n")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, SAYS) + len(SAYS))).alias("text")))


def learned_text(segments: Column) -> Column:
    """All unescaped text under the loss mask, without anything between."""
    return F.array_join(F.transform(
        F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format plain text conversations and summarise what reads back from the result.

    One row per conversation: turns, a digest of roles and texts, characters and digest of
    the learned text, and the length of the formatted text.
    """
    chats = format_chat(messages.withColumn("parts", text_part(F.col("text"))))
    return (
        chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                     learned_text(F.col("segments")).alias("learned"))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(F.transform(
                "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
            .alias("turns_sha256"),
            F.char_length("learned").cast("bigint").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("bigint").alias("formatted_chars"))
    )
