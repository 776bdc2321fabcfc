"""Conversations as training text, with typed content parts.

A turn's content is a list of parts. Text parts are written out; an image, audio or
document part leaves a placeholder, and the attachment is listed with its reference and
the number of tokens that the placeholder stands for. Strings inside texts that a
tokenizer could take for control tokens are escaped so that they can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
PARTS = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
#: Opening and rest of what counts as a control string: <|...|>, <s>, </s>, [INST], [/INST].
OPEN, REST = r"([<\[])", r"(\||/?s>|/?INST\])"
#: Image patch width in pixels; tokens of a second of audio and of a page.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 1024


def escaped(text: Column) -> Column:
    """One backslash more after the first character of every control string. Text that
    has backslashes there already gets one more as well, so nothing is ambiguous."""
    return F.regexp_replace(text, OPEN + r"(\\*)" + REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, OPEN + r"\\(\\*)" + REST, r"$1$2$3")


def text_part(text: Column) -> Column:
    """The content of a turn that is only text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *(F.lit(None).alias(n) for n in ("ref", "width", "height", "seconds", "pages")))).cast(PARTS)


def _tokens(part: Column) -> Column:
    patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    kind = part["type"]
    count = F.when(kind == "image", patches).when(kind == "audio", F.ceil(part["seconds"] * PER_SECOND)).when(kind == "document", part["pages"] * PER_PAGE)
    return F.coalesce(count, F.lit(1)).cast("long")


def _merged(parts: Column) -> Column:
    """The parts as `text, mark`, one of them null, with neighbouring texts joined: the end
    of one and the start of the next could make a control string together."""
    known = lambda part: F.when(part["type"].isin("image", "audio", "document"), part["type"]).otherwise("attachment")

    def add(sofar: Column, part: Column) -> Column:
        said, last = F.coalesce(part["text"], F.lit("")), F.try_element_at(sofar, F.lit(-1))
        joined = F.when(last["text"].isNotNull(), F.slice(sofar, 1, F.size(sofar) - 1)).otherwise(sofar)
        text = F.struct(F.concat(F.coalesce(last["text"], F.lit("")), said).alias("text"), F.lit(None).cast("string").alias("mark"))
        mark = F.struct(F.lit(None).cast("string").alias("text"), F.concat(F.lit("<|"), known(part), F.lit("|>")).alias("mark"))
        return F.when(part["type"] == "text", F.concat(joined, F.array(text))).otherwise(F.concat(sofar, F.array(mark)))

    return F.aggregate(parts, F.array().cast("array<struct<text:string,mark:string>>"), add)


def _written(parts: Column) -> Column:
    """The content of a turn, with texts escaped and a placeholder for each attachment."""
    only = F.get(parts, F.lit(0))
    several = F.array_join(F.transform(_merged(parts), lambda p: F.coalesce(p["mark"], escaped(p["text"]))), "")
    return F.when((F.size(parts) == 1) & (only["type"] == "text"), escaped(F.coalesce(only["text"], F.lit("")))).otherwise(several)


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", parts_col: str = "parts") -> DataFrame:
    """One row for each conversation: its id, `formatted`, `loss` (spans of `formatted`, as
    start from 1 and length in characters, that hold what assistants say) and `attachments`
    (type, ref, tokens; in the order of their placeholders).

    Turns go by number, equal numbers by role and content, and repeated rows stay. Null
    roles, contents and texts are empty. Other kinds of part are plain attachments. A part of unknown size counts as one token.
    """
    role = escaped(F.coalesce(role_col, F.lit("")))
    parts = F.coalesce(F.col(parts_col), F.array().cast(PARTS))
    told = turns.select(conv_col, F.struct(F.col(turn_col).alias("turn"), role.alias("role"), _written(parts).alias("text"), F.filter(parts, lambda p: ~p["type"].eqNullSafe("text")).alias("files")).alias("t"))
    head = lambda t: F.concat(F.lit(START), t["role"], F.lit(TEXT))
    # The length of the turns before each; the spans of the assistant's texts follow from it.
    size = F.length(head(F.col("t"))) + F.length("t.text") + len(END)
    earlier = Window.partitionBy(conv_col).orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(size).over(earlier), F.lit(0)) + F.length(head(F.col("t"))) + 1
    placed = told.select(conv_col, "t", start.cast("int").alias("start"))
    chats = placed.groupBy(conv_col).agg(F.array_sort(F.collect_list(F.struct("start", "t"))).alias("turns"))
    chats = chats.select(conv_col, F.col("turns.t").alias("t"), F.filter("turns", lambda x: x["t"]["role"] == "assistant").alias("said"))
    formatted = F.array_join(F.transform("t", lambda t: F.concat(head(t), t["text"], F.lit(END))), "")
    loss = F.transform("said", lambda x: F.struct(x["start"].alias("start"), F.length(x["t"]["text"]).alias("length")))
    files = F.transform(F.flatten(F.transform("t", lambda t: t["files"])), lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))
    return chats.select(conv_col, formatted.alias("formatted"), loss.alias("loss"), files.alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation, as an array of (role, text); placeholders stay."""
    turns = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescaped(F.regexp_extract(t, r"(?s)^<\|start\|>(.*?)<\|text\|>", 1)).alias("role"),
        unescaped(F.regexp_extract(t, r"(?s)<\|text\|>(.*)$", 1)).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """What the loss spans hold, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"], s["length"]))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations of plain texts (conv_id, turn, role, text) and reads them back:
    turns, text under the loss mask, and length of each."""
    chats = format_chats(turns.withColumn("parts", text_part(F.col("text"))))
    read = chats.withColumns({"turns": read_turns(F.col("formatted")), "said": loss_text(F.col("formatted"), F.col("loss"))})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("said").cast("long").alias("loss_chars"), F.sha2("said", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), F.size("attachments").alias("n_attachments"))
