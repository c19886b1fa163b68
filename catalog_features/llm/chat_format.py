"""Chat transcripts as training text, written with Spark expressions only.

Turns are sorted within their conversation, neighbours of one role are merged
into a message, and messages are written as

    <|im_start|>ROLE
    TEXT<|im_sep|>TEXT<|im_end|>

Control strings inside a text get a backslash (``<|`` becomes ``<\\|``), so a
text can neither end its own message nor start another, and every transcript
can be read back exactly.  Roles are URL-encoded for the same reason; plain
names look the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """One more backslash in each ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def collect_messages(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``messages array<struct<role, texts>>``, in order.

    Rows are ordered by turn (null first), then role and text, so ties and
    repeated rows have one order.  A null role or text counts as empty.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    # Where each message begins: the first turn, and every change of role.
    begins = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                      lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    with_begins = sorted_turns.withColumn("begins", begins)

    def message(begin: Column, k: Column) -> Column:
        end = F.coalesce(F.get("begins", k + 1), F.size("turns"))
        texts = F.transform(F.slice("turns", begin + 1, end - begin), lambda t: t["text"])
        return F.struct(F.get("turns", begin)["role"].alias("role"), texts.alias("texts"))

    return with_begins.select("conv_id", F.transform("begins", message).alias("messages"))


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    ``segments array<struct<text, loss>>`` is the transcript in pieces; ``loss``
    marks what a model should learn to write, which is each text of
    ``learned_role`` and nothing else.  ``formatted`` is all pieces joined.
    Rows with a null ``conv_id`` form one conversation; an empty table gives no
    rows; other columns are ignored.  The one shuffle is by conversation, and a
    conversation has to fit in one row.
    """
    def pieces(message: Column) -> Column:
        learned = message["role"] == learned_role
        texts = F.transform(message["texts"], lambda text, i: F.array(
            F.struct(F.when(i == 0, F.concat(F.lit(START), F.url_encode(message["role"]), F.lit("\n")))
                     .otherwise(F.lit(SEPARATOR)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(text).alias("text"), learned.alias("loss"))))
        return F.concat(F.flatten(texts), F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))))

    segments = collect_messages(turns).select("conv_id", F.flatten(F.transform("messages", pieces)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript, ``array<struct<role, text>>``, exactly as they went in."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda m: m != "")

    def turns_of(message: Column) -> Column:
        body = F.substring(message, F.lit(len(START) + 1), F.length(message))
        role = F.url_decode(F.substring_index(body, "\n", 1))
        texts = F.substring(body, F.instr(body, "\n") + 1, F.length(body))
        return F.transform(F.split(texts, r"<\|im_sep\|>", -1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns_of))


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and digests.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` all text under the loss mask, unescaped.
    """
    read = conversations.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
        .alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
