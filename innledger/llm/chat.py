"""Chat formatting: conversations stored as turns become one training text each, with a loss mask.

Layout of a formatted conversation, one message per run of turns of one role:

    <|im_start|>role NEWLINE text <|im_sep|> text <|im_end|> NEWLINE

Adjacent turns of the same role are merged into one message; ``<|im_sep|>``
keeps the border, so the turns can be read back exactly.  Texts and roles can
contain anything: every ``<`` or ``[`` that begins a control string of common
chat templates is escaped (``~1``, ``~2``), as is ``~`` itself (``~0``), so a
text can neither end its own turn nor open another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.sources.tables import read_source

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What begins a control string: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, and [INST], [/INST].
ANGLE = "<(?=\\||/?s>|</?SYS>>)"
SQUARE = "\\[(?=/?INST\\])"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    tilde = F.replace(text, F.lit("~"), F.lit("~0"))
    return F.regexp_replace(F.regexp_replace(tilde, ANGLE, "~1"), SQUARE, "~2")


def escape_role(role: Column) -> Column:
    """As ``escape``; a line feed, which ends the role, becomes ``~3``."""
    return F.replace(escape(role), F.lit("\n"), F.lit("~3"))


def unescape(text: Column) -> Column:
    for written, meant in (("~1", "<"), ("~2", "["), ("~3", "\n"), ("~0", "~")):
        text = F.replace(text, F.lit(written), F.lit(meant))
    return text


def formatted(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row ``conv_id, formatted, loss_spans`` for each conversation.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts count as
    empty, null turns come first, equal turn numbers are ordered by role and
    text, repeated rows stay repeated, and rows without a ``conv_id`` form one
    conversation.  ``loss_spans`` lists ``start, length`` (in code points of
    ``formatted``) of what the model learns: the texts of ``learned_role``.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    t = F.col("turns")
    # where a new role begins, a message is opened; where the next role differs, it is closed
    pieces = F.transform(t, lambda x, i: F.struct(
        F.when((i > 0) & (F.get(t, i - 1)["role"] == x["role"]), F.lit(SEPARATOR))
        .otherwise(F.concat(F.lit(START), escape_role(x["role"]), F.lit("\n"))).alias("head"),
        escape(x["text"]).alias("body"),
        F.when(F.get(t, i + 1)["role"] == x["role"], F.lit("")).otherwise(F.lit(END + "\n")).alias("tail"),
        (x["role"] == learned_role).alias("learned")))
    out = sorted_turns.select("conv_id", pieces.alias("pieces"))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], p["tail"])), "")
    nothing = F.struct(F.lit(0).cast("long").alias("at"),
                       F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    spans = F.aggregate("pieces", nothing, lambda seen, p: F.struct(
        (seen["at"] + F.length(p["head"]) + F.length(p["body"]) + F.length(p["tail"])).alias("at"),
        F.when(p["learned"], F.concat(seen["spans"], F.array(F.struct(
            (seen["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).cast("long").alias("length")))))
        .otherwise(seen["spans"]).alias("spans")), lambda seen: seen["spans"])
    return out.select("conv_id", text.alias("formatted"), spans.alias("loss_spans"))


def read_back(rows: DataFrame) -> DataFrame:
    """Add ``turns`` (array of role, text) and ``learned_text``, read from ``formatted`` and ``loss_spans``."""
    messages = F.filter(F.split("formatted", "<\\|im_start\\|>"), lambda m: m != "")

    def split_message(m: Column) -> Column:
        role = F.substring_index(m, "\n", 1)
        body = F.substr(m, F.length(role) + 2, F.length(m) - F.length(role) - 1 - len(END) - 1)
        return F.transform(F.split(body, "<\\|im_sep\\|>"),
                           lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    learned = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"].cast("int") + 1, s["length"].cast("int"))))
    return (rows.withColumn("turns", F.flatten(F.transform(messages, split_message)))
            .withColumn("learned_text", F.array_join(learned, "")))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Formats the conversations and sums up what reading the result gives back."""
    back = read_back(formatted(turns))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def format_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every formatted conversation of the table."""
    return formatted_digests(read_source(spark, source_dir, "conversations"))
