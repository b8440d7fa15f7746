"""Reconstruct conversation threads from quoted replies, using only built-in Spark functions.

Lines are parsed by their ``>`` quote level. The passages at each level are normalised, hashed and
joined to the message in which they first appeared, which identifies what each message replies to.
The quotes are then stripped, because the reply order carries the same information.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.llm.documents import MAX_DOC_ID, evaluate_once, text_or_empty
from weathermart.llm.reply_order import MAX_GROUPED_MESSAGES, with_reply_order
from weathermart.operators.joins import join_salted
from weathermart.sources.scratch import materialize

# Match a fenced code block as one line, so that a ">" prompt inside it is not parsed as a quote.
_LINE_PATTERN = r"(?dms)^```.*?^```[^\n]*|^[^\n]*"
_QUOTE_MARKER_PATTERN = r"\A[ \t]*+>[> \t]*+"
# The attribution line that email clients put before a quote (English, German, French, Spanish).
_ATTRIBUTION_PATTERN = (
    r"\A[^\n]{0,200}(?: wrote| writes| schrieb[^\n:]{0,100}| a écrit ?| escribió):\s*\z"
)
# A sentence terminator followed by whitespace, a full-width terminator or a blank line.
# The leading character class rejects most positions early.
_SENTENCE_END_PATTERN = r"[.!?\n。！？](?:(?<=[.!?])\s|(?<=[。！？])|(?<=\n)\s*\n)"
_MESSAGE_KEY = ["thread", "place"]


def link_replies(
    messages: DataFrame, max_grouped: int = MAX_GROUPED_MESSAGES
) -> DataFrame:
    """Link messages (``conv_id``, integer ``turn``, ``role``, ``text``) into reply order.

    Returns those columns, with quotes and their attribution lines stripped from ``text``, plus
    ``position`` and ``depth`` in the reply order, ``parent_turn``, and ``quoted_turns`` (outermost
    level first). Each quote level resolves to the earlier message in the conversation from which
    most of it originates, with ties going to the later message. The parent is the source of the
    outermost resolved level, falling back to the previous message.

    Identical rows are deduplicated and null text is treated as empty. Rows with a null ``conv_id``
    form one conversation. Null turns sort last, and equal turns are ordered by content hash. Long
    texts are not truncated, other columns are ignored, and empty input returns no rows.

    ``max_grouped`` caps the messages collected into one group and does not affect the result.
    """
    parsed = materialize(_parse_messages(messages), "messages")
    links = (
        parsed.select(_MESSAGE_KEY)
        .distinct()
        .join(_find_quoted_messages(parsed), _MESSAGE_KEY, "left")
    )
    ordered = with_reply_order(materialize(links, "quote-links"), max_grouped)
    bodies = parsed.drop("passages").dropDuplicates(_MESSAGE_KEY)

    def get_turn(sort_key: Column) -> Column:
        return F.when(sort_key.turn != MAX_DOC_ID, sort_key.turn)

    return bodies.join(ordered, _MESSAGE_KEY).select(
        "thread.conv_id",
        "position",
        "depth",
        get_turn(F.col("place")).alias("turn"),
        get_turn(F.col("parent")).alias("parent_turn"),
        F.coalesce(F.transform("sources", get_turn), F.array()).alias("quoted_turns"),
        "role",
        "text",
    )


def format_chats(linked_messages: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Format the output of ``link_replies`` as training text, split into parts of bounded length.

    Returns ``conv_id``, a zero-based ``part``, ``turns`` in reply order, their ``parent_turns``
    and ``text``, where each message is prefixed with a role tag. A null role becomes ``unknown``.
    """
    tagged_text = F.format_string(
        "<|%s|>\n%s", F.coalesce("role", F.lit("unknown")), "text"
    )
    messages = F.collect_list(
        F.struct("position", "turn", "parent_turn", tagged_text.alias("block"))
    )
    return (
        linked_messages.groupBy(
            "conv_id", F.expr(f"position div {messages_per_part:d}").alias("part")
        )
        .agg(F.sort_array(messages).alias("members"))
        .select(
            "conv_id",
            "part",
            F.col("members.turn").alias("turns"),
            F.col("members.parent_turn").alias("parent_turns"),
            F.array_join("members.block", "\n").alias("text"),
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into its unquoted ``text`` and the hashed ``passages`` of every level."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, _QUOTE_MARKER_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_MARKER_PATTERN, "").alias("body"),
        )

    def is_original_line(line: Column, index: Column) -> Column:
        next_line = F.get("lines", index + 1)
        line_after_next = F.get("lines", index + 2)
        quote_after_blank = (F.trim(next_line.body) == "") & (line_after_next.level > 0)
        is_attribution = ((next_line.level > 0) | quote_after_blank) & line.body.rlike(
            _ATTRIBUTION_PATTERN
        )
        return (line.level == 0) & ~is_attribution.eqNullSafe(True)

    # Wrapping the id and turn in structs makes the join keys null-safe.
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(MAX_DOC_ID)).alias("turn")
    content_hash = F.xxhash64(F.isnull("role"), "role", "text").alias("content")
    lines = F.transform(
        F.regexp_extract_all("text", F.lit(_LINE_PATTERN), 0), parse_line
    )
    unquoted_text = F.array_join(F.filter("lines", is_original_line)["body"], "\n")
    return (
        messages.select("conv_id", "turn", "role", text_or_empty().alias("text"))
        .select(
            "conv_id",
            "role",
            evaluate_once(place=F.struct(turn, content_hash), lines=lines),
        )
        .select(
            F.struct("conv_id").alias("thread"),
            "place",
            "role",
            F.btrim(unquoted_text, F.lit("\r\n")).alias("text"),
            F.flatten(
                F.transform(F.array_distinct("lines.level"), _hash_passages)
            ).alias("passages"),
        )
    )


def _hash_passages(level: Column) -> Column:
    """Hash a quote level by sentence, to match rewrapped quotes, and by line, for trimmed ones."""

    def hash_passage(passage: Column) -> Column:
        weight = F.length(passage).alias("weight")
        return F.struct(
            level.alias("level"), F.xxhash64(passage).alias("passage"), weight
        )

    def split_passages(text: Column) -> Column:
        sentences = F.replace(text, F.lit("\n"))
        lines = F.replace(text, F.lit("\f"), F.lit("\n"))
        return F.concat(F.split(sentences, "\f"), F.split(lines, "\n"))

    bodies = F.transform(
        "lines", lambda line: F.when(line.level == level, line.body).otherwise("")
    )
    passages = F.flatten(
        F.transform(
            F.array(_normalize_text(F.array_join(bodies, "\n"))), split_passages
        )
    )
    return F.transform(F.array_except(passages, F.array(F.lit(""))), hash_passage)


def _normalize_text(text: Column) -> Column:
    """Reduce text to lowercase letters, digits and newlines, with a form feed after each sentence.

    Spaces are removed first so that the final regex has far fewer matches to replace.
    """
    delimited = F.regexp_replace(F.lower(text), _SENTENCE_END_PATTERN, "\f")
    return F.regexp_replace(
        F.replace(delimited, F.lit(" ")), r"[^a-z\n\f\p{L}\p{N}]", ""
    )


def _find_quoted_messages(parsed: DataFrame) -> DataFrame:
    """Return the ``place`` keys that each message quotes as ``sources``, outermost level first."""
    passages = parsed.select("thread", "place", F.inline("passages"))
    unquoted = passages.filter("level = 0").groupBy("thread", "passage")
    first_occurrences = unquoted.agg(F.min("place").alias("source"))
    return (
        join_salted(
            passages.filter("level > 0"), first_occurrences, ["thread", "passage"]
        )
        .filter("source < place")
        .groupBy("thread", "place", "level", "source")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("thread", "place", "level")
        .agg(F.max(F.struct("weight", "source"))["source"].alias("source"))
        .groupBy("thread", "place")
        .agg(
            F.sort_array(F.collect_list(F.struct("level", "source")))["source"].alias(
                "sources"
            )
        )
    )
