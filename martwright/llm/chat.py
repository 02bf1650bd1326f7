r"""Convert conversations to training examples by prefix-target expansion, using only built-in functions.

Each assistant turn produces one example: all earlier turns are the context, and loss is computed only on that reply.
A turn is formatted as ``### role: text</turn>`` followed by a newline. Within a role or text, backslashes, any ``#``
that follows another, and the slash in ``</turn>`` are backslash-escaped. This prevents delimiter injection, and
unescaping restores the original.

There are two output formats. ``build_example_layout`` stores each turn once and represents examples as prefix
offsets, so it supports conversations of any length. ``expand_conversations`` materializes each prefix as text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.windows import RunningSum, SkewAwareWindows, PartitionSum

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

_TEXT_ESCAPE_PATTERN = r"\\|(?<=#)#|(?<=<)/(?=turn>)"
_ROLE_ESCAPE_PATTERN = _TEXT_ESCAPE_PATTERN + "|:"
_TURN_PATTERN = rf"(?s)^{TURN_START}((?:[^\\:]++|\\.)*+){ROLE_END}(.*)"
# Duplicate rows are exploded in chunks of this size to keep array sizes bounded.
_REPEATS_PER_RUN = 10_000


def escape(text: Column, pattern: str = _TEXT_ESCAPE_PATTERN) -> Column:
    return F.regexp_replace(text, pattern, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def build_example_layout(
    turns: DataFrame, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Return one row per row of ``turns`` (conv_id, turn, role, text), describing any example ending at that turn.

    The output has ``conv_id``, the ``formatted`` turn, ``n_turns`` and ``end`` (cumulative turn and code point counts,
    including this turn) and ``is_last``. Replies also have a zero-based ``example_no``. The example consists of the
    formatted turns so far, with a loss mask given by ``loss_start`` (zero-based) and ``loss_length``. With
    ``keep_unanswered``, a final turn that is not a reply produces an example with an empty mask.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows count as separate turns, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input gives empty output. Conversations too large for one task are split across tasks.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    conversations = SkewAwareWindows.of(
        turns.select("conv_id", "turn", role, text), ["conv_id"]
    )
    with_totals = conversations.transform(
        lambda df: _deduplicate_turns(df, trained_role)
    ).with_windows(
        [F.asc_nulls_last("turn"), "role", "text"],
        turns_so_far=RunningSum("copies"),
        chars_so_far=RunningSum("chars"),
        replies_so_far=RunningSum("replies"),
        all_turns=PartitionSum("copies"),
    )

    is_reply = F.col("role") == trained_role
    later_copies = F.col("later_copies")
    n_turns = F.col("turns_so_far") - later_copies
    is_last = n_turns == F.col("all_turns")
    end = F.col("chars_so_far") - later_copies * F.expr("chars div copies")
    reply_count = F.col("replies_so_far")
    example_no = F.when(is_reply, reply_count - later_copies - 1).when(
        is_last & keep_unanswered, reply_count
    )
    loss_length = (
        F.when(is_reply, F.length(escape(F.col("text")))).otherwise(0).cast("long")
    )
    return _explode_duplicates(with_totals.rows()).select(
        "conv_id",
        _format_turn().alias("formatted"),
        n_turns.alias("n_turns"),
        end.alias("end"),
        is_last.alias("is_last"),
        example_no.alias("example_no"),
        (end - len(TURN_END) - loss_length).alias("loss_start"),
        loss_length.alias("loss_length"),
    )


def expand_conversations(
    turns: DataFrame, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Return each example with its full text. See ``build_example_layout`` for null and duplicate handling.

    The output has ``conv_id``, ``example_no``, ``n_turns``, ``is_last`` (the conversation's last example), the
    formatted ``text``, ``loss_start`` and ``loss_length``. Nothing is truncated, so a whole conversation must fit in
    one row. Each transcript is held once, and its examples are sliced from it one at a time.
    """
    example_span = F.struct("example_no", "n_turns", "end", "loss_start", "loss_length")
    ordered_turns = F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))
    conversations = build_example_layout(turns, trained_role, keep_unanswered).groupBy(
        "conv_id"
    )
    transcripts = conversations.agg(
        F.array_join(ordered_turns["formatted"], "").alias("transcript"),
        F.collect_list(F.when(F.isnotnull("example_no"), example_span)).alias("cuts"),
        F.max("example_no").alias("last_example"),
    )
    return transcripts.select(
        "conv_id", "transcript", "last_example", F.inline("cuts")
    ).select(
        "conv_id",
        "example_no",
        "n_turns",
        (F.col("example_no") == F.col("last_example")).alias("is_last"),
        F.left("transcript", F.col("end").cast("int")).alias("text"),
        "loss_start",
        "loss_length",
    )


def parse_turns(text: Column | str) -> Column:
    """Parse formatted text into an array of (role, text) structs."""
    formatted = F.array_remove(F.split(text, TURN_END), "")
    return F.transform(
        formatted,
        lambda turn: F.struct(
            unescape(F.regexp_extract(turn, _TURN_PATTERN, 1)).alias("role"),
            unescape(F.regexp_extract(turn, _TURN_PATTERN, 2)).alias("text"),
        ),
    )


def extract_loss_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.substring(
            "text",
            (F.col("loss_start") + 1).cast("int"),
            F.col("loss_length").cast("int"),
        )
    )


def _format_turn() -> Column:
    role = escape(F.col("role"), _ROLE_ESCAPE_PATTERN)
    return F.concat(
        F.lit(TURN_START), role, F.lit(ROLE_END), escape(F.col("text")), F.lit(TURN_END)
    )


def _deduplicate_turns(turns: DataFrame, trained_role: str) -> DataFrame:
    """Deduplicate turns, adding a ``copies`` count and the total ``chars`` and ``replies`` across those copies."""
    turn_counts = turns.groupBy("conv_id", "turn", "role", "text").agg(
        F.count("*").alias("copies")
    )
    reply_count = F.when(F.col("role") == trained_role, F.col("copies")).otherwise(0)
    return turn_counts.withColumns(
        {"chars": F.length(_format_turn()) * F.col("copies"), "replies": reply_count}
    )


def _explode_duplicates(turns: DataFrame) -> DataFrame:
    """Explode each turn into ``copies`` rows, with ``later_copies`` counting the duplicates after each row."""
    last_index = F.col("copies") - 1
    chunk_start = F.col("run")
    chunks = turns.withColumn(
        "run", F.explode(F.sequence(F.lit(0), last_index, F.lit(_REPEATS_PER_RUN)))
    )
    return chunks.withColumn(
        "later_copies",
        F.explode(
            F.sequence(
                chunk_start, F.least(chunk_start + _REPEATS_PER_RUN - 1, last_index)
            )
        ),
    )
