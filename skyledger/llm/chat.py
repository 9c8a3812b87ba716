r"""Reversible chat formatting, validated by a round trip through the parser.

The grammar is ChatML with three escape sequences:

    conversation = { "<|im_start|>" role "\n" text "<|im_end|>\n" }

    <\|  stands for  <|        <\\  stands for  <\        <\n  stands for a newline

Each turn is rendered verbatim, parsed and compared with its source. It is escaped only on a
mismatch, more strictly at each attempt, so ordinary text is unchanged and no text can inject
a turn. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from skyledger.llm.frames import evaluate_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_SUFFIX = TURN_END + "\n"


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn with the least escaping that round-trips. Both inputs must be non-null."""
    source = array(struct(role.alias("role"), text.alias("text")))
    candidates = [
        _wrap_turn(role, text),
        _wrap_turn(_escape_newlines(_escape_markers(role)), _escape_markers(text)),
        _wrap_turn(_escape_newlines(_escape_text(role)), _escape_text(text)),
    ]
    return coalesce(
        *(when(parse(candidate) == source, candidate) for candidate in candidates),
        raise_error(concat(lit("a turn does not survive the round trip: "), text)),
    )


def parse(formatted: Column) -> Column:
    """Parse formatted text into an array of (role, text) turns; malformed turns become null."""

    def parse_turn(segment: Column) -> Column:
        body = substring_index(segment, TURN_END, 1)
        role = substring_index(body, "\n", 1)
        text = substr(body, length(role) + 2)
        return when(
            (segment == concat(body, lit(_TURN_SUFFIX))) & body.contains("\n"),
            struct(unescape(role).alias("role"), unescape(text).alias("text")),
        )

    segments = split(formatted, rf"\Q{TURN_START}\E")
    turns = transform(
        segments, lambda segment, index: when(index > 0, parse_turn(segment))
    )
    has_preamble = (formatted != "") & ~formatted.startswith(TURN_START)
    return F.filter(turns, lambda _, index: (index > 0) | has_preamble)


def unescape(escaped: Column) -> Column:
    """Decode the escape sequences in a formatted role or text."""
    return _replace_all(escaped, ("<\\n", "\n"), ("<\\|", "<|"), ("<\\\\", "<\\"))


def format_conversations(
    turns: DataFrame, target_role: str = "assistant", turns_per_part: int | None = None
) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) rows into one row per `conv_id` and `part`.

    `formatted` is the rendered conversation. `loss_spans` holds the zero-based (start, size)
    UTF-8 byte ranges within it of the texts from `target_role`.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicates are kept. Rows with a null `conv_id` form one conversation. Other
    columns are ignored, and empty input gives empty output. Turns are rendered and validated
    before the shuffle; only the linear-time concatenation needs a conversation in one partition.
    Each conversation is a single part 0 unless `turns_per_part` splits it by turn number, which
    distributes one too large for a row across tasks; null turn numbers then get a null part.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    keys = ["conv_id", "part"]
    rendered = turns.select("conv_id", part.alias("part"), "turn", role, text).select(
        *keys, "turn", "role", render_turn(col("role"), col("text")).alias("rendered")
    )
    window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("turn"), "role", parse(col("rendered"))[0]["text"]
    )
    size = octet_length("rendered")
    header_size = octet_length(substring_index("rendered", "\n", 1)) + 1
    end = F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0))
    turn_with_span = struct(
        (end - size + header_size).alias("start"),
        (size - header_size - len(_TURN_SUFFIX)).cast("long").alias("size"),
        (col("role") == target_role).alias("is_learned"),
        "rendered",
    )
    grouped = rendered.select(*keys, turn_with_span.alias("turn")).groupBy(*keys)
    target_turns = F.filter("turns", lambda turn: turn["is_learned"])
    spans = transform(
        target_turns, lambda turn: turn.dropFields("is_learned", "rendered")
    )
    return grouped.agg(sort_array(collect_list("turn")).alias("turns")).select(
        *keys,
        array_join("turns.rendered", "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: unescape(
                data.substr(span["start"] + 1, span["size"]).cast("string")
            ),
        )

    return evaluate_once(formatted.cast("binary"), extract_spans)


def _wrap_turn(role: Column, text: Column) -> Column:
    return concat(lit(TURN_START), role, lit("\n"), text, lit(_TURN_SUFFIX))


def _replace_all(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _escape_markers(text: Column) -> Column:
    return _replace_all(
        text, *((marker, "<\\" + marker[1:]) for marker in (TURN_START, TURN_END))
    )


def _escape_text(text: Column) -> Column:
    return _escape_markers(_replace_all(text, ("<\\", "<\\\\")))


def _escape_newlines(role: Column) -> Column:
    return _replace_all(role, ("\n", "<\\n"))
