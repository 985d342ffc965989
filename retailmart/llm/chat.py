"""A chat template that prevents turn injection from message content, with a loss mask over assistant messages.

Each turn is formatted as ``### role: text</turn>`` followed by a newline. Backslashes and delimiters in the role and
text are escaped as a backslash and a letter, so a formatted conversation can always be parsed losslessly.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm.frames import let
from retailmart.llm.reply_trees import select_top_branches

_OPENING, _AFTER_ROLE, _CLOSING = "### ", ": ", "</turn>\n"
_TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, (":", r"\c"))


def format_conversations(
    messages: DataFrame, branches: int = 1, target_role: str = "assistant"
) -> DataFrame:
    """Format each branch returned by :func:`~retailmart.llm.reply_trees.select_top_branches` as one conversation.

    Returns ``conv_id``, ``branch``, ``branch_score``, ``formatted`` and ``loss_spans``. Each span is the zero-based
    ``(start, length)``, in UTF-8 bytes, of a ``target_role`` message's text in ``formatted``. A null role or text is
    treated as an empty string.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    heading = F.concat(
        F.lit(_OPENING), _replace(role, _ROLE_ESCAPES), F.lit(_AFTER_ROLE)
    )
    turns = select_top_branches(messages, branches).withColumns(
        {"heading": heading, "text": _replace(text, _TEXT_ESCAPES)}
    )

    length = F.octet_length("text")
    window = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.sum(F.octet_length("heading") + length + len(_CLOSING)).over(window)
    with_offsets = turns.withColumn(
        "start", (end_offset - len(_CLOSING) - length).cast("int")
    )
    span = F.when(role == target_role, F.struct("start", length.alias("length")))
    turn = F.struct(
        "position",
        F.concat("heading", "text", F.lit(_CLOSING)).alias("written"),
        span.alias("span"),
    )
    grouped = with_offsets.groupBy("conv_id", "branch", "branch_score").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    output_columns = {
        "formatted": F.array_join("turns.written", ""),
        "loss_spans": F.array_compact("turns.span"),
    }
    return grouped.withColumns(output_columns).drop("turns")


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into an array of unescaped ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        heading_and_text = F.split(turn, _AFTER_ROLE, 2)
        role = _unescape(
            F.substr(heading_and_text[0], F.lit(len(_OPENING) + 1)), _ROLE_ESCAPES
        )
        return F.struct(
            role.alias("role"),
            _unescape(heading_and_text[1], _TEXT_ESCAPES).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, _CLOSING), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column | str) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    def extract_spans(data: Column) -> Column:
        texts = F.transform(
            loss_spans,
            lambda span: F.substring(data, span.start + 1, span.length).cast("string"),
        )
        return F.transform(texts, lambda text: _unescape(text, _TEXT_ESCAPES))

    return let(formatted.cast("binary"), extract_spans)


def _replace(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _replace(text, ((escaped, plain) for plain, escaped in reversed(escapes)))
