"""A reversible chat template that renders each turn as `<|start|>role<|message|>text<|end|>`.

Control strings in a role or text are escaped with a backslash after the first character. Already
escaped ones get another, so removing one restores the original. All other text is unchanged.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"

# The template's delimiters, plus strings that common tokenizers treat as special tokens.
CONTROL_STRINGS = (
    START,
    MESSAGE,
    END,
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
)

_CONTROL_PREFIX_PATTERN = (
    f"([{re.escape(''.join(sorted({control[0] for control in CONTROL_STRINGS})))}])"
)
_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*(?:{'|'.join(re.escape(control[1:]) for control in CONTROL_STRINGS)}))"
)


def escape(text: Column) -> Column:
    return F.regexp_replace(
        F.coalesce(text, F.lit("")),
        _CONTROL_PREFIX_PATTERN + _CONTROL_SUFFIX_LOOKAHEAD,
        r"$1\\",
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(
        text, rf"{_CONTROL_PREFIX_PATTERN}\\{_CONTROL_SUFFIX_LOOKAHEAD}", "$1"
    )


def format_turns(
    turns: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    trained_role: str = "assistant",
) -> DataFrame:
    """Render `role`, `text` rows as one `formatted` string per key, with its `loss_spans`.

    `order_by` must be unique within a conversation. Each span covers one text of the trained role,
    with a zero-based `start` and a `length` in UTF-8 bytes. A null role or text is treated as empty.
    """
    header = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    escaped_turns = turns.select(
        *keys,
        order_by.alias("position"),
        (F.col("role") == trained_role).alias("is_trained"),
        header.alias("header"),
        escape(F.col("text")).alias("body"),
    )
    length = F.octet_length("body").cast("long")
    window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.sum(F.octet_length("header") + length + len(END)).over(window)
    span = F.struct(
        (end_offset - len(END) - length).alias("start"), length.alias("length")
    )
    turn = F.struct(
        "position", F.concat("header", "body", F.lit(END)).alias("rendered")
    )
    return (
        escaped_turns.select(
            *keys, turn.alias("turn"), F.when(F.col("is_trained"), span).alias("span")
        )
        .groupBy(*keys)
        .agg(
            F.concat_ws("", F.sort_array(F.collect_list("turn"))["rendered"]).alias(
                "formatted"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, MESSAGE, 1), F.lit(len(START) + 1))
        text = F.substring_index(turn, MESSAGE, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(END)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(encoded: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: unescape(
                F.substring(encoded, span["start"] + 1, span["length"]).cast("string")
            ),
        )

    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]
