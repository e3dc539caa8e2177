"""Chat formatting with prefix-target expansion, using only built-in Spark functions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from tallybridge.functions.json_text import make_struct
from tallybridge.llm.frames import require
from tallybridge.operators.expand import compute_once, explode_batches

ASSISTANT = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `start` role `separator` text `end`.

    These markers and the `reserved` strings are escaped within a role or text by inserting a backslash after
    their first character. If backslashes are already there, one more is added, so escaping is always reversible.
    All other text is unchanged.
    """

    start: str = "<|start|>"
    separator: str = "<|message|>"
    end: str = "<|end|>"
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        controls = self._controls()
        first_chars = {control[:1] for control in controls}
        require(
            all(
                len(c) > 1 and "\\" not in c and first_chars.isdisjoint(c[1:])
                for c in controls
            )
            and sum(a.startswith(b) for a in controls for b in controls)
            == len(controls),
            "a control string needs two characters, no backslash, a first one that none has later, and its own start",
        )

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(text, self._opener(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`."""
        return regexp_replace(text, self._opener(r"\\") + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(turn, self.separator, 1).substr(
                len(self.start) + 1, 2**31 - 1
            )
            return make_struct(
                role=self.unescape(role),
                text=self.unescape(substring_index(turn, self.separator, -1)),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def _controls(self) -> list[str]:
        markers = [self.start, self.separator, self.end]
        return markers + [
            control
            for control in dict.fromkeys(self.reserved)
            if control not in markers
        ]

    def _opener(self, infix: str) -> str:
        """Build a regex capturing a control string's first character, with `infix` and any backslashes after it."""
        suffixes: dict[str, list[str]] = {}
        for control in self._controls():
            suffixes.setdefault(re.escape(control[0]), []).append(
                re.escape(control[1:])
            )
        return (
            "("
            + "|".join(
                rf"{first}(?={infix}\\*+(?:{'|'.join(rest)}))"
                for first, rest in suffixes.items()
            )
            + ")"
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    examples_per_task: int = 64,
) -> DataFrame:
    """Build one training example per assistant turn, with all preceding turns as context.

    `turns` has the columns `conv_id`, `turn`, `role` and `text`. Each example has `conv_id`, `n_turns`, the formatted
    `text` and a loss mask: the code point range from `loss_start` up to `loss_end`, which covers exactly the last
    reply's text. A conversation that does not end with a reply yields one extra example containing all its turns, with
    `has_reply` false and an empty mask. `is_whole` flags the example that contains every turn.

    Turns are ordered by `turn` (nulls last), with ties broken by role and text. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Other columns
    are ignored. Empty input produces empty output.

    The last example is the full conversation, so a conversation must fit in one row. Output size is quadratic in
    conversation length, so conversations with more than `examples_per_task` examples are repartitioned across tasks.
    """
    require(
        examples_per_task >= 1,
        f"a task must write at least one example, not {examples_per_task}",
    )
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    sortable_turn = make_struct(
        is_last=col("turn").isNull(), turn=col("turn"), role=role, text=text
    )
    conversations = turns.groupBy("conv_id").agg(
        sort_array(collect_list(sortable_turn)).alias("turns")
    )

    def format_turn(turn: Column) -> Column:
        header = concat(
            lit(template.start), template.escape(turn["role"]), lit(template.separator)
        )
        return concat(header, template.escape(turn["text"]), lit(template.end))

    def is_example_end(n_turns: Column) -> Column:
        return (element_at("turns", n_turns)["role"] == ASSISTANT) | (
            n_turns == size("turns")
        )

    formatted = compute_once(
        conversations,
        written=transform("turns", format_turn),
        cuts=F.filter(sequence(lit(1), size("turns")), is_example_end),
    ).drop("turns")
    is_long = size("cuts") > examples_per_task
    n_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batches = explode_batches(formatted.filter(is_long), "cuts", examples_per_task)
    repartitioned = batches.repartition(n_partitions, "conv_id", "batch_no")
    return _build_examples(
        formatted.filter(~is_long).unionByName(repartitioned.drop("batch_no")), template
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def _build_examples(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Build an example from the first n formatted turns in `written`, for each n in `cuts`."""
    prefixes = conversations.withColumn("n_turns", explode("cuts")).select(
        "conv_id",
        "n_turns",
        array_join(F.slice("written", 1, col("n_turns")), "").alias("text"),
        element_at("written", col("n_turns")).alias("last"),
        (col("n_turns") == size("written")).alias("is_whole"),
    )
    reply_header = template.start + ASSISTANT + template.separator
    has_reply = col("last").startswith(reply_header)
    loss_end = length("text") - len(template.end)
    loss_start = when(
        has_reply, length("text") - length("last") + len(reply_header)
    ).otherwise(loss_end)
    return prefixes.withColumns(
        {"loss_start": loss_start, "loss_end": loss_end, "has_reply": has_reply}
    ).drop("last")
