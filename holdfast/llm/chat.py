"""Conversation formatting for supervised training, with a loss flag on each text segment."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    lag,
    last,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from holdfast.llm.joins import join_null_safe
from holdfast.operators.ordered import row_numbers
from holdfast.operators.reshape import to_aliased_columns
from holdfast.runtime import broadcast_if_small

# The initial state, and the state after a turn whose role is not defined in the template.
START, OTHER = "(start)", "(other)"

# Maximum turns for which a single task propagates state between a conversation's parts. Longer ones are sliced.
TURNS_PER_TASK = 1_000_000


class TurnFormat(NamedTuple):
    """The delimiters around a role's text, and whether the text and suffix contribute to the loss."""

    prefix: str
    suffix: str
    loss_on_text: bool = False
    loss_on_suffix: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine that tracks the previous role and emits text on each transition.

    ``follows`` maps each state to its allowed next roles, and ``final`` lists the accepting states. ``opening`` is
    emitted on leaving ``START``. For an unknown role, the role and text are emitted between the three ``other``
    delimiters. Every delimiter contains one of the ``controls``, which never occur in escaped text.
    """

    formats: Mapping[str, TurnFormat]
    follows: Mapping[str, tuple[str, ...]]
    final: tuple[str, ...]
    opening: str
    other: tuple[str, str, str]
    controls: tuple[str, ...]

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two or more characters and no backslash."
            )
        delimiters = [
            *self.other,
            *(
                delim
                for fmt in self.formats.values()
                for delim in (fmt.prefix, fmt.suffix)
            ),
        ]
        if invalid := [
            delim
            for delim in delimiters
            if not any(control in delim for control in self.controls)
        ]:
            raise ValueError(
                f"A text could imitate the marks {invalid}, which hold no control string."
            )

    def escape(self, text: Column) -> Column:
        """Double every backslash and insert a backslash after the first character of each control string."""
        patterns = (
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn of a formatted conversation or conversation part."""
        role_by_prefix = {fmt.prefix: role for role, fmt in self.formats.items()}
        prefixes = sorted([*role_by_prefix, self.other[0]], key=len, reverse=True)
        position = len(self.opening) if formatted.startswith(self.opening) else 0

        def read_until(delimiter: str) -> str:
            nonlocal position
            start, end = position, formatted.index(delimiter, position)
            position = end + len(delimiter)
            return self.unescape(formatted[start:end])

        while position < len(formatted):
            prefix = next(
                (
                    prefix
                    for prefix in prefixes
                    if formatted.startswith(prefix, position)
                ),
                None,
            )
            if prefix is None:
                raise ValueError(f"No turn starts at character {position}.")
            position += len(prefix)
            if prefix in role_by_prefix:
                yield role_by_prefix[prefix], read_until(
                    self.formats[role_by_prefix[prefix]].suffix
                )
            else:
                yield read_until(self.other[1]), read_until(self.other[2])


INSTRUCT = ChatTemplate(
    formats={
        "system": TurnFormat("[SYS]", "[/SYS]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[REPLY]", "</s>", loss_on_text=True),
    },
    follows={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    },
    final=("assistant",),
    opening="<s>",
    other=("[ROLE]", "[TEXT]", "[/TEXT]"),
    controls=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ),
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, turns_per_part: int = 256
) -> DataFrame:
    """Apply the template to each conversation and return its ``segments``, each with ``text`` and a ``loss`` flag.

    A conversation normally produces one row. Very long ones are split into ``n_parts`` rows of about
    ``turns_per_part`` turns, with a zero-based ``part`` index, so no task holds the entire conversation. Each row
    reports its ``n_turns`` and its invalid role transitions as ``n_violations``. After a violation, the state machine
    continues from the observed role, so no turns are dropped. ``ends_well`` indicates whether the whole conversation
    ends in an accepting state.

    Turns are ordered by ``turn``, nulls last. Ties, including duplicate rows, are kept and ordered by role and text.
    Null roles and texts become empty strings, rows with a null ``conv_id`` form one conversation, and extra columns
    are ignored.
    """
    df = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turn_counts = df.groupBy("conv_id").count()
    oversized_ids = broadcast_if_small(
        turn_counts.filter(col("count") > TURNS_PER_TASK).drop("count")
    )
    df = _with_part_keys(df, turns_per_part)
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
        "turns"
    )
    parts = (
        df.groupBy("part_key")
        .agg(sorted_turns)
        .join(_entry_states(df, oversized_ids, template), "part_key")
    )

    def state_before(index: Column) -> Column:
        previous = get("turns", index - 1)
        return when(index == 0, col("entry_state")).otherwise(
            _next_state(previous["role"], template)
        )

    allowed = [
        f"{state}\n{role}"
        for state, roles in template.follows.items()
        for role in roles
    ]
    transitions = transform(
        "turns", lambda turn, index: concat_ws("\n", state_before(index), turn["role"])
    )
    segments = transform(
        "turns", lambda turn, index: _render_turn(state_before(index), turn, template)
    )
    return parts.select(
        "conv_id",
        "part",
        "n_parts",
        size("turns").cast("long").alias("n_turns"),
        size(F.filter(transitions, lambda transition: ~transition.isin(allowed)))
        .cast("long")
        .alias("n_violations"),
        "ends_well",
        flatten(segments).alias("segments"),
    )


def _with_part_keys(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part_key`` that buckets rows by conversation and turn range, splitting skewed buckets further."""
    bucketed = df.withColumn("range", expr(f"turn DIV {turns_per_part}"))
    counts = bucketed.groupBy("conv_id", "range").count()
    skewed_keys = broadcast_if_small(
        counts.filter(col("count") > 2 * turns_per_part).drop("count")
    )
    if skewed_keys.isEmpty():
        return bucketed.withColumn(
            "part_key", struct("conv_id", "range", lit(0).cast("long").alias("split"))
        )
    keys = ["conv_id", "range"]
    regular = join_null_safe(bucketed, skewed_keys, keys, "left_anti").withColumn(
        "split", lit(0).cast("long")
    )
    skewed = join_null_safe(bucketed, skewed_keys, keys, "left_semi").withColumn(
        "crowd", struct(*keys)
    )
    numbered = row_numbers(skewed, "place", ["turn", "role", "text"], ["crowd"])
    split = numbered.withColumn(
        "split", expr(f"(place - 1) DIV {turns_per_part}")
    ).select(regular.columns)
    return regular.union(split).withColumn("part_key", struct(*keys, "split"))


def _entry_states(
    df: DataFrame, oversized_ids: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute each part's index and entry state (the previous part's exit state) without shuffling any text."""
    last_role = F.max(struct("turn", "role"))["role"]
    exit_states = df.groupBy("conv_id", "part_key").agg(
        _next_state(last_role, template).alias("exit_state")
    )
    if oversized_ids.isEmpty():
        chained = _chain_states_by_window(exit_states)
    else:
        regular, oversized = (
            join_null_safe(exit_states, oversized_ids, ["conv_id"], how)
            for how in ("left_anti", "left_semi")
        )
        chained = _chain_states_by_window(regular).unionByName(
            _chain_states_in_slices(oversized)
        )
    return chained.withColumn("ends_well", col("last_state").isin(*template.final))


def _chain_states_by_window(exit_states: DataFrame) -> DataFrame:
    ordered_window = Window.partitionBy("conv_id").orderBy("part_key")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return exit_states.select(
        "conv_id",
        "part_key",
        (row_number().over(ordered_window) - 1).alias("part"),
        count("*").over(unbounded_window).alias("n_parts"),
        lag("exit_state", 1, START).over(ordered_window).alias("entry_state"),
        last("exit_state").over(unbounded_window).alias("last_state"),
    )


def _chain_states_in_slices(exit_states: DataFrame) -> DataFrame:
    numbered = row_numbers(
        exit_states.withColumn("chain", struct("conv_id")),
        "place",
        ["part_key"],
        ["chain"],
    )
    entry_states = numbered.selectExpr(
        "chain", "place + 1 AS place", "exit_state AS entry_state"
    )
    summaries = numbered.groupBy("chain").agg(
        *to_aliased_columns(n_parts="count(*)", last_state="max_by(exit_state, place)")
    )
    chained = numbered.join(entry_states, ["chain", "place"], "left").join(
        broadcast_if_small(summaries), "chain"
    )
    return chained.fillna({"entry_state": START}).selectExpr(
        "conv_id",
        "part_key",
        "INT(place - 1) AS part",
        "n_parts",
        "entry_state",
        "last_state",
    )


def _next_state(role: Column, template: ChatTemplate) -> Column:
    return when(role.isin(*template.formats), role).otherwise(OTHER)


def _render_turn(state: Column, turn: Column, template: ChatTemplate) -> Column:
    """Render a turn as three segments: prefix, escaped text and suffix."""
    opening = when(state == START, template.opening).otherwise("")

    def build_segments(prefix: Column, fmt: TurnFormat) -> Column:
        texts = concat(opening, prefix), template.escape(turn["text"]), lit(fmt.suffix)
        flags = False, fmt.loss_on_text, fmt.loss_on_suffix
        return array(
            *(
                struct(text.alias("text"), lit(flag).alias("loss"))
                for text, flag in zip(texts, flags)
            )
        )

    role_prefix, text_prefix, text_suffix = template.other
    fallback_prefix = concat(
        lit(role_prefix), template.escape(turn["role"]), lit(text_prefix)
    )
    segments = build_segments(fallback_prefix, TurnFormat(role_prefix, text_suffix))
    for role, fmt in template.formats.items():
        segments = when(
            turn["role"] == role, build_segments(lit(fmt.prefix), fmt)
        ).otherwise(segments)
    return segments
