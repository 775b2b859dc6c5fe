"""Format conversations for supervised training, as text segments that each carry a loss flag.

A `ChatTemplate` defines the turn delimiters, the roles that contribute to the loss, and a
finite-state machine of valid role transitions. A turn's segments depend only on its own role and
text, so formatting needs no shuffle. Only the roles are shuffled to validate transitions, and
conversations of any length are validated in parallel.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.operators.ordered import (
    apply_block_windows,
    following,
    previous_value,
    with_position_blocks,
)

# The initial state. Roles are percent-encoded, so none can collide with this name.
START = "<start>"

# State machine transitions: the roles allowed next in each state. Each turn moves to the state
# named after its role.
ROLE_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}

_MAX_TURN_NUMBER = 2**63 - 1
_READ_BACK_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    Attributes:
        control_strings: The tokenizer's special tokens. Each occurrence in a text is escaped with
            a backslash after its first character, in addition to any backslashes already there.
            All other text is unchanged.
        trained_roles: Roles whose text contributes to the loss.
        train_turn_end: Whether their `turn_end` also contributes, so the model learns to stop.
        transitions: The roles allowed next in each state.
        final_states: The states in which a conversation may end.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    control_strings: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=ROLE_TRANSITIONS.copy
    )
    final_states: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.control_strings}
        for control in self.control_strings:
            if (
                len(control) < 2
                or "\\" in control
                or first_chars.intersection(control[1:])
            ):
                raise ValueError(
                    f"Control string {control!r} cannot be escaped reversibly"
                )
        if not self.turn_end.startswith(self.control_strings):
            raise ValueError(
                "turn_end must begin with a control string, or a text could fake it"
            )
        if re.fullmatch(r"[\w.*%+-]?", self.role_end[:1], re.ASCII):
            raise ValueError(
                "role_end must begin with a character that no role can hold"
            )

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(text, self._escape_points(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        return regexp_replace(text, self._escape_points(r"\\"), "")

    def unescape_string(self, text: str) -> str:
        """Unescape a Python string, for parsing inside a task."""
        return re.sub(self._escape_points(r"\\"), "", text) if "\\" in text else text

    def emit(self, role: Column, text: Column) -> Column:
        """Build a turn's `(text, loss)` segments: header, content and end delimiter."""
        is_trained = role.isin(*self.trained_roles)
        header = concat(lit(self.turn_start), url_encode(role), lit(self.role_end))
        parts = [
            (header, lit(False)),
            (self.escape(text), is_trained),
            (lit(self.turn_end), is_trained & lit(self.train_turn_end)),
        ]
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def fault(self, state: Column, role: Column, is_last: Column) -> Column:
        """Return a turn's validation error, or null if the turn is valid."""
        valid_transitions = [
            f"{source} {target}"
            for source, roles in self.transitions.items()
            for target in roles
        ]
        roles = sorted({role for roles in self.transitions.values() for role in roles})
        return (
            when(~role.isin(roles), "unknown_role")
            .when(~concat_ws(" ", state, role).isin(valid_transitions), "out_of_order")
            .when(is_last & ~role.isin(*self.final_states), "unfinished")
        )

    def _escape_points(self, escape_pattern: str) -> str:
        return "|".join(
            rf"(?<={re.escape(control[0])}){escape_pattern}(?=\\*{re.escape(control[1:])})"
            for control in self.control_strings
        )


class FormattedConversations(NamedTuple):
    """Formatted turns and their validation errors.

    Attributes:
        turns: `(conv_id, turn, role, segments)` for every input row. Concatenating a conversation's
            segments in turn order gives its training text.
        faults: `(conv_id, turn, role, fault)` for each turn that fails validation.
    """

    turns: DataFrame
    faults: DataFrame


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> FormattedConversations:
    """Format and validate `(conv_id, turn, role, text)` rows with a chat template.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows count as
    separate turns. Null roles and texts are treated as empty, and rows with a null `conv_id` form
    one conversation. Invalid turns are still formatted, and validation continues from their role.
    Other columns are ignored, and empty input gives empty output.
    """
    normalized = turns.select(
        *(col(name).cast("bigint") for name in ("conv_id", "turn")),
        *(
            coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    segments = template.emit(col("role"), col("text"))
    return FormattedConversations(
        normalized.withColumn("segments", segments).drop("text"),
        _find_validation_errors(normalized, template),
    )


def parse_formatted_conversations(
    formatted: FormattedConversations, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations by delimiter to verify that nothing was lost or injected.

    Returns one row per conversation with its turn count, the SHA-256 of its newline-terminated
    roles and texts, the length and SHA-256 of the unescaped text that contributes to the loss, its
    formatted length and its first validation error. Hashing is sequential, so each conversation
    streams through a single task, which holds one batch of turns in memory at a time.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        summaries = (
            (key, *_parse_segments(group, template))
            for key, group in groupby(rows, itemgetter(0))
        )
        for summary_batch in batched(summaries, 10_000):
            yield pa.RecordBatch.from_struct_array(
                pa.array(summary_batch, pa.struct(_READ_BACK_SCHEMA))
            )

    content = template.unescape(col("segments")[1]["text"])
    digests = (
        formatted.turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", _turn_sort_key(), "role", content)
        .select("conv_id", inline("segments"))
        .mapInArrow(parse_partition, from_arrow_schema(_READ_BACK_SCHEMA))
    )
    first_errors = formatted.faults.groupBy(col("conv_id").alias("refused")).agg(
        F.min(struct(_turn_sort_key(), "role", "fault"))["fault"].alias("first_fault")
    )
    return digests.join(
        first_errors, col("conv_id").eqNullSafe(col("refused")), "left"
    ).select(
        *digests.columns, col("first_fault").isNull().alias("valid"), "first_fault"
    )


def _turn_sort_key() -> Column:
    return coalesce("turn", lit(_MAX_TURN_NUMBER)).alias("place")


def _find_validation_errors(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    roles = turns.select(
        struct("conv_id").alias("conversation"), _turn_sort_key(), "turn", "role"
    )
    role = url_encode("role")
    # Only turns with the same role can tie in this ordering, so ties do not affect validation.
    with_adjacent_roles = apply_block_windows(
        with_position_blocks(roles, "place"),
        ["conversation"],
        ["place", "role"],
        state=previous_value(role),
        next_role=following(role),
    )
    error = template.fault(
        coalesce("state", lit(START)), role, col("next_role").isNull()
    )
    return with_adjacent_roles.select(
        "conversation.conv_id", "turn", "role", error.alias("fault")
    ).dropna(subset="fault")


def _parse_segments(segments: Iterable[tuple], template: ChatTemplate) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    buffer = ""
    for _, text, loss in segments:
        formatted_chars += len(text)
        if loss:
            loss_text = template.unescape_string(text)
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
        *complete_turns, buffer = (buffer + text).split(template.turn_end)
        for turn in complete_turns:
            role, _, content = turn.removeprefix(template.turn_start).partition(
                template.role_end
            )
            for line in (unquote_plus(role), template.unescape_string(content)):
                turns_digest.update(f"{line}\n".encode())
            n_turns += 1
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
