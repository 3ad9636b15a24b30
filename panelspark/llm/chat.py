"""Chat template formatting, with turn order validated by a state machine over roles."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from panelspark.llm.expressions import bind_once, null_to_empty, with_struct_fields

ESCAPE = "␛"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format, loss masking rules and allowed role order for a conversation.

    A turn is rendered as ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``.
    ``transitions`` maps each state to its allowed roles and their next states; its first key is the
    initial state. With ``train_on_end``, the loss also covers the end marker of a trained turn.
    """

    turn_start: str
    role_end: str
    turn_end: str
    separator: str
    transitions: Mapping[str, Mapping[str, str]]
    final_states: Sequence[str]
    trained_roles: Sequence[str]
    train_on_end: bool = False

    def __post_init__(self) -> None:
        for marker in self.role_controls:
            if not re.fullmatch(f"[^0-9;{ESCAPE}][^{ESCAPE}]*", marker):
                raise ValueError(
                    f"the mark {marker!r} is empty or could be read as an escape code"
                )

    @property
    def text_controls(self) -> list[str]:
        """Control strings that must be escaped in a turn's text."""
        return [self.turn_start, self.turn_end]

    @property
    def role_controls(self) -> list[str]:
        """Control strings that must be escaped in a role name."""
        return [*self.text_controls, self.role_end]


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>",
    separator="\n",
    transitions={
        "opened": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=["answered"],
    trained_roles=["assistant"],
)


def _escape_codes(controls: Sequence[str]) -> list[tuple[Column, Column]]:
    return [
        (lit(marker), lit(f"{ESCAPE}{i};"))
        for i, marker in enumerate([ESCAPE, *controls])
    ]


def escape(text: Column, controls: Sequence[str]) -> Column:
    """Replace control strings, and the escape character itself, with numbered escape codes."""
    for marker, code in _escape_codes(controls):
        text = replace(text, marker, code)
    return text


def unescape(text: Column, controls: Sequence[str]) -> Column:
    """Restore the original text. This is the exact inverse of :func:`escape`."""
    for marker, code in reversed(_escape_codes(controls)):
        text = replace(text, code, marker)
    return text


def _run_role_state_machine(roles: Column, template: ChatTemplate) -> Column:
    """Return the final ``state`` (null if a role was rejected) and the ``accepted`` role count."""

    def advance(acc: Column, role: Column) -> Column:
        next_states = [
            when((acc.state == state) & (role == allowed_role), next_state)
            for state, role_transitions in template.transitions.items()
            for allowed_role, next_state in role_transitions.items()
        ]
        state = coalesce(*next_states)
        accepted = acc.accepted + state.isNotNull().cast("int")
        return struct(state.alias("state"), accepted.alias("accepted"))

    initial = lit(next(iter(template.transitions)))
    return aggregate(
        roles, struct(initial.alias("state"), lit(0).alias("accepted")), advance
    )


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    role = escape(turn.role, template.role_controls)
    is_trained = turn.role.isin(*template.trained_roles)
    segments = [
        (concat(lit(template.turn_start), role, lit(template.role_end)), lit(False)),
        (escape(turn.text, template.text_controls), is_trained),
        (lit(template.turn_end), is_trained & lit(template.train_on_end)),
        (lit(template.separator), lit(False)),
    ]
    return array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Build one training example per conversation from ``conv_id, turn, role, text`` rows.

    Returns ``conv_id``, ``segments`` (each a ``text`` with a ``loss`` flag), their concatenation
    ``text``, ``valid`` (the template allows the role order), ``refused_turn`` (zero-based index of
    the first rejected turn) and ``complete`` (the conversation ends in a final state).

    Invalid conversations are flagged but still formatted in full. A null role or text is treated as
    empty. Null turn numbers sort last, ties are broken by role and text, and duplicate rows become
    duplicate turns. Rows with a null ``conv_id`` are dropped. Each example is a single row, so a
    conversation must fit in memory, like a document. Empty input produces no rows.
    """
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))
    grouped_df = (
        turns.filter(isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
    )
    segments = flatten(transform("turns", lambda turn: _build_segments(turn, template)))

    def build_result(validation: Column) -> Column:
        is_valid = validation.state.isNotNull()
        return struct(
            array_join("segments.text", "").alias("text"),
            is_valid.alias("valid"),
            when(~is_valid, validation.accepted).alias("refused_turn"),
            (is_valid & validation.state.isin(*template.final_states)).alias(
                "complete"
            ),
        )

    segmented_df = grouped_df.withColumn("segments", segments)
    return with_struct_fields(
        segmented_df,
        bind_once(_run_role_state_machine(col("turns.role"), template), build_result),
    ).drop("turns")


def parse_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(block: Column) -> Column:
        body = substring_index(block, template.turn_end, 1)
        role = substring_index(body, template.role_end, 1)
        text = substr(body, length(role) + len(template.role_end) + 1)
        return struct(
            unescape(role, template.role_controls).alias("role"),
            unescape(text, template.text_controls).alias("text"),
        )

    blocks = split(formatted, re.escape(template.turn_start))
    return transform(F.filter(blocks, lambda _, index: index > 0), parse_turn)


def extract_trained_text(segments: Column, template: ChatTemplate = CHATML) -> Column:
    """Concatenate and unescape the text of all segments that contribute to the loss."""
    loss_segments = F.filter(segments, lambda segment: segment.loss)
    return unescape(array_join(loss_segments.text, ""), template.text_controls)


def audit_examples(examples: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Compute counts and checksums of formatted conversations to reconcile with the source data.

    ``turns_sha256`` hashes the role and the text of each turn, each followed by a newline.
    """
    parsed_df = examples.withColumns(
        {
            "turns": parse_turns(col("text"), template),
            "trained": extract_trained_text(col("segments"), template),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
        "refused_turn",
        "complete",
    )
