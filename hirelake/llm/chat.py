"""Format conversations for fine-tuning, with turn order validation, turn markers and a loss mask.

Templates are declarative. The state machine compiles to a (state, role) lookup and the markers to
string expressions, so no Python runs on the executors. Turns are processed as individual rows, so
a very long conversation is distributed across tasks. Positions and states are computed on narrow
keys, so the text is shuffled only once.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    expr,
    flatten,
    length,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from hirelake.llm.corpus import null_to_empty
from hirelake.llm.spans import span
from hirelake.operators.ordering import with_running_total
from hirelake.sources.scratch import stored

START_STATE = "(start)"
UNKNOWN = "(unknown)"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format, loss mask settings and allowed role transitions for a conversation.

    A turn is rendered as `turn_start`, the role, `role_end`, the text and `turn_end`. The state
    machine begins in `START_STATE`, and each turn moves it to the state named after its role.
    `transitions` lists the roles allowed in each state. After an invalid turn, validation resumes
    from that turn's role, so each violation is reported only once.
    """

    turn_start: str
    role_end: str
    turn_end: str
    control_strings: tuple[str, ...]
    transitions: Mapping[str, tuple[str, ...]]
    final_states: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        if START_STATE not in self.transitions:
            raise ValueError("transitions must say which roles can start")
        if len(self.escape) != 1 or not self.role_end:
            raise ValueError("escape must be one character, and role_end at least one")
        if any(
            len(control) < 2 or self.escape in control
            for control in self.control_strings
        ):
            raise ValueError(
                "a control string needs two characters, and none may be the escape"
            )
        for marker in (self.turn_start, self.turn_end):
            if not any(control in marker for control in self.control_strings):
                raise ValueError(
                    f"{marker!r} holds no control string, so a text could forge it"
                )

    @property
    def roles(self) -> list[str]:
        return sorted(
            {role for allowed in self.transitions.values() for role in allowed}
        )

    def escaped(self, text: Column, before: str = "") -> Column:
        """Escape control strings by inserting the escape character after their first character.

        Existing escape characters are doubled. `before` is the marker that will follow the text;
        a trailing partial control string that this marker would complete is also escaped.
        """
        patterns = [re.escape(self.escape)]
        for control in self.control_strings:
            patterns.append(f"{re.escape(control[0])}(?={re.escape(control[1:])})")
            prefix_lengths = (
                n for n in range(1, len(control)) if before.startswith(control[n:])
            )
            patterns += (
                rf"(?s:.)\z(?<={re.escape(control[:n])})" for n in prefix_lengths
            )
        return regexp_replace(text, "|".join(patterns), f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by `escaped`."""
        return regexp_replace(text, f"(?s){re.escape(self.escape)}(.?)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Build a turn's `header`, `content` and `footer` as (`kind`, `text`, `loss`) structs."""
        is_loss_role = role.isin(*self.loss_roles)
        delimiter = self.role_end[0]
        role_name = replace(
            self.escaped(role), lit(delimiter), lit(self.escape + delimiter)
        )
        parts = {
            "header": (
                concat(lit(self.turn_start), role_name, lit(self.role_end)),
                lit(False),
            ),
            "content": (self.escaped(text, before=self.turn_end), is_loss_role),
            "footer": (lit(self.turn_end), is_loss_role & lit(self.loss_on_turn_end)),
        }
        return array(
            *(
                struct(lit(kind).alias("kind"), part.alias("text"), loss.alias("loss"))
                for kind, (part, loss) in parts.items()
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into each turn's `role` and `text`, using only the markers."""
        start, role_end, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        escape = re.escape(self.escape)
        delimiter = re.escape(self.role_end[0])
        turn_pattern = lit(
            f"(?s){start}((?:[^{escape}{delimiter}]++|{escape}.)*+){role_end}(.*?){end}"
        )
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            ),
        )

    def state_after(self, role: Column) -> Column:
        """Return the state after a turn with the given role."""
        return when(role.isin(self.roles), role).otherwise(UNKNOWN)

    def violation(self, state: Column, role: Column, is_last: Column) -> Column:
        """Return a turn's violation, or null if valid. Any known role may follow an unknown one."""
        transitions = {**self.transitions, UNKNOWN: self.roles}
        entries = (
            lit(x) for name, roles in transitions.items() for x in (name, list(roles))
        )
        is_allowed = array_contains(try_element_at(create_map(*entries), state), role)
        return (
            when(~role.isin(self.roles), "unknown_role")
            .when(~is_allowed.eqNullSafe(True), "out_of_order")
            .when(is_last & ~role.isin(*self.final_states), "unfinished")
        )


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>\n",
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    },
)


def format_turns(
    conversations: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Format and validate each input row as a conversation turn.

    Returns `conv_id`, `position` (1-based), `role`, `state`, `violation` and `segments`.

    Positions are ordered by `turn` (nulls last), with ties broken by role and then text hash.
    Duplicate rows are separate turns. A null text or role is treated as empty, and rows with a null
    `conv_id` form one conversation. Invalid turns are still formatted and are flagged in
    `violation` for the caller to handle. Text is never truncated. Other columns are ignored, and
    empty input produces no rows.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    key = struct(
        "conv_id", "turn", role.alias("role"), xxhash64(text).alias("text_hash")
    )
    turns = conversations.select(key.alias("key"), text.alias("text"))
    turn_states = _compute_turn_states(turns, template)
    # Match the key types exactly so that the window and the join share a shuffle.
    turns = turns.withColumn("key", col("key").cast(turn_states.schema["key"].dataType))

    role = col("key.role")
    position = col("before") + col("copy")
    state = when(col("copy") == 1, col("state")).otherwise(template.state_after(role))
    return (
        turns.withColumn(
            "copy", row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        .join(turn_states, "key")
        .select(
            "key.conv_id",
            position.alias("position"),
            role,
            state.alias("state"),
            template.violation(state, role, position == col("n_turns")).alias(
                "violation"
            ),
            template.segments(role, col("text")).alias("segments"),
        )
    )


def _compute_turn_states(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute the preceding turn count (`before`), incoming `state` and `n_turns` per `key`."""
    key_counts = (
        turns.groupBy("key").count().withColumn("conversation", struct("key.conv_id"))
    )
    order_by = [col("key.turn").asc_nulls_last(), "key.role", "key.text_hash"]
    running_totals = stored(
        with_running_total(key_counts, ["conversation"], order_by, col("count"))
    )
    next_states = running_totals.select(
        "conversation",
        col("running_total").alias("before"),
        template.state_after(col("key.role")).alias("state"),
    )
    return (
        running_totals.withColumn("before", col("running_total") - col("count"))
        .join(next_states, ["conversation", "before"], "left")
        .selectExpr("key", "before", "state", "group_total AS n_turns")
        .fillna({"state": START_STATE})
    )


def validate_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate formatted turns into `n_turns`, `valid` and `first_violation` per conversation."""
    violation_position = when(col("violation").isNotNull(), col("position"))
    return turns.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        (count("violation") == 0).alias("valid"),
        min_by("violation", violation_position).alias("first_violation"),
    )


def build_transcripts(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Concatenate formatted turns into `text`, with the code points to train on as `loss_spans`.

    To bound row size, conversations longer than `turns_per_part` are split into multiple rows,
    numbered by `part`.
    """

    def make_accumulator(end: Column, spans: Column) -> Column:
        return struct(end.alias("end"), spans.alias("spans"))

    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc["end"] + length(segment["text"])
        spans = acc["spans"]
        updated_spans = array_append(spans, span(acc["end"], end))
        return make_accumulator(
            end, when(segment["loss"], updated_spans).otherwise(spans)
        )

    initial = make_accumulator(
        lit(0), array().cast("array<struct<start: int, end: int>>")
    )
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    return (
        turns.groupBy(
            "conv_id", expr(f"(position - 1) DIV {turns_per_part:d}").alias("part")
        )
        .agg(flatten(sorted_turns["segments"]).alias("segments"))
        .select(
            "conv_id",
            "part",
            concat_ws("", "segments.text").alias("text"),
            aggregate("segments", initial, add_segment)["spans"].alias("loss_spans"),
        )
    )
