"""Repair the structure of conversations with minimum-cost edits.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
Roles are identified by their first letter. The edit operations, encoded by their initials, are
Keep, Rerole (change the role), Delete and Insert. They form a lattice over (position, last emitted
role), which ``lattice.shortest_path`` searches bidirectionally.

No task holds more than ``turns_per_part`` turns of one conversation. Longer conversations are split
into parts, and each part is solved for every pair of entry and exit states. The same search then
selects the best chain of these transitions, using only a few numbers per part. If there are too
many parts for one task, runs of consecutive parts are solved the same way and become the parts of
the next recursion level.
"""

from collections.abc import Callable, Sequence
from functools import cache, lru_cache
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from voucherflow.llm.lattice import Layer, Step, shortest_path
from voucherflow.llm.runtime import operator
from voucherflow.llm.words import WHITE_SPACE
from voucherflow.operators.joins import anti_join, skew_join
from voucherflow.operators.ordering import number_rows
from voucherflow.operators.parts import compute_digests, part_number
from voucherflow.sources.scratch import stage

TURNS_PER_PART = 256
PARTS_PER_RUN = 256

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# Additional cost of retaining a truncated turn.
TRUNCATION_COST = 1

# Each turn gets the first fault that applies. Blank and duplicate turns must be deleted.
FAULT_CODES = {"blank": "b", "duplicate": "d", "truncated": "t"}
NO_FAULT = "-"

# States: before the first turn, the initial of the last emitted role, and after the last turn.
START, SYSTEM, USER, ASSISTANT, END = "^sua$"
ROLE_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

_TRANSITIONS_TYPE = "array<struct<entry string, exit string, cost long>>"
_IS_LAST_PART = "part_no = n_parts"


@operator
def repair_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Repair each conversation in ``turns`` (conv_id, turn, role, text) at minimum cost.

    A turn is blank if it contains only whitespace, otherwise a duplicate if an earlier turn has the
    same role and text, otherwise truncated if it does not end in ``.``, ``!`` or ``?``. Ties between
    equal-cost repairs go to the one whose edit codes sort first in ASCII order.

    Returns one row per conversation part: conv_id, part_no, n_parts, ``turns`` (the repaired turn,
    role and text; inserted turns have a null number and empty text), ``opens`` (true if no repaired
    turn precedes this part), ``audit`` (the edit codes), cost, and ``roles`` and ``faults`` (one
    character per original turn). The repair does not depend on ``turns_per_part``.

    Turns are ordered by number with nulls first, then by role and text. A null role or text is
    treated as empty, and rows with a null conv_id form one conversation. Repeated rows count as
    duplicates. Other columns are ignored, and empty input returns no rows. Each task needs memory
    for a few copies of a part's texts, whose length is not limited.
    """
    turns = turns.selectExpr(
        "struct(conv_id) AS key",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    part_counts = (
        turns.groupBy("key").count().select("key", part_number("count", turns_per_part))
    )
    long_convs = stage(part_counts.toDF("key", "n_parts").where("n_parts > 1"))
    parts = _group_short_conversations(anti_join(turns, long_convs, ["key"]))
    if not long_convs.isEmpty():
        long_parts = stage(
            _split_long_conversations(
                skew_join(turns, long_convs, ["key"]), turns_per_part
            )
        )
        parts = parts.unionByName(
            skew_join(
                long_parts, _resolve_boundary_states(long_parts), ["key", "part_no"]
            )
        )

    plan_udf = _make_row_udf(
        _plan_repair,
        "struct<audit string, cost long, kept array<struct<place int, role string>>>",
    )
    repaired_expr = """transform(plan.kept, step -> struct(
        get(turns, step.place).turn AS turn,
        coalesce(step.role, get(turns, step.place).role) AS role,
        coalesce(get(turns, step.place).text, '') AS text))"""
    return parts.withColumn(
        "plan", plan_udf("roles", "faults", "entry", "exit")
    ).selectExpr(
        "key.conv_id",
        "part_no",
        "n_parts",
        f"{repaired_expr} AS turns",
        f"entry = '{START}' AS opens",
        "plan.audit",
        "plan.cost",
        "roles",
        "faults",
    )


@operator
def repaired_turns(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the output of ``repair_conversations`` flattened to (conv_id, turn, role, text).

    Turns are renumbered consecutively from 0. ``original_turn`` holds the input turn number, or
    null for an inserted turn. Conversations with no remaining turns produce no rows.
    """
    parts = repair_conversations(turns, turns_per_part).withColumn(
        "key", F.struct("conv_id")
    )
    # The window processes only one count per part of a long conversation, and no text.
    part_sizes = parts.where("n_parts > 1").selectExpr(
        "key", "part_no", "size(turns) AS size"
    )
    n_before = F.sum("size").over(Window.partitionBy("key").orderBy("part_no")) - F.col(
        "size"
    )
    offsets = part_sizes.select("key", "part_no", n_before.alias("n_before"))
    return (
        skew_join(parts, offsets, ["key", "part_no"], "left")
        .select("conv_id", "n_before", F.posexplode("turns").alias("place", "kept"))
        .selectExpr(
            "conv_id",
            "coalesce(n_before, 0) + place AS turn",
            "kept.role",
            "kept.text",
            "kept.turn AS original_turn",
        )
    )


@operator
def audit_conversations(
    turns: DataFrame,
    expected: DataFrame | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Summarize each conversation's faults and the edits made by ``repair_conversations``.

    Returns conv_id, gaps (turn numbers missing between the first and last), the blank, duplicate
    and truncated counts, illegal (adjacent role pairs other than system-user, user-assistant or
    assistant-user), cost, audit, and repaired_sha256 (the digest of the repaired turns formatted as
    ``role:text`` lines). A conv_id in ``expected`` with no turns gets zero counts, an empty audit
    and the digest of the empty string.
    """
    parts = repair_conversations(turns, turns_per_part)
    lines_expr = (
        r"array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\n')"
    )
    content = F.expr(
        rf"binary(concat(if(opens OR size(turns) = 0, '', '\n'), {lines_expr}))"
    )
    gaps_expr = "try_subtract(max(turn), min(turn)) - count(DISTINCT turn) + 1 AS gaps"
    # Union the inputs and aggregate once, so null ids do not need a null-safe join.
    metrics = parts.selectExpr(
        "conv_id", "cost", "faults", "struct(part_no, audit, roles) AS letters"
    )
    for extra_df in (
        compute_digests(parts.withColumn("content", content), ["conv_id"]),
        turns.groupBy("conv_id").agg(F.expr(gaps_expr)),
        (turns if expected is None else expected).select("conv_id").distinct(),
    ):
        metrics = metrics.unionByName(extra_df, allowMissingColumns=True)

    def sum_or_zero(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    sorted_parts = F.sort_array(F.collect_list("letters"))
    roles = F.array_join(sorted_parts["roles"], "")
    legal_pattern = "|".join(
        f"{role}(?={ROLE_TRANSITIONS[role][0]})" for role in (SYSTEM, USER, ASSISTANT)
    )
    n_illegal = F.greatest(F.length(roles) - 1, F.lit(0)) - F.regexp_count(
        roles, F.lit(legal_pattern)
    )
    return metrics.groupBy("conv_id").agg(
        sum_or_zero("gaps").alias("gaps"),
        *[
            sum_or_zero(F.regexp_count("faults", F.lit(code))).alias(name)
            for name, code in FAULT_CODES.items()
        ],
        n_illegal.cast("long").alias("illegal"),
        sum_or_zero("cost").alias("cost"),
        F.array_join(sorted_parts["audit"], "").alias("audit"),
        F.coalesce(F.max("sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Collect each short conversation into a single part."""
    flagged_expr = """transform(turns, (own, place) -> struct(own.turn, own.role, own.text, exists(
        slice(turns, 1, place), other -> other.role = own.role AND other.text = own.text
    ) AS is_repeat))"""
    grouped = turns.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    part_exprs = (
        "1L AS part_no",
        "1L AS n_parts",
        f"'{START}' AS entry",
        f"'{END}' AS exit",
    )
    return _encode_roles_and_faults(
        grouped.selectExpr("key", f"{flagged_expr} AS turns", *part_exprs)
    )


def _split_long_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts, distributing the sort and duplicate detection."""
    # Add a unique tiebreaker so that even a long run of identical rows can be split into slices.
    turns_with_id = stage(turns.withColumn("copy", F.monotonically_increasing_id()))
    numbered = number_rows(
        turns_with_id, ["key"], ["turn", "role", "text", "copy"], "turn_no"
    )
    numbered = numbered.withColumn("digest", F.sha2("text", 256))
    dedup_keys = ["key", "role", "digest"]
    first_occurrences = numbered.groupBy(*dedup_keys).agg(
        F.min("turn_no").alias("first_no")
    )
    turn_struct = F.expr(
        "struct(turn_no, struct(turn, role, text, turn_no > first_no AS is_repeat) AS turn)"
    )
    return _encode_roles_and_faults(
        skew_join(numbered, first_occurrences, dedup_keys)
        .groupBy(
            "key", part_number("turn_no", turns_per_part).alias("part_no"), "n_parts"
        )
        .agg(F.sort_array(F.collect_list(turn_struct))["turn"].alias("turns"))
    )


def _encode_roles_and_faults(parts: DataFrame) -> DataFrame:
    """Add ``roles`` and ``faults``, one character per turn. The search uses no other turn data."""

    def encode_role(turn: Column) -> Column:
        initial = F.left(turn.role, F.lit(1))
        return F.when(initial.isin(SYSTEM, USER, ASSISTANT), initial).otherwise("?")

    def encode_fault(turn: Column) -> Column:
        last_char = F.right(F.btrim(turn.text, F.lit(WHITE_SPACE.decode())), F.lit(1))
        return (
            F.when(last_char == "", FAULT_CODES["blank"])
            .when(turn.is_repeat, FAULT_CODES["duplicate"])
            .when(last_char.isin(".", "!", "?"), NO_FAULT)
            .otherwise(FAULT_CODES["truncated"])
        )

    code_arrays = {
        "roles": F.transform("turns", encode_role),
        "faults": F.transform("turns", encode_fault),
    }
    return parts.withColumns(
        {name: F.array_join(codes, "") for name, codes in code_arrays.items()}
    )


def _resolve_boundary_states(parts: DataFrame) -> DataFrame:
    """Return each part's entry and exit states in the best repair of the whole conversation."""
    transitions = _make_row_udf(_best_turn_transitions, _TRANSITIONS_TYPE)(
        "roles", "faults", F.expr(_IS_LAST_PART)
    )
    return _chain_parts(
        parts.select("key", "part_no", "n_parts", transitions.alias("ways"))
    )


def _chain_parts(parts: DataFrame) -> DataFrame:
    """Return (key, part_no, entry, exit) for the best chain of the transitions in ``ways``.

    Each run of parts is searched in one task. A single-run conversation goes from START to END.
    For longer conversations, each run's states are resolved recursively by treating runs as parts.
    """
    run_cols = [
        part_number(name, PARTS_PER_RUN).alias(name) for name in ("part_no", "n_parts")
    ]
    sorted_transitions = F.sort_array(F.collect_list(F.struct("part_no", "ways")))[
        "ways"
    ]
    runs = stage(
        parts.groupBy("key", *run_cols).agg(sorted_transitions.alias("members"))
    )
    resolved_runs = runs.where("n_parts = 1").withColumns(
        {"entry": F.lit(START), "exit": F.lit(END)}
    )
    if not (unresolved_runs := runs.where("n_parts > 1")).isEmpty():
        transitions = _make_row_udf(_best_part_transitions, _TRANSITIONS_TYPE)(
            "members", F.expr(_IS_LAST_PART)
        )
        states = _chain_parts(
            unresolved_runs.select(
                "key", "part_no", "n_parts", transitions.alias("ways")
            )
        )
        resolved_runs = resolved_runs.unionByName(
            unresolved_runs.join(states, ["key", "part_no"])
        )
    chain_udf = _make_row_udf(
        _find_best_chain, "array<struct<entry string, exit string>>"
    )
    return resolved_runs.select(
        "key",
        "part_no",
        F.posexplode(chain_udf("members", "entry", "exit")).alias("place", "states"),
    ).selectExpr(
        "key", f"(part_no - 1) * {PARTS_PER_RUN} + place + 1 AS part_no", "states.*"
    )


def _make_row_udf(row_fn: Callable, result_type: str) -> Callable[..., Column]:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(row_fn, *[column.to_pylist() for column in columns]), arrow_type
        )

    return F.arrow_udf(apply, result_type)


@cache
def _candidate_edits(role: str | None = None, fault: str | None = None) -> Layer:
    """Return the edits allowed at a turn, or at the end of the conversation if ``role`` is None."""
    steps = []
    for state, allowed_roles in ROLE_TRANSITIONS.items():
        expected_role = allowed_roles[-1]
        steps.append(Step(INSERT, state, expected_role, EDIT_COSTS[INSERT], advance=0))
        if role is None:
            steps += [Step("", state, END, 0)] * (state in (START, ASSISTANT))
            continue
        steps.append(Step(DELETE, state, state, EDIT_COSTS[DELETE]))
        if fault not in (FAULT_CODES["blank"], FAULT_CODES["duplicate"]):
            penalty = TRUNCATION_COST * (fault == FAULT_CODES["truncated"])
            steps += [Step(KEEP, state, role, EDIT_COSTS[KEEP] + penalty)] * (
                role in allowed_roles
            )
            steps.append(
                Step(REROLE, state, expected_role, EDIT_COSTS[REROLE] + penalty)
            )
    return Layer(steps)


def _build_turn_layers(roles: str, faults: str, is_last: bool) -> list[Layer]:
    """Build one lattice layer per turn, plus a final layer for a conversation's last part.

    Only the last part may end in inserts, so each repair splits into parts in exactly one way.
    """
    return [*map(_candidate_edits, roles, faults), *[_candidate_edits()] * is_last]


def _build_part_layers(parts: list[list[dict]]) -> list[Layer]:
    """Build one lattice layer per part, labeling each transition with its rank.

    A part's audit strings are prefix-free, so ranks order chains the same way the strings would.
    """
    return [
        Layer(Step(rank, *edge.values()) for rank, edge in enumerate(edges))
        for edges in parts
    ]


@lru_cache(maxsize=4096)
def _plan_repair(roles: str, faults: str, entry: str, exit: str) -> dict:
    """Plan a part's repair. ``kept`` lists each output turn's input index and new role, if any."""
    steps = shortest_path(_build_turn_layers(roles, faults, exit == END), entry, exit)
    edits = [step for step in steps if step.label]
    positions = accumulate((edit.advance for edit in edits), initial=0)
    output_turns = [
        (
            position if edit.advance else None,
            None if edit.label == KEEP else ROLE_NAMES[edit.target],
        )
        for edit, position in zip(edits, positions)
        if edit.label != DELETE
    ]
    audit = "".join(edit.label for edit in edits)
    return {
        "audit": audit,
        "cost": sum(edit.cost for edit in edits),
        "kept": output_turns,
    }


def _best_transitions(
    layers: Sequence[Layer], is_last: bool
) -> list[tuple[str, str, int]]:
    """Return (entry, exit, cost) of the best repair for each state pair, sorted by audit string."""
    transitions = []
    for entry, exit in product(
        ROLE_TRANSITIONS, [END] if is_last else ROLE_TRANSITIONS
    ):
        if steps := shortest_path(layers, entry, exit):
            labels = [step.label for step in steps]
            transitions.append((labels, entry, exit, sum(step.cost for step in steps)))
    return [transition[1:] for transition in sorted(transitions)]


def _best_turn_transitions(
    roles: str, faults: str, is_last: bool
) -> list[tuple[str, str, int]]:
    return _best_transitions(_build_turn_layers(roles, faults, is_last), is_last)


def _best_part_transitions(
    parts: list[list[dict]], is_last: bool
) -> list[tuple[str, str, int]]:
    return _best_transitions(_build_part_layers(parts), is_last)


def _find_best_chain(
    parts: list[list[dict]], entry: str, exit: str
) -> list[tuple[str, str]]:
    return [
        (step.source, step.target)
        for step in shortest_path(_build_part_layers(parts), entry, exit)
    ]
