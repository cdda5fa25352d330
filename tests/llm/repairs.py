"""Pure-Python reference implementation of conversation repair, used to verify the operator."""

import hashlib
import re
from functools import cache
from itertools import pairwise


def detect_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    def classify_turn(index: int, text: str) -> str | None:
        if not text:
            return "blank"
        if turns[index] in turns[:index]:
            return "duplicate"
        return None if text[-1] in ".!?" else "truncated"

    return [
        classify_turn(index, text.strip(" \t\n\v\f\r"))
        for index, (_, text) in enumerate(turns)
    ]


def brute_force_repair(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Find the lowest-cost edit script that yields a valid role sequence by exhaustive search.

    Returns (cost, audit, repaired turns), where audit is the edit script.
    """
    faults = detect_faults(turns)

    @cache
    def repair_suffix(
        index: int, role_initials: str, n_inserted: int
    ) -> tuple[int, str, tuple] | None:
        if not re.fullmatch("s?(ua)*u?", role_initials):
            return None
        candidates = (
            [(0, "", ())]
            if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials)
            else []
        )
        edits = [
            (2, "I", ((role, ""),)) for role in ("user", "assistant") if n_inserted < 3
        ]
        if index < len(turns):
            edits.append((3, "D", ()))
            if faults[index] not in ("blank", "duplicate"):
                truncation_penalty = faults[index] == "truncated"
                edits.append((truncation_penalty, "K", (turns[index],)))
                edits += [
                    (2 + truncation_penalty, "R", ((role, turns[index][1]),))
                    for role in ("user", "assistant")
                ]
        for cost, opcode, output_turns in edits:
            new_initials = "".join(role[:1] or "?" for role, _ in output_turns)
            is_insert = opcode == "I"
            if suffix := repair_suffix(
                index + (not is_insert),
                role_initials + new_initials,
                (n_inserted + 1) * is_insert,
            ):
                candidates.append(
                    (cost + suffix[0], opcode + suffix[1], output_turns + suffix[2])
                )
        return min(candidates, default=None)

    return repair_suffix(0, "", 0)


def expected_audit_row(rows: list[tuple[int | None, str | None, str | None]]) -> tuple:
    """Return the expected audit columns, from ``gaps`` through ``repaired_sha256``.

    ``rows`` holds the (turn, role, text) tuples of one conversation.
    """
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turns = [row[2:] for row in sorted_rows]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, repaired_turns = brute_force_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(detect_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(
            role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (role, _), (next_role, _) in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired_turns)).encode()).hexdigest(),
    )
