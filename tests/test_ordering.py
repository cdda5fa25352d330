from collections import defaultdict
from random import Random

import pytest

from tests.builders import collect_sorted_rows
from voucherflow.operators.backlog import plan_runs
from voucherflow.operators.ordering import top_n_per_group, number_rows, with_previous


@pytest.fixture
def lopsided(spark, many_partitions):
    """Return a skewed DataFrame and its sorted rows. The largest group spans several partitions."""
    rng = Random(0)
    groups = ["big"] * 8 + ["small", None]
    rows = [
        (rng.choice(groups), key, rng.choice([None] * 150 + [key]))
        for key in rng.sample(range(10**6), 1500)
    ]
    return spark.createDataFrame(rows, "g string, key long, value long"), sorted(
        rows, key=_key
    )


def _key(row: tuple) -> int:
    return row[1]


def _expected_positions(rows: list[tuple]) -> list[tuple[int, int]]:
    group_counts, positions = defaultdict(int), []
    for group, key, _ in rows:
        group_counts[group] += 1
        positions.append((key, group_counts[group]))
    return positions


def test_row_numbers_are_consecutive_across_partitions(lopsided):
    df, rows = lopsided
    assert collect_sorted_rows(
        number_rows(df, ["g"], ["key"], "n"), "key", "n"
    ) == _expected_positions(rows)


def test_row_numbers_are_global_without_group_keys(lopsided):
    df, rows = lopsided
    expected = [(row[1], position) for position, row in enumerate(rows, 1)]
    assert (
        collect_sorted_rows(number_rows(df, [], ["key"], "n"), "key", "n") == expected
    )


def test_previous_value_is_forward_filled_across_all_null_partitions(lopsided):
    df, rows = lopsided
    last_by_group, expected = {}, []
    for group, key, value in rows:
        expected.append((key, last_by_group.get(group)))
        last_by_group[group] = last_by_group.get(group) if value is None else value
    result_df = with_previous(df, ["g"], ["key"], {"value": "previous"})
    assert collect_sorted_rows(result_df, "key", "previous") == expected


@pytest.mark.parametrize("limit", [3, 1100])
def test_top_n_below_and_above_window_group_limit_threshold(lopsided, limit):
    df, rows = lopsided
    expected = [
        (key, position)
        for key, position in _expected_positions(rows)
        if position <= limit
    ]
    assert (
        collect_sorted_rows(top_n_per_group(df, ["g"], ["key"], limit, "n"), "key", "n")
        == expected
    )


def _simulate_first_runs(
    queue: dict[int, bool], batch_size: int
) -> dict[int, int | None]:
    first_run, pending, run = dict.fromkeys(queue), sorted(queue), 0
    while True:
        run += 1
        batch = pending[:batch_size]
        first_run |= {id: first_run[id] or run for id in batch}
        if not any(queue[id] for id in batch):
            return first_run
        pending = [id for id in batch if not queue[id]] + pending[batch_size:]


@pytest.mark.parametrize("cap", [1, 2, 7])
def test_planned_runs_match_queue_simulation(spark, many_partitions, cap):
    rng = Random(cap)
    settle_rates = [0, 0.5, 0.8, 0.9, 0.97, 1] * 3
    queues = {
        issuer: {issuer * 100 + n: rng.random() < settle_rate for n in range(70)}
        for issuer, settle_rate in enumerate(settle_rates)
    }
    rows = [
        (issuer, *entry) for issuer, queue in queues.items() for entry in queue.items()
    ]
    queued_df = spark.createDataFrame(rows, "empresa_id long, id long, settles boolean")
    expected = [
        entry
        for queue in queues.values()
        for entry in _simulate_first_runs(queue, cap).items()
    ]
    assert collect_sorted_rows(plan_runs(queued_df, cap), "id", "first_run") == expected
