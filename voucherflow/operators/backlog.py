"""Compute how a queue drains under a batch size limit, without simulating each run.

Each run processes an issuer's first ``batch_size`` queued vouchers. Settled vouchers leave the
queue; the rest (blockers) occupy a slot in every later run. After b blockers, a run advances by
``batch_size - b`` vouchers, so the positions of an issuer's first ``batch_size`` blockers
determine the run in which each voucher is processed. The cost is independent of the number of runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow.operators.joins import skew_join
from voucherflow.operators.ordering import top_n_per_group, number_rows


def plan_runs(queue: DataFrame, batch_size: int) -> DataFrame:
    """Add first_run to queued vouchers, whose ``settles`` flag marks those that leave the queue.

    first_run is null for a voucher that is never processed because at least ``batch_size``
    blockers precede it.
    """
    numbered = number_rows(queue, ["empresa_id"], ["id"], "position")
    blockers = (
        top_n_per_group(
            numbered.filter("NOT settles"),
            ["empresa_id"],
            ["position"],
            batch_size,
            "place",
        )
        .groupBy("empresa_id")
        .agg(F.sort_array(F.collect_list("position")).alias("blockers"))
    )

    def runs_to_reach(position: str, progress: str, n_blockers: str) -> str:
        step = f"({batch_size} - {n_blockers})"
        return f"((greatest({position} - {progress}.taken, 0) + {step} - 1) div {step})"

    # progress[b] holds the cumulative number of runs and of processed vouchers at the end of the
    # run that first processes the b-th blocker.
    initial_progress = "array(named_struct('runs', 0L, 'taken', 0L))"
    previous = "element_at(so_far, -1)"
    n_prior_blockers = "(size(so_far) - 1)"
    additional_runs = runs_to_reach("blocker", previous, n_prior_blockers)
    progress = f"""aggregate(blockers, {initial_progress}, (so_far, blocker) -> array_append(so_far,
        named_struct(
            'runs', {previous}.runs + {additional_runs},
            'taken', {previous}.taken + {additional_runs} * ({batch_size} - {n_prior_blockers}))))"""

    prior_progress = f"get(coalesce(progress, {initial_progress}), n_ahead)"
    first_run = f"{prior_progress}.runs + {runs_to_reach('position', prior_progress, 'n_ahead')}"
    n_ahead = "coalesce(array_size(filter(blockers, blocker -> blocker < position)), 0)"
    return (
        skew_join(
            numbered,
            blockers.withColumn("progress", F.expr(progress)),
            ["empresa_id"],
            "left",
        )
        .withColumn("n_ahead", F.expr(n_ahead))
        .selectExpr(
            *queue.columns,
            f"int(if(n_ahead < {batch_size}, {first_run}, NULL)) AS first_run",
        )
    )
