"""Evaluate the models on held-out data."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.builders import (
    DIRECT_RUC,
    ose_reply,
    collect_sorted_rows,
    voucher,
    write_tables,
)
from voucherflow import open_tables
from voucherflow.plans import models
from voucherflow.plans.replies import cluster_fault_texts


def test_rejections_rank_above_acceptances_on_held_out_invoices(
    spark, sample_tables, output
):
    scored_df = models.predict_invoice_rejection(spark, sample_tables("sf0.1"), output)
    test_pdf = scored_df.where("split = 'test'").toPandas()
    rejected, accepted = (
        test_pdf.risk[test_pdf.label == label].to_numpy() for label in (1, 0)
    )
    area_under_roc = (np.sign(rejected[:, None] - accepted).mean() + 1) / 2
    assert area_under_roc >= 0.8

    rescored_df = models.score_invoices(open_tables(spark, output))
    assert collect_sorted_rows(rescored_df, "id", "risk") == collect_sorted_rows(
        scored_df, "id", "risk"
    )


def test_invoices_with_missing_features_get_valid_probabilities(spark, awkward_tables):
    risks = collect_sorted_rows(
        models.predict_invoice_rejection(spark, awkward_tables), "risk"
    )
    assert risks and all(0 <= risk <= 1 for (risk,) in risks)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(held_out_state: int) -> list[tuple]:
        held_out = voucher(
            2, estado_id=held_out_state, fecha_emision=datetime(2024, 10, 16)
        )
        ledger = [voucher(1, estado_id=3, fecha_emision=None), held_out, voucher(3)]
        folder = write_tables(tmp_path / str(held_out_state), vouchers=ledger)
        return collect_sorted_rows(
            models.predict_invoice_rejection(spark, folder), "id", "split", "risk"
        )

    scores_if_rejected = compute_scores(2)
    assert [split for _, split, _ in scores_if_rejected] == ["train", "test", "pending"]
    assert scores_if_rejected == compute_scores(3)


def test_forecast_beats_mean_baseline_on_held_out_week(spark, sample_tables):
    forecast_pdf = models.forecast_daily_volume(
        spark, sample_tables("sf0.1")
    ).toPandas()
    assert (forecast_pdf.groupby("empresa_id").size() == 7).all() and (
        forecast_pdf.forecast >= 0
    ).all()
    squared_errors = {
        name: ((forecast_pdf[name] - forecast_pdf.actual) ** 2).sum()
        for name in ("forecast", "baseline")
    }
    assert squared_errors["forecast"] < squared_errors["baseline"]


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark, source):
    saturdays = [datetime(2024, 9, 7) + timedelta(weeks=n) for n in range(7)]
    ledger = [voucher(id, fecha_emision=day) for id, day in enumerate(saturdays * 10)]
    future_vouchers = [
        voucher(-id, empresa_id=id, fecha_emision=datetime(2024, 10, 25))
        for id in (1, 2)
    ]
    folder = source(
        vouchers=[*ledger, *future_vouchers, voucher(-3, fecha_emision=None)]
    )
    forecast_df = models.forecast_daily_volume(spark, folder)
    forecast_rows = collect_sorted_rows(
        forecast_df, "forecast_date", "actual", "forecast", "baseline"
    )
    _, actual, forecast, baseline = zip(*forecast_rows)
    assert actual == (1, 0, 0, 0, 0, 0, 0)
    assert forecast == pytest.approx((0, 10, 0, 0, 0, 0, 0))
    assert baseline == pytest.approx((70 / 54,) * 7)


def test_faults_cluster_by_cause_despite_numbers_stack_traces_and_wording(
    spark, source
):
    # Synthetic fault messages.
    stack_trace = "".join(f"\n  en modulo.paso{n}(linea {n})" for n in range(300))
    faults = [
        *[f"Tiempo de espera agotado tras {n} ms en el nodo {n}" for n in range(3)],
        "TIEMPO de espera agotado tras 9 ms en el nodo principal" + stack_trace,
        *[f"La firma del archivo {DIRECT_RUC}-01-F00{n} no coincide" for n in range(2)],
        "La firma del archivo RA-1 no coincide" + stack_trace,
        "El receptor 5 no figura en el padrón",
        "",
        "500",
    ]
    replies = [
        ose_reply(n, f"<faultstring>{text}</faultstring>")
        for n, text in enumerate(faults)
    ]
    clusters_df = cluster_fault_texts(
        spark, source(responses=[*replies, replies[0], ose_reply(99, "")])
    )
    assert collect_sorted_rows(clusters_df, "cause", "n_faults", "n_templates") == [
        ("", 1, 1),
        ("#", 1, 1),
        ("el receptor # no figura en el padrón", 1, 1),
        ("la firma del archivo # no coincide", 3, 2),
        ("tiempo de espera agotado tras # ms en el nodo #", 4, 2),
    ]
