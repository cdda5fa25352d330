"""Compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.builders import voucher, write_tables
from voucherflow.plans import reports


@pytest.fixture(scope="module", params=["awkward", "overflowing", "sf0.1"])
def ledger(request, awkward_tables, sample_tables, tmp_path_factory):
    """Return a source directory and its vouchers. In "overflowing", customers exceed sketch capacity."""
    if request.param == "overflowing":
        rng = Random(0)
        tmp_dir = tmp_path_factory.mktemp("overflowing")
        for file_index in range(4):
            rows = [
                voucher(
                    file_index * 30_000 + n,
                    tipo_documento_cliente="1",
                    documento_cliente=str(int(rng.paretovariate(0.05))),
                    total=Decimal(rng.randrange(-(10**17), 10**18)) / 100,
                )
                for n in range(30_000)
            ]
            source_dir = write_tables(tmp_dir, vouchers=rows)
    else:
        source_dir = (
            awkward_tables
            if request.param == "awkward"
            else sample_tables(request.param)
        )
    return source_dir, pq.read_table(f"{source_dir}/vouchers.parquet").to_pylist()


def test_distinct_customers_are_within_five_percent(spark, ledger):
    source_dir, vouchers = ledger
    customers = defaultdict(list)
    for row in vouchers:
        doc_type = row["tipo_documento_cliente"]
        doc_number = row["documento_cliente"]
        if row["fecha_emision"] and doc_type not in (None, "0") and doc_number:
            for period in (f"{row['fecha_emision']:%Y-%m}", "all"):
                customers[row["empresa_id"], period].append((doc_type, doc_number))

    estimates = reports.approx_distinct_customers(spark, source_dir).collect()
    assert sorted((row.empresa_id, row.period) for row in estimates) == sorted(
        customers
    )
    for row in estimates:
        customer_keys = customers[row.empresa_id, row.period]
        assert row.n_vouchers == len(customer_keys)
        assert row.n_customers == pytest.approx(
            len(set(customer_keys)), rel=0.05, abs=2
        )


def test_quantiles_are_observed_totals_within_rank_error_bound(spark, ledger):
    source_dir, vouchers = ledger
    totals = defaultdict(list)
    for row in vouchers:
        if row["tipo"] is not None and row["total"] is not None:
            totals[row["empresa_id"], row["tipo"]].append(row["total"])

    estimates = reports.approx_total_quantiles(spark, source_dir).collect()
    assert sorted((row.empresa_id, row.tipo) for row in estimates) == sorted(totals)
    for row in estimates:
        sorted_totals = sorted(totals[row.empresa_id, row.tipo])
        n = len(sorted_totals)
        assert (row.n_vouchers, row.min_total, row.max_total) == (
            n,
            sorted_totals[0],
            sorted_totals[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = [
                rank for rank, total in enumerate(sorted_totals, 1) if total == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.001 * n + 1


def test_reports_all_frequent_customers_and_no_rare_ones(spark, ledger):
    source_dir, vouchers = ledger
    counts = Counter(
        row["documento_cliente"] for row in vouchers if row["documento_cliente"]
    )
    n = counts.total()
    estimates = dict(reports.approx_frequent_customers(spark, source_dir).collect())
    assert estimates.keys() >= {
        doc_number for doc_number in counts if counts[doc_number] >= 0.001 * n
    }
    for doc_number, estimate in estimates.items():
        assert counts[doc_number] >= 0.0005 * n
        assert abs(estimate - counts[doc_number]) <= 0.0005 * n
