from datetime import date, datetime

import pytest
from voucherflow import Settings, cli
from voucherflow.catalog import ENTRY_POINTS


def test_help_lists_every_entry_point(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(ENTRY_POINTS) <= set(help_tokens)


def test_rejects_timezone_naive_run_at():
    with pytest.raises(ValueError, match="time zone"):
        Settings(run_at=datetime(2024, 11, 1))
