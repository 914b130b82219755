"""The command line's run options."""

from __future__ import annotations

from datetime import datetime

import pytest

from clearstock.__main__ import job_names, main, run_config
from clearstock.runs import STANDARD_RUN


def test_no_options_keep_the_standard_run():
    assert run_config() is None


def test_run_date_moves_both_clocks_unless_as_of_is_given():
    cfg = run_config(run_date="2025-01-31")
    assert cfg.run_date == cfg.as_of == datetime(2025, 1, 31)
    cfg = run_config(run_date="2025-01-31", as_of="2025-01-15T12:00:00")
    assert (cfg.run_date, cfg.as_of) == (datetime(2025, 1, 31), datetime(2025, 1, 15, 12))


def test_other_options_change_only_their_field():
    cfg = run_config(currency="S", avg_months=6, warehouse="F1", rolling_window=True, loaded=True)
    expected = STANDARD_RUN.replace(currency="S", avg_months=6, warehouse="F1", rolling_window=True, deduplicate=False)
    assert cfg == expected


def test_unknown_jobs_and_misplaced_options_are_refused_before_spark_starts(capsys):
    assert "excess_campaign" in job_names() and "ledger_quality" in job_names()
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
    with pytest.raises(SystemExit):
        main(["tier_list", "/nowhere", "--run-date", "2025-01-31"])
    assert "takes no run options" in capsys.readouterr().err
