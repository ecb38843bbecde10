"""End-to-end CLI tests using the small bank dataset."""

import json

import pytest

from ledgerloom.cli import main
from ledgerloom.tables import FORM_101, FORM_101_COPY, POSTINGS, VIOLATIONS
from tests import small_bank
from tests.small_bank import JANUARY_REPORT
from tests.support import to_multiset


@pytest.fixture
def run(warehouse):
    return lambda *args: main(["--warehouse", str(warehouse.location), *map(str, args)])


def test_cli_runs_pipeline_steps_individually(run, warehouse, tmp_path, capsys):
    run("load", small_bank.write_delivery(tmp_path / "delivery"))
    run("seed", "2017-12-31")
    run("turnover", "2018-01-01", "2018-01-31")
    run("balances", "2018-01-01", "2018-01-31")
    run("report", "2018-02-01")
    run("export", "dm_f101_round_f", tmp_path / "report.csv", "--doubles")
    run("import", tmp_path / "report.csv")
    assert to_multiset(warehouse.reopened().read(FORM_101_COPY)) == to_multiset(
        JANUARY_REPORT
    )

    run("sql", "SELECT sum(balance_out_total) FROM dm_f101_round_f_v2")
    assert "2900.00000000" in capsys.readouterr().out

    # Drop the last posting and add a synthetic invalid one with a null date.
    postings = [*small_bank.TABLES[POSTINGS][:2], (None, 1, 2, 3, 4)]
    corrected_dir = small_bank.write_delivery(
        tmp_path / "corrected", {POSTINGS: postings}
    )
    run("check", corrected_dir)
    violations_df = warehouse.reopened().read(VIOLATIONS).select("line_no", "rule")
    assert to_multiset(violations_df) == to_multiset([(4, "missing")])
    run("restate", corrected_dir / "ft_posting_f.csv", "2018-01-01", "2018-01-31")
    assert "of 17 days" in capsys.readouterr().out

    with pytest.raises(SystemExit, match="1"):
        run("truncate", "no_such_table")
    assert "no table named no_such_table" in capsys.readouterr().err


def test_rejected_delivery_loads_after_repair(run, warehouse, tmp_path, capsys):
    # Add a synthetic posting with a null date so the strict load fails validation.
    postings = [*small_bank.TABLES[POSTINGS], (None, 1, 2, 3, 4)]
    delivery_dir = small_bank.write_delivery(
        tmp_path / "delivery", small_bank.TABLES | {POSTINGS: postings}
    )
    with pytest.raises(SystemExit, match="1"):
        run("load-strict", delivery_dir)
    assert "ft_posting_f: 1 bad rows" in capsys.readouterr().err

    run("repair", delivery_dir, tmp_path / "repaired")
    run("load-strict", tmp_path / "repaired")
    run("rebuild", "2018-01-01", "2018-01-31")
    assert to_multiset(warehouse.reopened().read(FORM_101)) == to_multiset(
        JANUARY_REPORT
    )


def test_missing_warehouse_fails_without_creating_it(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("turnover", "2018-01-09")
    assert "there is no warehouse" in capsys.readouterr().err
    assert not any(tmp_path.iterdir())
