"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from gavelpost import cli
from gavelpost.catalog import all_queries
from gavelpost.storage.runs import AUDIT, STATE, RunStore
from tests.support import hours, values, write_tables


@pytest.fixture
def source(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return write_tables(
        tmp_path / "tables",
        accounts=[{}],
        auction_parameters=[{"pickup_frequency_hours": 0}],
        users=[{}, {}],
        invoice=[{}, {"bidder_id": 2, "bid_total": 500}],
    )


def run(command):
    return cli.main(command.split())


def test_cycle_accepts_kinds_run_id_timestamp_and_rules(spark, source, out):
    exit_code = run(
        f"cycle --source {source} --out {out} --run-id 0042 --now 2024-01-15T03:00+01:00 "
        "--kinds payment --rules legacy --template payment=First_Notice"
    )
    store = RunStore(spark, out)
    assert exit_code == 0
    assert values(store.read(AUDIT), "run_id", "label") == [("0042", "first")] * 2
    assert values(store.read(STATE), "kind", "last_run") == [("payment", hours(2))]


def test_query_accepts_parameters_and_saves_result(spark, source, out):
    assert run(f"query top_debtors --source {source} --set places=1 --save {out}") == 0
    assert values(spark.read.parquet(out), "bidder_id") == [2]


def test_missing_source_returns_nonzero_exit_code(source, out):
    assert (
        run(f"cycle --source {source}/nowhere --out {out} --run-id 1 --now 2024-01-15")
        == 1
    )
    assert not Path(out).exists()


@pytest.mark.parametrize(
    "command",
    [
        "cycle --run-id 1",
        "cycle --run-id 1 --now yesterday",
        "cycle --run-id 1 --now 2024-01-15 --kinds birthday",
        "cycle --run-id 1 --now 2024-01-15 --label birthday=x",
        "query no_such_query",
        "query top_debtors --set colour=red",
    ],
)
def test_rejects_invalid_arguments(source, out, command):
    with pytest.raises(SystemExit):
        run(f"{command} --source {source} --out {out}")


def test_list_describes_every_query(capsys):
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
