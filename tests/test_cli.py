"""End-to-end CLI tests, from ingesting CSV files in a drop folder to generating reports."""

import pytest

from daybreak.cli import main
from tests.building import MON, make_trade, make_complete_delivery


@pytest.fixture
def drop(tmp_path):
    lines = make_complete_delivery(
        "reference",
        1,
        pools=["pool_id,pool_name,mgmt_fee_bps", 'P,"Equity, Global",0'],
        securities_master=["security_id,currency", "S,CAD"],
        client_master=["client_id,client_name", "C,Staff Plan"],
        client_allocations=["client_id,pool_id,units_held", "C,P,10"],
    )
    for folder, quantity in (
        ("20260105", "1000"),
        ("20260106", "2000"),
        ("20260107", "lots"),
    ):
        positions = ["pool_id,security_id,quantity", f"P,S,{quantity}"]
        lines += make_complete_delivery(
            folder,
            1,
            internal_positions=positions,
            market_prices=["security_id,price", "S,600"],
        )
    for line in lines:
        path = tmp_path / "drop" / line["folder"] / line["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a") as file:
            print(line["line_text"], file=file)
    return str(tmp_path / "drop")


def test_weekly_workflow_end_to_end(spark, drop, tmp_path, capsys):
    def run_cli(*args: str, exit_code: int = 0) -> str:
        assert main(["--store", str(tmp_path / "store"), *args], spark) == exit_code
        return "".join(capsys.readouterr())

    assert "run the job that writes it" in run_cli("dashboard", exit_code=2)
    assert "MALFORMED" in run_cli("load", "--drop", drop)
    assert "not a run day" in run_cli("run", "--date", "2026-01-07", exit_code=2)
    assert "600000.00" in run_cli(
        "run", "--date", "2026-01-05", "--drop", drop, "--no-packs"
    )
    assert "not finished" in run_cli("report", "--date", "2026-01-06", exit_code=2)
    assert "1200000.00" in run_cli("resume", "--no-packs")
    assert "pack/holdings file:" in run_cli("report", "--date", "2026-01-06")
    assert run_cli("rollup", "--week", "2026-01-09").count("2026-01-09") == 2
    assert run_cli("rollup", "--month", "2026-01").count("2026-01-01") == 2
    assert "bi/fact_nav file:" in run_cli("export")
    assert "fact_" not in run_cli("audit", "--repair")
    assert "CAD 1.2 million" in run_cli("dashboard")
    assert "client_concentration" in run_cli("controls")
    assert "ATTENTION" in run_cli("run-log")
    assert run_cli("escalations").count("HIGH_BREAK") == 1
    assert "run_date" in run_cli("check-alerts")
    assert "failed_steps/current" in run_cli("failed-steps")
    assert "1200000.00" in run_cli("apply", "--drop", f"{drop}/20260106", "--no-packs")
    assert "600000.00" in run_cli(
        "sql",
        "SELECT * FROM fact_nav WHERE nav_date = :day",
        "--set",
        "day",
        "2026-01-05",
    )
    assert "|RECORDED" in run_cli(
        "resolve",
        "--breaks",
        "BRK202601060001",
        "--by",
        "Ops",
        "--at",
        "2026-01-06T17:00",
    )
    (export_path,) = tmp_path.glob(
        "store/bi/recon_exception/current/export_day=2026-01-06/*.csv"
    )
    assert ",RESOLVED," in export_path.read_text()
    assert run_cli("resolutions").count("BRK202601060001") == 2
    assert "true" not in run_cli("backlog")
    assert "/exceptions/write=" in run_cli("superseded")


def test_stream_command_prints_open_trades(spark, data, tmp_path, capsys):
    data_dir = data(
        trades=[
            make_trade(MON, "P", "S", "BUY", 1, 1, status="PENDING", trade_id="T-17")
        ]
    )
    assert (
        main(
            ["--store", str(tmp_path), "--data", data_dir, "stream", "open-trades"],
            spark,
        )
        == 0
    )
    assert "T-17" in capsys.readouterr().out
