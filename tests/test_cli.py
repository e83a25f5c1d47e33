from dataclasses import replace
from pathlib import Path

import pytest

from mediatally.cli import main
from mediatally.plans.profiles import load_profile
from mediatally.sources.reports import Report
from tests.plain import make_workbook

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


def test_cli_runs_profile(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "Clicks,Date,Source,Campaign Name,Net Spend\n"
        + "2,1/2/2024,feed,launch,0.004\n" * 2
    )
    profile_path = tmp_path / "profile.toml"
    profile_path.write_text(
        (EXAMPLES_DIR / "delivery_files.toml")
        .read_text()
        .replace('"exports"', f'"{tmp_path}/in"')
    )
    main(
        ["qa", str(profile_path), "--output", str(tmp_path), "--run-date", "2024-02-02"]
    )
    report = Report.open(spark, capsys.readouterr().out.strip())
    assert report.read("freshness").first().vs_last_week_end == "updated"
    assert str(report.read("raw").first().net_spend) == "0.01"


def test_profile_reads_folder_with_csv_and_xlsx_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Date,Country,Net Spend\n1/2/2024,DE,0.5\n")
    (tmp_path / "b.xlsx").write_bytes(
        make_workbook({"Data": [["Market", "Date", "Mediabudget"], ["DE", 45323, 2]]})
    )
    profile = load_profile(EXAMPLES_DIR / "drop_folder.toml")
    extract = replace(profile.source, folder=str(tmp_path)).extract(
        spark, profile.facts, None
    )
    assert extract.facts.first().net_spend == 2.5


def test_warehouse_secrets_are_read_from_environment(tmp_path, monkeypatch):
    # Dummy password, used only in this test.
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "not-a-real-password")
    profile_path = tmp_path / "profile.toml"
    warehouse_section = (
        '[source.warehouse]\nurl = "jdbc:example"\npassword = "$WAREHOUSE_PASSWORD"\n'
    )
    profile_path.write_text(
        (EXAMPLES_DIR / "daily_table.toml").read_text() + warehouse_section
    )
    profile = load_profile(profile_path)
    assert profile.source.warehouse.options == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(profile)


def test_unknown_config_key_exits_with_error_message(tmp_path, capsys):
    profile_path = tmp_path / "profile.toml"
    profile_path.write_text(
        (EXAMPLES_DIR / "daily_table.toml").read_text().replace("threshold", "treshold")
    )
    with pytest.raises(SystemExit):
        main(["qa", str(profile_path), "--output", str(tmp_path)])
    assert "treshold" in capsys.readouterr().err


def test_cli_lists_and_runs_queries_by_name(spark, data_root, tmp_path, capsys):
    main(["list"])
    assert "check_freshness" in capsys.readouterr().out
    main(
        [
            "query",
            "check_freshness",
            "--tables",
            str(data_root / "sf0.001"),
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert "vs_max_date" in spark.read.parquet(f"{tmp_path}/result").columns
