"""End-to-end tests of the CLI commands, in the order a user would run them."""

import pyarrow.parquet as pq
import pytest

from sonolake import schemas
from sonolake.cli import main
from tests.builders import make_arrow_table, make_workbook


@pytest.mark.usefixtures("spark")
def test_workbooks_to_reports_end_to_end(tmp_path, capsys):
    def run_cli(command, *args):
        main([command, str(tmp_path / "store"), *map(str, args)])
        return capsys.readouterr().out.replace(" ", "")

    for folder in ("drop", "arriving", "inbox"):
        (tmp_path / folder).mkdir()
    grid = [["측정일", 1, 2, "낮", "밤"], ["2025-02-01", 60, 70, 65, 55]]
    (tmp_path / "drop" / "a.xlsx").write_bytes(make_workbook({"first": grid}))
    (tmp_path / "arriving" / "b.xlsx").write_bytes(make_workbook({"second": grid}))
    (tmp_path / "positions.csv").write_text(
        "survey_id,station_id,lon,lat\n1,1,127.5,37.25\n"
    )
    (tmp_path / "requests.csv").write_text(
        "request_id,request_kind,station_id,new_station_id\n1,retire,2,\n"
    )
    message = (1, 1, "2025-01-31 15:30", 80, None, "2025-02-01")
    pq.write_table(
        make_arrow_table(schemas.FEED, [message]), tmp_path / "inbox" / "1.parquet"
    )
    (tmp_path / "by_name.csv").write_text(
        "survey_id,name,lon,lat\n1,first,128.5,36.75\n"
    )

    assert "|a.xlsx|ok|2|1|2|1|" in run_cli(
        "load", tmp_path / "drop", "--positions", tmp_path / "by_name.csv", "--ledger"
    )
    assert "|36.75|" in run_cli("sql", "SELECT geom.lat FROM stations")
    run_cli(
        "watch",
        tmp_path / "arriving",
        tmp_path / "watched",
        "--profile",
        '{"header_words": ["밤"]}',
    )
    run_cli("merge", "coordinates", tmp_path / "positions.csv")
    assert "|1|global_peak|2025-02-01|1|70.00|" in run_cli(
        "peaks", "--station", 1, "--start", "2025-02-01"
    )
    run_cli("feed", tmp_path / "inbox", tmp_path / "fed")
    run_cli("refresh", "--start", "2025-02-01T00:00+09:00")
    run_cli("compact", "--month", "2025-02")
    assert "|1|global_peak|2025-02-01|0|77.03|" in run_cli("peaks")
    assert "|2|refused|2|" in run_cli("request", "retire", tmp_path / "requests.csv")
    assert "|37.25|" in run_cli(
        "sql",
        "SELECT geom.lat FROM stations WHERE name = :n",
        "--parameters",
        '{"n": "first"}',
    )

    assert "|n_absorbed|" in run_cli("repair", "stations") and "|reason|" in run_cli(
        "repair", "readings"
    )
    run_cli("audit", "--output", tmp_path / "out")
    run_cli("reports", tmp_path / "out")
    run_cli("map", tmp_path / "out")
    assert set(
        pq.read_table(tmp_path / "out" / "audit")["n_violations"].to_pylist()
    ) == {0}
    assert len(list((tmp_path / "out").rglob("*.xlsx"))) == 4
    assert list((tmp_path / "out" / "markers").glob("*.json"))


@pytest.mark.usefixtures("spark")
def test_missing_store_exits_with_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["reports", str(tmp_path / "nowhere"), str(tmp_path / "out")])
    assert "no store" in capsys.readouterr().err
