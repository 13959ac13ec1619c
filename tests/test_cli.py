import json
import uuid

import pytest

from meteomart import cli
from meteomart.schema import GAZETTEER_SCHEMA
from tests.builders import FakeArchive, table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the exit code and parsed JSON lines."""

    def run_command(command):
        exit_code = cli.main(command.replace("@", f"{tmp_path}/").split())
        return exit_code, *map(json.loads, capsys.readouterr().out.splitlines())

    return run_command


def test_end_to_end_pipeline_from_geocoding_to_export(
    spark, tmp_path, run, monkeypatch
):
    entries = [("Hà Nội, Vietnam", 21.0, 105.8), ("Phú Quốc, Vietnam", 10.2, 103.9)]
    table(spark, GAZETTEER_SCHEMA, entries).write.parquet(str(tmp_path / "gazetteer"))
    (tmp_path / "names.txt").write_text("Phú Quốc\n", "utf-8")
    locate_cmd = "locate --locations @places --gazetteer @gazetteer"
    assert run(locate_cmd) == (0, {"locations": 1})
    assert run(f"{locate_cmd} --names @names.txt --extend @places") == (
        0,
        {"locations": 2},
    )

    collect_cmd = "collect --store @store --locations @places --first-date 2024-01-01 --as-of 2024-01-04 --rate 1e6"
    monkeypatch.setattr(
        cli, "HttpTransport", lambda url: FakeArchive({("Phú Quốc", 1): [200]})
    )
    exit_code, report = run(collect_cmd)
    assert (exit_code, report["ok_requests"], report["stopped_provinces"]) == (
        cli.EXIT_INCOMPLETE,
        1,
        1,
    )
    monkeypatch.setattr(cli, "HttpTransport", lambda url: FakeArchive())
    exit_code, report = run(collect_cmd)
    assert (exit_code, report["requests"]) == (0, 1)

    _, *periods = run("monitor --store @store")
    assert sum(period["calls"] for period in periods) == 3

    _, publish_report = run("publish-csv --store @store --csv @csv")
    csv_path = publish_report["folder"]
    assert run(f"import-csv --csv {csv_path} --store @copy") == (
        0,
        {"history_rows": 12},
    )
    _, load_report = run(
        f"load --csv @csv --url jdbc:derby:memory:{uuid.uuid4().hex};create=true --only-new"
    )
    assert load_report["table_rows"] == 12

    for source in (f"--csv {csv_path} --bucket @bucket", "--store @store"):
        _, mart = run(f"build --mart @mart {source}")
        assert (
            mart["raw_weather_rows"],
            mart["daily_facts_rows"],
            mart["last_date"],
        ) == (12, 6, "2024-01-03")

    run("upload --store @store --bucket @bucket --rows-per-chunk 5")
    _, mart = run("build --mart @mart --bucket @bucket --csv @absent.csv")
    assert mart["raw_weather_rows"] == 12
    for _ in range(2):
        assert run("restore --bucket @bucket --store @restored") == (
            0,
            {"history_rows": 12},
        )

    # FakeArchive returns only two hours per day, and a restored store has no request log.
    for store, expected in {"store": {"incomplete_answers": 2}, "restored": {}}.items():
        _, counts = run(
            f"check --store @{store} --locations @places --findings @findings"
        )
        folder = counts.pop("folder")
        assert {name: count for name, count in counts.items() if count} == expected
        assert (
            spark.read.parquet(f"{folder}/incomplete_answers").count()
            == counts["incomplete_answers"]
        )

    exit_code, *results = run(
        "export --mart @mart --exports @exports --date 2024-01-04"
    )
    assert (exit_code, [result["status"] for result in results]) == (
        0,
        ["written"] * 12,
    )


def test_predefined_query_writes_parquet(spark, data_folder, run):
    _, result = run(
        f"query mart_statistics --tables {data_folder}/sf0.001 --output @result"
    )
    assert spark.read.parquet(result["folder"]).first().raw_weather_rows > 0


@pytest.mark.parametrize(
    ("line", "error", "advice"),
    [
        (
            "collect --store @store --locations @places",
            FileNotFoundError,
            "locate command",
        ),
        ("collect --store @store --locations @none.csv", ValueError, "--extend"),
        ("publish-csv --store @store --csv @csv", ValueError, "no history"),
        (
            "restore --bucket @bucket --store @store",
            FileNotFoundError,
            "no readable upload",
        ),
        (
            "check --store @store --locations @none.csv --findings @findings",
            ValueError,
            "no history",
        ),
        (
            "build --store @store --bucket @bucket --mart @mart",
            ValueError,
            "goes with --csv",
        ),
        ("export --mart @mart --exports @exports", FileNotFoundError, "No mart"),
    ],
)
def test_missing_input_raises_without_writing_output(
    run, tmp_path, line, error, advice
):
    (tmp_path / "none.csv").write_text("Tinh_thanh,lat,lon\n")
    with pytest.raises(error, match=advice):
        run(line)
    assert [path.name for path in tmp_path.iterdir()] == ["none.csv"]
