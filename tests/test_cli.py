import json
import shutil

import pytest

from starsift.cli import main
from starsift.operators import cleaning
from starsift.plans import catalog, inputs
from starsift.sources.versioned import VersionedTable
from tests.builders import REGISTRY, csv_text, line, review, read_csv_records


def test_json_lines_are_ingested_and_cleaned(spark, tmp_path):
    (tmp_path / "registry.csv").write_text(
        csv_text(REGISTRY, list(REGISTRY[0])), encoding="utf-8"
    )
    lines = [
        line(1, {"content": " fast  app", "score": "5", "at": "7/1/2024"}),
        line(2, {}),
        line(3, "429"),
    ]
    # Truncate the last line to simulate an interrupted fetcher.
    (tmp_path / "lines.jsonl").write_text(
        "\n".join(json.dumps(row, default=str) for row in lines)[:-20]
    )

    source_args = [
        f"--review-lines={tmp_path}/lines.jsonl",
        f"--registry={tmp_path}/registry.csv",
    ]
    assert main(["ingest-reviews", *source_args, f"--output={tmp_path}/raw"]) == 0
    path_args = [
        f"--raw={tmp_path}/raw",
        f"--output={tmp_path}/out",
        f"--report={tmp_path}/report",
    ]
    assert main(["preprocess", *path_args, "--date-format=M/d/yyyy"]) == 0
    assert [
        (row["review_text"], row["review_date"])
        for row in read_csv_records(tmp_path / "out")
    ] == [("fast app", "2024-07-01")]


def test_preprocess_files_handles_different_headers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(csv_text([review(review_id="a")]))
    (tmp_path / "in/b.csv").write_text(
        csv_text([review(review_id="b")], sorted(review()))
    )
    # Simulate a corrupt file with bytes that are not valid UTF-8.
    (tmp_path / "in/c.csv").write_bytes(b"\xff\xfe\x00junk")
    path_args = [
        f"--files={tmp_path}/in",
        f"--output={tmp_path}/out",
        f"--report={tmp_path}/report",
    ]
    assert main(["preprocess-files", *path_args]) == 0
    assert [row["review_id"] for row in read_csv_records(tmp_path / "out")] == [
        "a",
        "b",
    ]


@pytest.mark.parametrize(
    ("command", "tables", "stored"),
    [
        (
            "backfill",
            {"review-lines": "review_payloads", "registry": "bank_registry"},
            "",
        ),
        (
            "upsert-app-info",
            {
                "app-info": "app_info",
                "app-lines": "app_payloads",
                "registry": "bank_registry",
            },
            "",
        ),
        (
            "upsert-reviews",
            {
                "raw": "raw_reviews",
                "review-lines": "review_payloads",
                "registry": "bank_registry",
            },
            "",
        ),
        (
            "classify --test-from=2024-04-01",
            {"raw": "raw_reviews", "labels": "review_labels"},
            "",
        ),
        ("monthly-summary", {"raw": "raw_reviews", "files": "review_files"}, "totals"),
    ],
)
def test_table_commands_write_rows(
    spark, awkward_dir, tmp_path, command, tables, stored
):
    source_args = [
        f"--{option}={inputs.path(awkward_dir, name)}"
        for option, name in tables.items()
    ]
    assert main([*command.split(), *source_args, f"--output={tmp_path}"]) == 0
    assert not VersionedTable(spark, str(tmp_path / stored)).read().isEmpty()


@pytest.mark.parametrize("command", ["backfill", "upsert-reviews"])
def test_preprocess_accepts_versioned_table_as_input(
    spark, awkward_dir, tmp_path, command
):
    tables = {"review-lines": "review_payloads", "registry": "bank_registry"}
    tables |= {"raw": "raw_reviews"} if command == "upsert-reviews" else {}
    source_args = [
        f"--{option}={inputs.path(awkward_dir, name)}"
        for option, name in tables.items()
    ]
    assert main([command, *source_args, f"--output={tmp_path}/stored"]) == 0
    path_args = [
        f"--raw={tmp_path}/stored",
        f"--output={tmp_path}/out",
        f"--report={tmp_path}/report",
    ]
    assert main(["preprocess", *path_args]) == 0
    expected_count = cleaning.clean(
        VersionedTable(spark, f"{tmp_path}/stored").read()
    ).count()
    assert len(read_csv_records(tmp_path / "out")) == expected_count > 0


def test_stream_processes_available_data_and_terminates(spark, awkward_dir, tmp_path):
    (tmp_path / "feed").mkdir()
    shutil.copy(inputs.path(awkward_dir, "app_payloads"), tmp_path / "feed")
    source_args = [
        f"--feed={tmp_path}/feed",
        f"--registry={inputs.path(awkward_dir, 'bank_registry')}",
    ]
    assert main(["stream", "score-drops", *source_args, f"--output={tmp_path}"]) == 0
    assert not VersionedTable(spark, str(tmp_path / "table")).read().isEmpty()


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        entry.split(maxsplit=1) for entry in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(catalog.get_queries_by_name())
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_command_prints_results(spark, awkward_dir, capsys):
    assert main(["query", "banks_without_reviews", "--data", awkward_dir]) == 0
    assert "Silent Bank" in capsys.readouterr().out


def test_missing_input_exits_with_error_message(spark, tmp_path, caplog):
    assert (
        main(
            [
                "preprocess",
                f"--raw={tmp_path}/none.csv",
                f"--output={tmp_path}/o",
                f"--report={tmp_path}/r",
            ]
        )
        == 1
    )
    assert f"No input at {tmp_path}/none.csv" in caplog.messages
