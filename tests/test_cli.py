from pathlib import Path

import pytest

from millrace.cli import main
from millrace.plans import index
from tests.building import reading


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(index.queries()) + len(index.streams())
    assert any(line.startswith("stream heating_bills: Publish") for line in lines)


def test_query_accepts_parameters_and_writes_result(spark, data_dir, output):
    path_args = ["--data", data_dir, "--output", output]
    main(["query", "book_title_search", *path_args, "--set", 'terms=["%_"]'])
    assert [row.title for row in spark.read.parquet(output).collect()] == ["%_é"]


def test_query_writes_tables_to_output_directory(data_dir, output):
    main(["query", "offer_delete", "--data", data_dir, "--output", output])
    table_names = {table_dir.name for table_dir in Path(output).glob("version=0/*")}
    assert table_names == {"offers", "removed", "accepted", "refused"}


def test_stream_accepts_paths_and_settings(spark, inbox):
    inbox.send(reading(1_000), reading(7_000), reading(8_000, 30.0))
    run = inbox.run
    path_args = ["--source", run.source, "--output", run.output, "--state", run.state]
    main(
        [
            "stream",
            "window_counts",
            *path_args,
            "--set",
            "window_ms=10000",
            "--set",
            "high=25",
        ]
    )
    assert [row.msg_body for row in spark.read.parquet(run.output).collect()] == [
        "Temp:     2"
    ]


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "nowhere"])
