import pytest

from millrace.llm import cli
from millrace.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_job_writes_output(spark, documents, tmp_path, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    docs = documents(generate_text(1, 50), generate_text(2, 50), generate_text(1, 50))
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    cli.main(["fingerprint_classes", "--data", str(tmp_path), "--output", output])
    result_df = spark.read.parquet(output).select("doc_id", "class_id", "class_size")
    assert_same_rows(result_df, [(0, 0, 2), (1, 1, 1), (2, 0, 2)])
