import pytest

from halfstar.cli import discover_jobs, main


def test_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(discover_jobs())
    assert {"top_titles", "archive_to_leaderboard"} <= discover_jobs().keys()
    assert "read_table" not in discover_jobs()


def test_run_prints_or_saves_result(spark, sample_dir, tmp_path, capsys):
    main(["run", "distinct_counts", sample_dir])
    assert "The ratings cover" in capsys.readouterr().out
    main(["run", "count_rating_values", sample_dir, "--save", str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 2


def test_rejects_unsupported_job_option(sample_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_titles", sample_dir, "--output-dir", "unused"])
    assert "takes no --output-dir" in capsys.readouterr().err
