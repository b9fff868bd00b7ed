"""End-to-end tests for the study pipeline, from ZIP archives to the final report."""

import random
from pathlib import Path

import pytest

from halfstar.operators.grouping import count_copies
from halfstar.plans import preparation, profile_sql, study, trends_sql, tuning_sql
from halfstar.sources.store import Store
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
)
from tests.faults import stopped_at_commit
from tests.tables import add_file, build_zip_archive

RNG = random.Random(4)
RATINGS = [
    *(
        (RNG.randrange(20), RNG.randrange(12), RNG.randint(1, 10) / 2, ts)
        for ts in range(0, 500_000_000, 1_000_000)
    ),
    *[(1, 1, 4.0, 5)] * 40,
    *((100 + i, 100 + i, 3.0, 5) for i in range(60)),
]
CATALOG = {
    movie_id: (f"Film {movie_id} (19{60 + movie_id % 3})", "AB"[movie_id % 2])
    for movie_id in range(10)
}


def lines(rows):
    return "".join("::".join(map(str, row)) + "\r\n" for row in rows)


@pytest.fixture
def deliveries(tmp_path):
    """Write RATINGS and CATALOG to ZIP archives, adding malformed lines and a corrupt archive."""
    archive_dir = tmp_path / "deliveries"
    archive_dir.mkdir()
    catalog = lines((movie_id, *details) for movie_id, details in CATALOG.items())
    first_members = {
        "ratings.dat": lines(RATINGS[:400]) + "NA::1::3::4\n",
        "movies.dat": "1::Outdated::X",
    }
    second_members = {
        "x/ratings.dat": lines(RATINGS[400:]),
        "x/movies.dat": "2::Old::X\nid\n" + catalog,
    }
    (archive_dir / "1.zip").write_bytes(build_zip_archive(first_members))
    (archive_dir / "2.zip").write_bytes(build_zip_archive(second_members))
    (archive_dir / "3.zip").write_bytes(build_zip_archive(first_members)[:-40])
    return archive_dir


def test_prepared_datasets_are_complete_and_rebuilt_only_when_inputs_change(
    spark, deliveries, tmp_path
):
    with stopped_at_commit(1):
        study.prepare_datasets(spark, deliveries, tmp_path)
    rows = collect_sorted_rows(study.prepare_datasets(spark, deliveries, tmp_path))
    expected = [(*row, *CATALOG.get(row[1], (None, None))) for row in RATINGS]
    assert_same_rows([row[:6] for row in rows], expected)

    train, validation = (
        [row for row in rows if row[6] == name] for name in preparation.SPLIT_NAMES
    )
    assert 45 <= len(validation) < 60
    for key_index in (0, 1):
        assert {row[key_index] for row in validation} <= {
            row[key_index] for row in train
        }
    store = Store(spark, tmp_path / "sets")
    assert_same_rows(
        store.current().read("unreadable_archives").select("archive_id"), [[3]]
    )
    assert_same_rows(
        store.current().read("quarantine").select("archive_id", "line_no", "line"),
        [(1, 401, "NA::1::3::4"), (2, 2, "id")],
    )

    assert (
        collect_sorted_rows(study.prepare_datasets(spark, deliveries, tmp_path)) == rows
    )
    assert store.current().number == 1
    (deliveries / "4.zip").write_bytes(build_zip_archive({"notes.txt": "no ratings"}))
    assert (
        collect_sorted_rows(study.prepare_datasets(spark, deliveries, tmp_path)) == rows
    )
    assert store.current().number == 2


@pytest.mark.parametrize(
    ("validation", "complaint"),
    [
        ([(1, 1, 3.0, 0)], "differ"),
        ([], "differ"),
        ([(2, 1, 4.0, 0)], "training lacks"),
    ],
)
def test_invalid_splits_fail_validation(spark, table, validation, complaint):
    ratings = table([(1, 1, 3.0, 0), (2, 1, 4.0, 0)], "ratings")
    tables = {
        "train": ratings.filter("user_id = 1"),
        "validation": table(validation, "ratings"),
    }
    datasets = Store(spark).publish({**tables, "movies": table([], "movies")})
    with pytest.raises(preparation.SplitValidationError, match=complaint):
        preparation.validate_splits(datasets, count_copies(ratings))


def test_preparation_cleans_up_scratch_copies_of_ratings(spark, deliveries):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("scratch-*"))
    study.prepare_datasets(spark, deliveries)
    for scratch_dir in set(checkpoint_dir.glob("scratch-*")) - existing_dirs:
        assert not {"ts", "text"} & set(spark.read.parquet(str(scratch_dir)).columns)


def test_preparation_raises_when_no_archives_are_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="zip"):
        study.prepare_datasets(spark, tmp_path)


def test_text_and_zip_inputs_produce_same_leaderboard(spark, tmp_path):
    catalog = lines((movie_id, *details) for movie_id, details in CATALOG.items())
    files = {"ratings.dat": lines(RATINGS), "movies.dat": catalog}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "export.zip").write_bytes(build_zip_archive(files))
    assert_same_rows(
        study.text_to_leaderboard(spark, tmp_path),
        study.archive_to_leaderboard(spark, tmp_path / "export.zip"),
    )


def test_leaderboard_and_report_match_sql_on_published_datasets(
    spark, odd_dir, tmp_path
):
    leaderboard = study.archive_to_leaderboard(spark, odd_dir, tmp_path)
    datasets = Store(spark, tmp_path / "sets").current()
    split_by_table = {"ratings": "train", "holdout_ratings": "validation"}
    for name, split in split_by_table.items():
        add_file(
            tmp_path / "refit",
            name,
            collect_sorted_rows(datasets.read(split).drop("title", "genres")),
        )
    add_file(tmp_path / "refit", "movies", collect_sorted_rows(datasets.read("movies")))

    expected = (
        create_duckdb_connection(tmp_path / "refit")
        .sql(tuning_sql.LEADERBOARD_SQL)
        .fetchall()
    )
    n_ratings = sum(datasets.read(name).count() for name in preparation.SPLIT_NAMES)
    assert_same_rows(leaderboard, [(*row[:3], n_ratings) for row in expected])

    report_index = study.archive_to_full_report(spark, odd_dir, tmp_path).collect()
    report = Store(spark, tmp_path / "report").current()
    row_counts = {row.table_name: row.n_rows for row in report_index}
    assert datasets.store.current().number == 1
    assert row_counts.keys() == report.tables.keys()
    assert (
        row_counts["preview"],
        row_counts["rating_year_trend"],
        row_counts["curve_movie"],
    ) == (6, 80, 61)
    assert_same_rows(report.read("leaderboard"), expected)
    sql_by_table = {
        "counted_ratings": profile_sql.COUNTED_RATINGS_SQL,
        "distinct_counts": profile_sql.DISTINCT_COUNTS_SQL,
        "main_genres": profile_sql.GENRE_PATTERN_COUNTS_SQL,
        "top_titles": profile_sql.TOP_TITLES_SQL,
        "top_ratings": profile_sql.TOP_RATING_VALUES_SQL,
        "rating_distribution": profile_sql.RATING_DISTRIBUTION_SQL,
        "movie_activity": profile_sql.MOVIE_HISTOGRAM_SQL,
        "user_activity": profile_sql.USER_HISTOGRAM_SQL,
        "rating_years": trends_sql.YEARLY_MEANS_SQL,
        "release_years": trends_sql.RELEASE_YEAR_PROFILE_SQL,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(report.read(name), sql, tmp_path / "refit")
    assert (
        report.read("rating_year_trend").filter("low < fit AND fit < high").count()
        == 80
    )
    summaries = {
        row.model: row.summary for row in report.read("best_penalties").collect()
    }
    assert summaries == {
        model: f"The lowest validation RMSE is {rmse:.5f} at a penalty of {penalty}"
        for model, penalty, rmse, _ in expected
        if model != "mean"
    }
