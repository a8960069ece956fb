"""Test delimited file input and running jobs from the command line."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import nextpick
from nextpick import cli
from nextpick.sources.store import Store
from nextpick.sources.tables import TEXT_LAYOUTS, Locations, read_stop_words
from tests.support import assert_same_rows, run_sql_to_pandas, run_sql, get_job_sql


def run(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args(map(str, args)))


@pytest.fixture(scope="module")
def text_files(awkward, tmp_path_factory):
    """Write three edge-case tables as two delimited files each and return ``--text`` options."""

    def quote_field(value):
        text = (
            "" if value is None else str(value).replace('"', '\\"').replace("\n", " ")
        )
        return f'"{text}"'

    options = {}
    for table, layout in TEXT_LAYOUTS.items():
        rows = pq.read_table(awkward / f"{table}.parquet").to_pylist()
        lines = [layout.separator.join(map(quote_field, row.values())) for row in rows]
        header = ["Any\tHeader"] if layout.has_header else []
        table_dir = tmp_path_factory.mktemp(table)
        for part in (0, 1):
            (table_dir / f"{part}.txt").write_text(
                "\n".join(header + lines[part::2]), "utf-8"
            )
        options[table] = f"--text={table}={table_dir}"
    return options


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("ingest_play_log_files", "log"),
        ("ingest_catalog_files", "catalog"),
        ("ingest_rating_files", "ratings"),
    ],
)
def test_directory_ingestion_matches_inbox_table(spark, awkward, tmp_path, name, kind):
    inbox = run_sql_to_pandas(
        awkward, f"FROM inbox_lines WHERE kind = '{kind}' ORDER BY line_no"
    )
    for file_name, lines in inbox.groupby("file_name").line_text:
        (tmp_path / file_name).write_text("\r\n".join(lines), "utf-8")
    loaded = run(spark, name, "--files", tmp_path).drop("file_name")
    assert_same_rows(
        loaded, run_sql(awkward, get_job_sql(name)).drop_columns("line_id")
    )


def test_item_based_job_on_text_files(spark, awkward, text_files, tmp_path):
    name = "recommend_games_item_based"
    run(spark, name, text_files["play_log"], "--output", tmp_path, "--length", 3)
    # Empty game names in text files are read as null.
    null_names_cte = "WITH play_log AS (SELECT * REPLACE (nullif(game, '') AS game) FROM main.play_log)"
    expected = run_sql(
        awkward, f"{null_names_cte} FROM ({get_job_sql(name)}) WHERE rank <= 3"
    )
    assert_same_rows(Store(spark, tmp_path).read("recommendations"), expected)


def test_cli_applies_threshold_and_target_options(spark, text_files):
    options = ["--games", "Game 00", "Unknown", "--thresholds-support-above", 100]
    similar_games = run(
        spark, "find_similar_games", text_files["play_log"], *options
    ).toPandas()
    assert (
        set(similar_games.target) == {"Game 00"} and similar_games.support.min() > 100
    )


def test_als_job_outputs_only_requested_users(spark, text_files, tmp_path):
    options = "--feedback explicit --als-rank 4 --als-iterations 2 --als-solver mllib --users 3 4"
    io_args = text_files["play_log"], "--output", tmp_path
    run(spark, "recommend_games_als", *io_args, *options.split())
    for table in ("recommendations", "user_history"):
        assert set(Store(spark, tmp_path).read(table).toPandas().user_id) == {3, 4}


def test_movie_job_on_text_files(spark, text_files):
    inputs = text_files["movie_catalog"], text_files["personal_ratings"]
    recs = run(
        spark, "recommend_movies_by_taste", *inputs, "--forest-trees", 5, "--length", 7
    )
    assert sorted(recs.toPandas()["rank"]) == list(range(1, 8))


def test_stop_words_default_to_spark_english_list(spark):
    assert read_stop_words(spark, Locations()).where("word = 'the'").count() == 1


def test_missing_location_raises_error_with_table_name(spark):
    with pytest.raises(ValueError, match="play_log"):
        run(spark, "top_played_games")


def test_package_runs_as_main_module(spark, awkward, tmp_path):
    command = [
        "-m",
        "nextpick",
        "top_played_games",
        "--input",
        awkward,
        "--output",
        tmp_path,
    ]
    root = Path(nextpick.__file__).parent.parent
    subprocess.run([sys.executable, *command], cwd=root, check=True, timeout=300)
    expected = run_sql(awkward, get_job_sql("top_played_games"))
    assert_same_rows(Store(spark, tmp_path).read("result"), expected)
