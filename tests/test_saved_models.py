"""Tests for model persistence between the train and score commands."""

import datetime as dt
import subprocess
import sys
from importlib import resources
from pathlib import Path

import pytest

import orderloom
from orderloom.cli import main
from orderloom.learning import delay_versions, queries
from orderloom.sinks.table import Table
from tests.comparing import assert_matches_sql

SCORED_ITEMS_SQL_PATH = (
    resources.files("orderloom.learning") / "items_by_model_version.sql"
)


def test_scoring_uses_model_version_as_of_order_date_and_exceeds_auc_threshold(
    spark, medium_dir
):
    scores = queries.delay_model_lifecycle(spark, medium_dir)
    assert_matches_sql(
        scores.drop("late_probability"), SCORED_ITEMS_SQL_PATH.read_text(), medium_dir
    )
    scored = scores.toArrow().to_pandas()
    assert scored.late_probability.between(0, 1).all()
    for _, labelled in scored.dropna(subset="late").groupby("model_day"):
        late = labelled.late.astype(bool)
        ranks = labelled.late_probability.rank()
        assert (ranks[late].mean() - (late.sum() + 1) / 2) / (~late).sum() > 0.8


def test_model_versions_persist_across_processes_and_are_immutable(
    spark, awkward_dir, tmp_path, capsys
):
    store = tmp_path / "store"
    scores = Table(spark, str(tmp_path / "scores"))
    train_args = ["train", "lateness", "--input", awkward_dir, "--output", str(store)]
    score_args = ["score", "lateness", "--input", awkward_dir, "--model", str(store)]
    assert main([*score_args, "--output", scores.location]) == 1
    assert "No model" in capsys.readouterr().err

    spark_confs = [
        "spark.master=local[2]",
        "spark.ui.enabled=false",
        "spark.sql.shuffle.partitions=2",
    ]
    command = [
        sys.executable,
        "-m",
        "orderloom",
        *train_args,
        *(f"--conf={conf}" for conf in spark_confs),
    ]
    subprocess.check_call(
        [*command, "--day=2024-01-01"], cwd=Path(orderloom.__file__).parents[1]
    )
    original_files = {
        file: file.read_bytes() for file in store.rglob("*") if file.is_file()
    }

    for day in ("2024-07-01", "2024-01-01"):
        assert main([*train_args, "--day", day]) == 0
    assert all(file.read_bytes() == content for file, content in original_files.items())
    days = [
        version.day for version in delay_versions.list_model_versions(spark, str(store))
    ]
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 7, 1)]

    assert main([*score_args, "--output", scores.location]) == 0
    scored = scores.read().drop("late_probability")
    assert_matches_sql(scored, SCORED_ITEMS_SQL_PATH.read_text(), awkward_dir)


@pytest.mark.parametrize(
    "kind, column",
    [("delay", "predicted_delay"), ("sentiment", "predicted"), ("topics", "theme")],
)
def test_saved_model_scores_a_different_dataset(
    spark, awkward_dir, small_dir, tmp_path, kind, column
):
    model = str(tmp_path / "model")
    output = str(tmp_path / "scores")
    assert main(["train", kind, "--input", small_dir, "--output", model]) == 0
    assert (
        main(
            [
                "score",
                kind,
                "--input",
                awkward_dir,
                "--model",
                model,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert Table(spark, output).read().dropna(subset=column).count() > 0
