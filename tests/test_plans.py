"""Tests for physical plan properties that matter at scale, and for the CLI."""

from __future__ import annotations

import re

import pytest

from nextpick import cli
from nextpick.plans import examples, films, predictions
from tests.helpers import get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (?:hash|range)partitioning", plan))


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_next_article,
        predictions.example_losses,
        examples.assemble_features,
        films.rating_matrix_to_long,
    ],
    ids=lambda job: job.__name__,
)
def test_row_wise_jobs_do_not_shuffle(spark, awkward_dir, job):
    assert count_shuffles(get_physical_plan(job(spark, awkward_dir))) == 0


def test_cli_passes_options_and_writes_result(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "training_batches",
            awkward_dir,
            "--epochs",
            "3",
            "--result",
            f"{tmp_path}/feed",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/feed").select("epoch_no").distinct().count()
        == 3
    )
