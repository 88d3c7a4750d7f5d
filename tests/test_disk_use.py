"""Jobs on readings keep little on disk: narrow compressed tables, not every column of every reading."""

from pathlib import Path

import pytest

from conftest import sf_dir
from glucoflow.plans import ingest, meals, outcomes, time_in_range
from glucoflow.session import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def lines(spark):
    return spark.read.parquet(f"{sf_dir('sf0.01')}/cgm_rows.parquet").count()


@pytest.mark.parametrize("job", [time_in_range.classified_readings, meals.reference_no_meal_windows, meals.meal_window_yield, outcomes.dose_outcomes])
def test_bytes_kept_per_line(spark, lines, job):
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    held = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = held()
    assert job(spark, sf_dir("sf0.01")).count() > 0
    assert held() - before < 40 * lines
