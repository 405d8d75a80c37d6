"""Test that incremental jobs ingest new rows from already processed loads and files, and otherwise write nothing."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tabreg.queries import profiling, scoring, streams
from tests.comparing import assert_rows


@pytest.mark.parametrize(
    "job",
    [
        profiling.incremental_profile,
        scoring.latest_score_upsert,
        streams.stream_csv_ingest,
    ],
)
def test_rerun_ingests_new_rows_then_is_idempotent(spark, odd_dir, tmp_path, job):
    for name, key in (
        ("subscribers", None),
        ("bill_feed", "message_id"),
        ("billing_csv", "line_no"),
    ):
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        initial_batch = (
            table.filter(pc.equal(pc.bit_wise_and(table[key], 1), 1)) if key else table
        )
        pq.write_table(initial_batch, tmp_path / f"{name}.parquet")
    job_dir = tmp_path / "job"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def list_output_paths() -> set[Path]:
        return {*job_dir.rglob("part-*"), *checkpoint_dir.glob("tabreg/loads-*")}

    job(spark, str(tmp_path), str(job_dir))
    job(spark, odd_dir, str(job_dir))
    paths_before = list_output_paths()
    rerun_df = job(spark, odd_dir, str(job_dir))
    assert list_output_paths() == paths_before
    assert_rows(rerun_df, job(spark, odd_dir))
