"""The command-line runner lists the jobs and writes a job's result."""

from ledgerflow.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    assert {"batch_ingest", "build_star_schema", "profile_report", "parse_trial_balance"} <= set(jobs)
    assert all(not j.startswith("_") for j in jobs)


def test_runs_a_job_to_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "conflicts")
    assert main(["mapping_conflicts", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
