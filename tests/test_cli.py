"""The command-line runner lists the jobs and writes a job's result."""

import os

from gpumeter.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(jobs()) and "job_billing" in listed and "ingest_batch" in listed


def test_runs_a_job_to_csv(spark, sf0001, scratch):
    out = os.path.join(scratch, "bills")
    assert main(["job_billing", sf0001, out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.count() == spark.read.parquet(os.path.join(sf0001, "usage_fact.parquet")).select("job_id").union(
        spark.read.parquet(os.path.join(sf0001, "usage_fact_v1.parquet")).select("job_id")
    ).distinct().count()
