"""The command-line entry point drives the jobs end to end."""

from __future__ import annotations

import json

from tallyhouse.cli import main


def test_build_publish_serve_and_restart(spark, sf001, scratch, capsys):
    raw, out, status = f"{scratch}/raw", f"{scratch}/reports", f"{scratch}/status"
    assert main(["build-datasets", "--catalog-tables", sf001, "--out", raw, "--rows", "300"]) == 0
    inputs = ["--sales", f"{raw}/sales_data", "--inventory", f"{raw}/inventory_data",
              "--expenses", f"{raw}/expense_data", "--out", out]
    assert main(["publish-reports", *inputs, "--status-out", status]) == 0
    capsys.readouterr()
    assert main(["serve-report", "--out", out, "--name", "monthly_sales_data"]) == 0
    doc = json.loads(capsys.readouterr().out)
    assert len(doc["Month"]) == 12
    assert main(["republish-reports", *inputs, "--status", status]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 6 and all(line.split("\t")[1] == "skipped" for line in lines)


def test_merge_sales_prints_current_rows(spark, sf0001, scratch, capsys):
    assert main(["merge-sales", "--batch", f"{sf0001}/vehicle_sales.parquet",
                 "--target", f"{scratch}/current"]) == 0
    distinct_ids = spark.read.parquet(f"{sf0001}/vehicle_sales.parquet") \
        .select("transaction_id").distinct().count()
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) == distinct_ids


def test_merge_sales_from_a_raw_csv_dataset(spark, sf001, scratch, capsys):
    raw = f"{scratch}/raw"
    assert main(["build-datasets", "--catalog-tables", sf001, "--out", raw, "--rows", "200"]) == 0
    capsys.readouterr()
    assert main(["merge-sales", "--batch", f"{raw}/sales_data",
                 "--target", f"{scratch}/current"]) == 0
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) == 200


def test_stream_job_from_the_command_line(spark, sf0001, scratch):
    import os
    import shutil

    from tallyhouse.operators.sales import monthly_sales
    from tallyhouse.sources.tables import read_table
    from tallyhouse.streaming.sales import read_monthly_sales
    source = f"{scratch}/in"
    os.makedirs(source)
    shutil.copy(f"{sf0001}/vehicle_sales.parquet", f"{source}/part-0.parquet")
    assert main(["stream", "monthly-sales", "--source", source, "--out", f"{scratch}/report",
                 "--checkpoint", f"{scratch}/ckpt"]) == 0
    got = read_monthly_sales(spark, f"{scratch}/report").collect()
    want = monthly_sales(read_table(spark, sf0001, "vehicle_sales")).collect()
    assert sorted(got, key=str) == sorted(want, key=str)
