"""The command line runs jobs and lists them."""

from segwatch.__main__ import main
from segwatch.plans.catalog import JOBS


def test_list_prints_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out.split()
    assert out == sorted(JOBS)


def test_run_writes_parquet(spark, data_root, scratch):
    main(["run", "kpi_summary", "--tables", f"{data_root}/sf0.001", "--out", f"{scratch}/kpi"])
    rows = spark.read.parquet(f"{scratch}/kpi").collect()
    assert len(rows) == 1 and rows[0].pairs > 0


def test_export_violations_writes_labelled_csv(spark, data_root, scratch, capsys):
    main(["export-violations", "--tables", f"{data_root}/sf0.001", "--out", scratch])
    folder = capsys.readouterr().out.strip().splitlines()[-1]
    assert folder.rsplit("/", 1)[-1].startswith("violations_")
    df = spark.read.option("header", True).csv(folder)
    assert df.columns == ["Plate", "Speed (km/h)", "Excess (km/h)", "Fine (EUR)", "Detected at"]
    assert df.count() > 0
