"""The command line lists reports and runs one with parameters."""

import os

from tally.__main__ import main, reports


def test_lists_every_report(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "top_products_by_units" in out and "students_passing_all_teacher_courses" in out
    assert len(reports()) >= 60


def test_runs_a_report_into_an_output_folder(spark, data_dir, scratch):
    out = os.path.join(scratch, "top")
    assert main(["run", "top_products_by_units", "--tables", os.path.join(data_dir, "sf0.001"),
                 "--set", "k=3", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3
