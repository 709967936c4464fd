"""The command-line runner lists reports and writes a chosen one."""

import os

from pyspark.sql import SparkSession

from encore.__main__ import available, main
from tests.conftest import data_folder


def test_lists_every_report(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == available() and "top_customers_per_country" in listed and "_output_folder" not in listed


def test_writes_a_report(spark, tmp_path):
    out = str(tmp_path / "top_genres")
    assert main(["top_genres", data_folder("sf0.001"), "--out", out]) == 0
    df = SparkSession.getActiveSession().read.parquet(out)
    assert df.columns == ["genre_name", "genre_revenue"] and df.count() == 1
    assert os.path.isdir(out)
