"""Every report with a SQL statement returns the same multiset of rows as
that statement run in DuckDB over the same files."""

import pytest

from tests.compare import diff_report
from encore.operators.sql import names, check_sql
from encore.plans import reports
from tests.conftest import data_folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_report_matches_sql(spark, name, folder):
    d = data_folder(folder)
    df = getattr(reports, name)(spark, d)
    assert diff_report(df, check_sql(name), d) is None
