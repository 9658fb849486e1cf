"""Every job that has a DuckDB statement returns exactly the rows it states."""

import pytest

from ridelake.plans import jobs
from ridelake.plans.statements import sql_statements
from tests.helpers import assert_same_rows, data_dir

STATEMENTS = sql_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, folder, STATEMENTS[name])
