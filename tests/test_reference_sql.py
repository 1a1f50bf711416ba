"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables, on the regular and on the odd test data."""

import pytest

from strata import jobs
from strata.oracles import ORACLES
from tests.support import assert_same_rows, data_dir, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    cols, rows = spark_rows(getattr(jobs, name)(spark, base))
    dcols, drows = duck_rows(ORACLES[name], base)
    assert cols == dcols
    assert_same_rows(rows, drows, cols, name)
