"""Every job with reference SQL gives the same rows as DuckDB on the same tables."""

import pytest

from compare import differences
from conftest import data_dir
from taxastat import jobs
from taxastat.oracle import oracle_queries

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, f"{name}_job")(spark, root)
    assert differences(df, root, name) == []
