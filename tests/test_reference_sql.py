"""Every query with reference SQL matches DuckDB over the same tables, dirty copy included."""

import pytest

from clickweave.plans import jobs, reference_sql
from helpers import duck_connect, duck_rows, spark_rows

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    df = getattr(jobs, name)(spark, data_dir)
    expected = duck_rows(duck_connect(data_dir), reference_sql.QUERIES[name], df.columns)
    assert spark_rows(df) == expected
