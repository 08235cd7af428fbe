"""Every query with a plain-SQL statement gives the same rows on Spark as on DuckDB."""

import pytest

from compare import rows_of_duckdb, rows_of_spark
from conftest import data_dir
from propsync import jobs
from propsync.oracles import ORACLE_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = rows_of_duckdb(folder, ORACLE_SQL[name])
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    assert rows_of_spark(df) == expected
