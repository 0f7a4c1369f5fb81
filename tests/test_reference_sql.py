"""Every query with reference SQL returns exactly what the SQL states, on whole tables.

Runs at sf0.01 and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from boxpulse.plans import queries as Q
from boxpulse.plans.reference import reference_sql

from tests.helpers import assert_same_rows, data_dir, sql_rows

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(Q, name)(spark, path)
    columns, expected = sql_rows(path, SQL[name])
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
