"""Every query that has a DuckDB statement of its result agrees with it, on the small data
set and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from basketry import jobs
from basketry.oracles import ORACLE_SQL
from compare import duck, rows_of, same_rows

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_query_matches_sql(spark, name, which):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = rows_of(getattr(jobs, name)(spark, folder).collect())
    want = rows_of(duck(folder).execute(ORACLE_SQL[name]).fetchall())
    problem = same_rows(got, want)
    assert problem is None, problem
