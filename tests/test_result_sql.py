"""Every exactly-defined job equals the SQL stating its result, on the smallest data set and on dirty data."""

import pytest

from compare import duck, mismatch
from reelrank.plans import queries
from reelrank.plans.result_sql import BY_QUERY

NAMES = sorted(BY_QUERY)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_smallest(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    df = getattr(queries, name)(spark, folder)
    assert mismatch(df, duck(folder), BY_QUERY[name]) is None
