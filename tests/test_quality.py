import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerlens.plans import startups
from tests.oracle import assert_same_rows


def _missing(col):
    arr = col.to_pandas()
    return int(arr.isna().sum())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (startups.company_nullity_distance_job, startups.COMPANY_NULLITY_DISTANCE_SQL),
    ],
)
def test_quality_reports_match_sql(spark, scale, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, base), base, sql)
