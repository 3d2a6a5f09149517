"""Every job equals its reference SQL on the smallest tables and on the odd tables."""

import pytest

from footfall.plans import jobs
from footfall.plans.reference_sql import available, reference_sql
from tests import oracle


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = data_dir / folder
    if not root.exists():
        pytest.skip(f"no {folder} tables")
    ok, msg = oracle.compare(getattr(jobs, name)(spark, str(root)), str(root), reference_sql(name))
    assert ok, msg
