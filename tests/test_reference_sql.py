"""Each job against its reference SQL (DuckDB) on the small and the odd table sets."""

import inspect

import pytest

from fleetmeter.plans.sqltext import available
from registry import JOBS

NAMES = sorted(n for n in available() if n in JOBS)


def test_every_reference_sql_has_a_job():
    assert set(available()) <= set(JOBS)
