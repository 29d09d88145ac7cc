"""The command-line runner resolves jobs by module path."""

import pytest

from jobmart.__main__ import resolve
from jobmart.plans import reports


def test_resolve_job():
    assert resolve("plans.reports.report_avg_salary") is reports.report_avg_salary


def test_resolve_needs_a_module():
    with pytest.raises(SystemExit):
        resolve("report_avg_salary")
