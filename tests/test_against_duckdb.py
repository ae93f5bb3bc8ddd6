"""Every job with a DuckDB statement returns exactly the statement's rows,
on the clean sf0.001 tables and on the odd copy with nulls and repeated rows."""

import pytest

from segwatch.plans.catalog import JOBS
from segwatch.plans.oracle import oracle_statements
from tests.compare import diff, duck

STATEMENTS = oracle_statements()
NAMES = sorted(n for n in STATEMENTS if n in JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    extra, missing, got, want = diff(JOBS[name](spark, base), duck(base), STATEMENTS[name])
    assert not extra and not missing, (got, want, extra, missing)


def test_every_statement_has_a_job():
    assert set(STATEMENTS) - set(JOBS) <= {"window_count_merge"}
