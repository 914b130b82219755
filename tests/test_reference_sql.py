"""Every job against its DuckDB reference statement, on a regular and an odd folder.

The odd folder holds nulls, repeated rows and repeated keys in every table.
"""

from __future__ import annotations

import pytest

from clearstock import jobs
from clearstock.oracle import ORDERED, reference_sql
from helpers import data_dir, duck, same_rows

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name, folder):
    tables = data_dir() / folder
    job = getattr(jobs, name)
    df = job(spark, str(tables))
    actual = [tuple(r) for r in df.collect()]
    con = duck(tables)
    result = con.execute(reference_sql()[name])
    expected = result.fetchall()
    assert [c[0] for c in result.description] == df.columns
    ok, why = same_rows(actual, expected, ordered=name in ORDERED)
    assert ok, why
