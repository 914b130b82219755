"""Reference SQL: DuckDB statements that state what a job returns.

The statements live beside the code they describe, in each package's
``reference_sql`` module, and are keyed by job name. They read the raw input
tables, registered as views under their table names, and apply the same rules
as the jobs; the tests run both and compare. They are specifications, not part
of any job.
"""

from __future__ import annotations

from clearstock.operators.reference_sql import REFERENCE_SQL as OPERATOR_SQL
from clearstock.plans.reference_sql import REFERENCE_SQL as PLAN_SQL

ORDERED = frozenset({"tier_list", "campaign_group_list", "monthly_sales_sorted"})


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job that has a reference statement."""
    return {**OPERATOR_SQL, **PLAN_SQL}
