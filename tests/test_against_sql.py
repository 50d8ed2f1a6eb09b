"""Every query with a plain SQL definition gives DuckDB's columns, types and rows."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from sitetally.operators.audit import queries as audit
from sitetally.operators.cleansing import queries as cleansing
from sitetally.operators.models import queries as models
from sitetally.operators.reports import queries as reports
from sitetally.operators.rules import queries as rules
from sitetally.operators.views import queries as views
from sitetally.plain_sql import PlainSql
from sitetally.plans import queries as jobs
from tests.compare import assert_matches_sql

SQL = PlainSql()

parametrize_queries = pytest.mark.parametrize(
    "query",
    [
        query
        for module in (cleansing, views, rules, reports, audit, models, jobs)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and name in SQL
    ],
)

_STARTED = {}


@pytest.fixture
def compare(request, spark):
    """Compare a query with its SQL. A test's selected cases run together, four at a time."""

    def run(query, folder):
        return assert_matches_sql(
            query(spark, folder), SQL.statement(query.__name__), folder
        )

    def outcome(query, folder):
        if (query, folder) not in _STARTED:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                for selected in (case.callspec.params["query"] for case in cases):
                    _STARTED[selected, folder] = pool.submit(run, selected, folder)
        return _STARTED[query, folder].result()

    return outcome


@pytest.mark.parametrize(
    "damage",
    [
        lambda rows: rows.union(rows.limit(1)),
        lambda rows: rows.withColumn("accrual_count", F.col("accrual_count") + 1),
        lambda rows: rows.withColumn(
            "accrual_count", F.col("accrual_count").cast("int")
        ),
    ],
)
def test_the_comparison_notices_a_difference(spark, boundary_dir, damage):
    damaged = damage(views.accrual_totals(spark, boundary_dir))
    with pytest.raises(AssertionError):
        assert_matches_sql(damaged, SQL.statement("accrual_totals"), boundary_dir)
