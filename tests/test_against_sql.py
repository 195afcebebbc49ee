"""Compare each query that has a single correct result with its reference DuckDB SQL."""

import importlib
import pkgutil

import pytest

from fieldbook import plans
from tests.compare import assert_query_matches_sql


def get_queries_with_reference_sql() -> list:
    """Pair each query with the constant of the same name in its `_sql` module, if one exists."""
    cases = []
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            statements = vars(importlib.import_module(module.name))
            queries = importlib.import_module(module.name.removesuffix("_sql"))
            cases += [
                pytest.param(query, statements[name.upper()], id=name)
                for name, query in vars(queries).items()
                if getattr(query, "__module__", None) == queries.__name__
                and name.upper() in statements
            ]
    return cases


@pytest.mark.parametrize(("query", "statement"), get_queries_with_reference_sql())
def test_query_matches_reference_sql(spark, small, awkward, query, statement):
    assert_query_matches_sql(spark, query, statement, small, awkward)
