"""Each query with reference SQL returns the same rows as DuckDB over sf0.01."""

import pytest

from learnlake import reports
from learnlake.oracles import ORACLES
from tests.oracle import assert_same, duck

NAMES = sorted(n for n in ORACLES if hasattr(reports, n))


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_dir, con, name):
    df = getattr(reports, name)(spark, sf_dir)
    assert_same(df, con, ORACLES[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    """The same over tables with nulls, repeated rows and repeated keys."""
    df = getattr(reports, name)(spark, odd_dir)
    assert_same(df, odd_con, ORACLES[name])
