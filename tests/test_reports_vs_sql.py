"""Each batch report equals its SQL statement run by DuckDB on the same
tables: the small tables and the one full of nulls, repeats and odd text."""

import os

import pytest

from chatguard.plans import duckdb_sql as Q
from chatguard.plans import reports as R
from tests.compare import duckdb_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hateful_phrases_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = {r[0]: r[1:] for r in spark_rows(R.hateful_phrases(spark, data_dir))}
    want = {r[0]: r[1:] for r in duckdb_rows(Q.HATEFUL_PHRASES_SQL, data_dir)}
    assert found.keys() == want.keys() and want
    # The two engines' logarithms may differ in the last digit.
    assert all(found[p] == pytest.approx(want[p], abs=1e-9) for p in want)
