"""Distributed numbering equals a brute-force numbering on random inputs, copies included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerostar.operators.keys import number_large

ROW = st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 40))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=300), copies=st.integers(0, 200), partitions=st.integers(1, 7))
def test_numbering_matches_sorting(spark, rows, copies, partitions):
    data = rows + [rows[0]] * copies
    df = spark.createDataFrame(data, "month int, member int, line int").repartition(3)
    numbered = number_large(df, ["month", "member", "line"], "key", partitions=partitions).collect()
    keys = sorted(r["key"] for r in numbered)
    assert keys == list(range(1, len(data) + 1))
    by_key = [tuple(r[:3]) for r in sorted(numbered, key=lambda r: r["key"])]
    assert by_key == sorted(data)
