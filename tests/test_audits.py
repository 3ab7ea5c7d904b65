"""Key audits against their DuckDB SQL."""

from __future__ import annotations

import pytest

from sonicat.operators import integrity
from sonicat.plans import audits
from tests.conftest import assert_same_as_oracle

AUDITS = {
    "table_row_counts": audits.run_table_row_counts,
    "primary_key_audit": audits.run_primary_key_audit,
    "composite_key_audit": audits.run_composite_key_audit,
    "foreign_key_audit": audits.run_foreign_key_audit,
    "orphan_reference_values": audits.run_orphan_reference_values,
    "unused_lookup_audit": audits.run_unused_lookup_audit,
}


@pytest.mark.parametrize("name", sorted(AUDITS))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_same_as_oracle(AUDITS[name](spark, root), root, name)


def test_foreign_key_edge_rows(spark):
    # Made-up keys: parents 1 and 2; children 1, 9 and NULL.
    parents = spark.createDataFrame([(1,), (2,)], "k long")
    children = spark.createDataFrame([(1,), (9,), (None,)], "r long")
    row = integrity.foreign_key_audit("c", "p", children, parents).first()
    assert (row.n_rows, row.n_null_fk, row.n_orphans) == (3, 1, 1)
    unused = integrity.unused_lookup_audit("l", "c", parents, children).first()
    assert (unused.n_lookup, unused.n_unused) == (2, 1)


def test_composite_key_counts_null_pairs(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (1, 2), (2, None)], "id long, band_id long")
    row = integrity.composite_key_audit(rows).first()
    assert (row.n_rows, row.n_distinct, row.is_key) == (4, 3, False)


def test_orphan_values_rank_by_use(spark):
    # Made-up references: 9 is used three times, 8 twice, 7 once; 1 has a parent.
    parents = spark.createDataFrame([(1,)], "k long")
    children = spark.createDataFrame([(9,), (9,), (9,), (8,), (8,), (7,), (1,), (None,)], "r long")
    rows = [(r.orphan_value, r.n_rows) for r in integrity.orphan_values("c", "p", children, parents, k=2).collect()]
    assert sorted(rows, key=lambda x: -x[1]) == [(9, 3), (8, 2)]
