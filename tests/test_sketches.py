"""Estimates against exact figures computed by DuckDB, and sketch edge cases."""

from __future__ import annotations

import pytest
from sonicat.operators.sketches import heavy_hitters, misra_gries
from sonicat.plans import sketch_jobs
from tests.conftest import duck_rows, sql_file


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_within_two_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    _, exact = duck_rows(root, sql_file("distinct_name_counts"))
    got = {r.source: r.approx_distinct for r in sketch_jobs.run_approx_distinct_name_counts(spark, root).collect()}
    assert set(got) == {s for s, _ in exact}
    for source, n in exact:
        assert abs(got[source] - n) <= 0.02 * n, (source, got[source], n)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_heavy_artists(spark, request, folder):
    root = request.getfixturevalue(folder)
    _, exact = duck_rows(root, sql_file("recording_counts_per_artist"))
    got = {r.artist_id: r.est_recs for r in sketch_jobs.run_approx_recording_counts(spark, root).collect()}
    n = exact[0][2] if exact else 0
    for artist, c, _ in exact:
        if c >= 0.001 * n:
            assert artist in got and abs(got[artist] - c) <= 0.01 * c
        if c < 0.0005 * n:
            assert artist not in got


def test_misra_gries_bound_and_recount(spark):
    # Made-up ids: one value holds a third of the rows, a long tail holds the rest.
    rows = [(7,)] * 3000 + [(i,) for i in range(1000, 7000)] + [(9,)] * 40
    df = spark.createDataFrame(rows, "v long").repartition(5)
    summaries = misra_gries(df, "v", k=20).collect()
    assert len(summaries) <= 5 * (20 + 1)
    hits = {r.v: r.est for r in heavy_hitters(df, "v", share=0.004).collect()}
    assert hits == {7: 3000.0, 9: 40.0}
