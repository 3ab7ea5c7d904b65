"""Streaming jobs and the recording upsert: results, restarts and idempotence."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from sonicat.operators.nested import artist_model, kept_documents
from sonicat.plans import stream_jobs
from sonicat.sources.tables import Catalogue
from sonicat.streaming.documents import artist_docs_stream_model
from sonicat.streaming.recordings import clean_recordings, recording_stream_clean, upsert_latest
from tests.conftest import assert_same_as_oracle, canon


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_recording_stream_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    first = stream_jobs.run_recording_stream_clean(spark, root)
    assert_same_as_oracle(first, root, "recording_stream_clean")
    again = stream_jobs.run_recording_stream_clean(spark, root)
    assert again.count() == first.count()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_upsert_matches_sql_and_reruns_change_nothing(spark, request, folder):
    root = request.getfixturevalue(folder)
    first = stream_jobs.run_recording_version_upsert(spark, root)
    assert_same_as_oracle(first, root, "recording_version_upsert")
    files = sorted(first.inputFiles())
    again = stream_jobs.run_recording_version_upsert(spark, root)
    assert sorted(again.inputFiles()) == files


def _landing(scratch):
    return scratch / f"landing-{uuid.uuid4().hex[:8]}"


def test_recording_stream_restart_loses_and_doubles_nothing(spark, sf001, scratch):
    dump = Catalogue(spark, sf001).table("recording_dump")
    landing = _landing(scratch)
    parts = dump.randomSplit([1.0, 1.0, 1.0], seed=7)
    out = str(scratch / f"stream-out-{uuid.uuid4().hex[:8]}")
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(str(landing / f"part{i}"))
    recording_stream_clean(spark, str(landing / "*"), out)
    # A stop, then a new file arrives (holding late copies of earlier rows too).
    parts[2].unionByName(parts[0].limit(50)).coalesce(1).write.parquet(str(landing / "part2"))
    result = recording_stream_clean(spark, str(landing / "*"), out)
    expected = clean_recordings(dump).distinct()
    assert canon(tuple(r) for r in result.collect()) == canon(tuple(r) for r in expected.collect())


def test_upsert_rules(spark, scratch):
    root = str(scratch / f"latest-{uuid.uuid4().hex[:8]}")
    t1, t2 = dt.datetime(2015, 1, 1), dt.datetime(2016, 1, 1)
    schema = "rec_id long, rec_name string, artist_id long, length long, comment string, last_updated timestamp"
    # Made-up recordings: id 1 has an older and a newer row, id 2 a row without a time.
    first = spark.createDataFrame([(1, "old", 5, 10, None, t1), (1, "new", 5, 11, None, t2),
                                   (2, "only", 6, 12, None, None)], schema)
    got = {r.rec_id: r.rec_name for r in upsert_latest(spark, first, root).collect()}
    assert got == {1: "new", 2: "only"}
    older = spark.createDataFrame([(1, "older", 5, 9, None, t1), (2, "timed", 6, 13, None, t1),
                                   (1, "same-time", 5, 8, None, t2)], schema)
    got = {r.rec_id: r.rec_name for r in upsert_latest(spark, older, root).collect()}
    assert got == {1: "new", 2: "timed"}
    files = sorted(upsert_latest(spark, older, root).inputFiles())
    assert sorted(upsert_latest(spark, older, root).inputFiles()) == files


def test_artist_stream_model(spark, odd, scratch):
    out = str(scratch / f"artist-stream-{uuid.uuid4().hex[:8]}")
    cat = Catalogue(spark, odd)
    result = artist_docs_stream_model(spark, cat.path("artist_docs"), out)
    expected = artist_model(kept_documents(cat.table("artist_docs"))).drop("uuid")
    assert canon(tuple(r)[1:] for r in result.collect()) == canon(tuple(r) for r in expected.collect())
    keys = [r.uuid for r in result.collect()]
    assert len(keys) == len(set(keys)) and None not in keys
    again = artist_docs_stream_model(spark, cat.path("artist_docs"), out)
    assert sorted(r.uuid for r in again.collect()) == sorted(keys)


def test_artist_stream_restart_with_new_file(spark, odd, scratch):
    docs = Catalogue(spark, odd).table("artist_docs")
    landing = _landing(scratch)
    first, second = docs.randomSplit([1.0, 1.0], seed=11)
    first.coalesce(1).write.parquet(str(landing / "part0"))
    out = str(scratch / f"artist-restart-{uuid.uuid4().hex[:8]}")
    artist_docs_stream_model(spark, str(landing / "*"), out)
    # A stop, then a file arrives holding the rest and repeats of documents already seen.
    second.unionByName(first.limit(30)).coalesce(1).write.parquet(str(landing / "part1"))
    result = artist_docs_stream_model(spark, str(landing / "*"), out)
    expected = artist_model(kept_documents(docs)).drop("uuid")
    assert canon(tuple(r)[1:] for r in result.collect()) == canon(tuple(r) for r in expected.collect())
