"""Runners for the streaming jobs and the recording upsert.

Each keeps its output (and streaming checkpoint) in a folder of the
workspace named by the source folder, so running the job again over the
same source resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from sonicat.schemas import ARTIST_DOCS
from sonicat.session import workspace_dir
from sonicat.sources.tables import Catalogue
from sonicat.streaming.documents import artist_docs_stream_model
from sonicat.streaming.recordings import clean_recordings, recording_stream_clean, upsert_latest


# Bumped whenever a streaming plan changes shape: a checkpoint only restarts
# the plan that wrote it.
STREAM_LAYOUT = "v2"


def _folder(spark: SparkSession, job: str, source: str) -> str:
    tag = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{workspace_dir(spark)}/{job}/{STREAM_LAYOUT}-{tag}"


def run_recording_stream_clean(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return recording_stream_clean(spark, cat.path("recording_dump"), _folder(spark, "recording_stream", source))


def run_artist_docs_stream_model(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return artist_docs_stream_model(spark, cat.path(ARTIST_DOCS), _folder(spark, "artist_stream", source))


def run_recording_version_upsert(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return upsert_latest(spark, clean_recordings(cat.table("recording_dump")),
                         _folder(spark, "recording_latest", source))
