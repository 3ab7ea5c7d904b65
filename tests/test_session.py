"""Shared folders resolved from the session, and concurrent job submission."""

from __future__ import annotations

import pytest
from sonicat.plans import (
    catalogue_builds,
    linked_tables,
    nested_models,
    reference_tables,
    refresh_jobs,
    stream_jobs,
)
from sonicat.session import WORKSPACE_CONF, checkpoint_dir, workspace_dir


def test_checkpoint_folder_comes_from_the_session(spark):
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_workspace_prefers_its_setting(spark, scratch):
    default = workspace_dir(spark)
    assert default.endswith("/sonicat")
    spark.conf.set(WORKSPACE_CONF, str(scratch / "ws") + "/")
    try:
        assert workspace_dir(spark) == str(scratch / "ws")
    finally:
        spark.conf.unset(WORKSPACE_CONF)
    assert workspace_dir(spark) == default


@pytest.mark.parametrize("job", [
    nested_models.run_alias_model,
    stream_jobs.run_artist_docs_stream_model,
    nested_models.run_artist_url_model,
    reference_tables.run_area_summary_build,
    nested_models.run_artist_model,
    nested_models.run_band_model,
    linked_tables.run_catalogue_link_build,
    refresh_jobs.run_catalogue_refresh,
    reference_tables.run_artist_register_build,
    catalogue_builds.run_flat_catalogue_build,
])
def test_jobs_publish_beside_the_checkpoints_of_a_bare_cluster(bare_cluster, sf001, scratch, job):
    assert workspace_dir(bare_cluster) == f"file:{scratch}/shared/sonicat"
    assert job(bare_cluster, sf001).count() > 0


@pytest.mark.parametrize("job", [
    stream_jobs.run_artist_docs_stream_model,
    nested_models.run_artist_url_model,
    reference_tables.run_area_summary_build,
    nested_models.run_artist_model,
    nested_models.run_band_model,
    linked_tables.run_catalogue_link_build,
    refresh_jobs.run_catalogue_refresh,
    reference_tables.run_artist_register_build,
    catalogue_builds.run_flat_catalogue_build,
])
def test_jobs_publish_beside_configured_checkpoints(checkpoints_only, sf001, scratch, job):
    assert workspace_dir(checkpoints_only) == f"file:{scratch}/shared/sonicat"
    assert job(checkpoints_only, sf001).count() > 0


def test_a_cluster_without_shared_folders_is_refused(bare_cluster, monkeypatch):
    monkeypatch.setattr(bare_cluster.sparkContext, "getCheckpointDir", lambda: None)
    get = bare_cluster.conf.get
    monkeypatch.setattr(bare_cluster.conf, "get", lambda key, *other: None if key == "spark.checkpoint.dir" else get(key, *other))
    with pytest.raises(ValueError, match="own disk"):
        workspace_dir(bare_cluster)


def test_partition_sizing_scales_with_input():
    from sonicat.session import settings_for_input

    small = settings_for_input(1 << 20)
    big = settings_for_input(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert big["spark.sql.shuffle.partitions"] == "50000"
    assert int(settings_for_input(10 * 2**30)["spark.sql.shuffle.partitions"]) == 40
