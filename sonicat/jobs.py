"""Every job that runs over a folder of input tables, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sonicat.plans import (
    audits,
    catalogue_builds,
    classifier_jobs,
    cleaning_jobs,
    derived_fields,
    graph_jobs,
    layered_build,
    linked_tables,
    mention_jobs,
    nested_models,
    overlap_jobs,
    reference_tables,
    refresh_jobs,
    reports,
    sketch_jobs,
    stream_jobs,
)

Runner = Callable[[SparkSession, str], DataFrame]

_MODULES = (cleaning_jobs, derived_fields, catalogue_builds, nested_models, graph_jobs, audits, overlap_jobs,
            sketch_jobs, classifier_jobs, stream_jobs, reports, linked_tables, layered_build,
            mention_jobs, reference_tables, refresh_jobs)


def all_jobs() -> dict[str, Runner]:
    """Job name -> runner of (spark, source folder), for every ``run_<job>`` of the plans."""
    jobs: dict[str, Runner] = {}
    for module in _MODULES:
        for attr, value in sorted(vars(module).items()):
            if attr.startswith("run_") and callable(value) and value.__module__ == module.__name__:
                jobs[attr.removeprefix("run_")] = value
    return jobs
