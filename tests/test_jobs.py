"""The job registry and the command line."""

from __future__ import annotations

from sonicat.__main__ import main
from sonicat.jobs import all_jobs


def test_registry_names_every_runner():
    jobs = all_jobs()
    assert "top_artist_cities" in jobs and "flat_catalogue_build" in jobs and "recording_version_upsert" in jobs
    assert "concurrently" not in jobs
    assert len(jobs) == 81


def test_command_line_lists_jobs(capsys):
    assert main(["list"]) == 0
    assert "label_root_ancestors" in capsys.readouterr().out.split()
