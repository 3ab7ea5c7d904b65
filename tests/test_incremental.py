"""Loading only files that were not loaded before."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sonicat.operators.clean import clean_area, quarantine_rows
from sonicat.plans import incremental_loads
from sonicat.plans.incremental_loads import load_new_files
from sonicat.schemas import AREA
from sonicat.sources.publish import published_folders, read_published
from sonicat.sources.tables import Catalogue


def test_only_new_files_are_loaded(spark, odd, scratch, monkeypatch):
    areas = Catalogue(spark, odd).table("area_dump")
    folder, root = str(scratch / "arrived one by one"), str(scratch / "incremental")
    parts = areas.filter("area_id % 3 = 0"), areas.filter("area_id % 3 = 1"), areas.filter("area_id % 3 = 2")
    for name, part in zip(("a b", "part=2"), parts):
        part.write.parquet(f"{folder}/{name}")
    folders = {"area_dump": folder, "url_dump": f"{folder}-missing"}
    first = {r.file: r for r in load_new_files(spark, folders, root).collect()}
    assert sorted(first) == ["a%20b", "part=2"] and first["part=2"].n_rows == parts[1].count()
    before = published_folders(spark, root)

    parts[2].write.parquet(f"{folder}/late")
    with monkeypatch.context() as m:
        m.setattr(incremental_loads, "quarantine_rows", lambda rows, spec: rows.select(F.raise_error(F.lit("disk lost")).alias("x")))
        with pytest.raises(Exception, match="disk lost"):
            load_new_files(spark, folders, root)
    assert published_folders(spark, root) == before
    record = {r.file: (r.run, r.n_rows, r.n_quarantined) for r in load_new_files(spark, folders, root).collect()}
    assert record["late"] == (2, parts[2].count(), quarantine_rows(parts[2], AREA).count()) and record["a%20b"][0] == 1
    after = published_folders(spark, root)
    assert after["Area"][:1] == before["Area"] and len(after["Area"]) == 2
    load_new_files(spark, folders, root)
    assert published_folders(spark, root) == after
    loaded, whole = read_published(spark, root, "Area"), clean_area(areas)
    assert loaded.exceptAll(whole).count() == 0 and whole.exceptAll(loaded).count() == 0
