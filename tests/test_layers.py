"""The layered build: figures of every layer, namespaces, and a failure between layers."""

from __future__ import annotations

import pytest

from sonicat.plans import layered_build
from sonicat.schemas import CODE_DUMP, DUMPS, WORK
from sonicat.sources.publish import published_folders
from tests.conftest import duck_rows, sql_file


def expected_counts(root: str) -> dict[tuple[str, str], int]:
    out = {("flat_staging", t): duck_rows(root, f"SELECT count(*) FROM {t}")[1][0][0] for t in (*DUMPS, WORK.dump, CODE_DUMP)}
    for docs in ("artist_docs", "label_docs"):
        out["nested_staging", docs] = duck_rows(root, f"""SELECT count(*) FROM (SELECT DISTINCT * FROM {docs}
            WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect')""")[1][0][0]
    for layer, name in (("flat_modeled", "flat_catalogue_build"), ("nested_modeled", "nested_catalogue_build"),
                        ("reporting", "report_views_publish")):
        out |= {(layer, row[0]): row[1] for row in duck_rows(root, sql_file(name))[1]}
    return out | {("flat_modeled", "Work"): out["flat_staging", WORK.dump]}


def test_every_layer_has_its_tables(spark, odd, sf001, scratch, monkeypatch):
    root = str(scratch / "layers")
    first = {(r.layer, r.table_name): r.n_rows for r in layered_build.build_layers(spark, odd, root).collect()}
    assert first == expected_counts(odd)
    assert spark.table("flat_modeled.Artist").count() == first["flat_modeled", "Artist"]
    assert spark.table("nested_modeled.Artist").columns == ["uuid", "id", "band_id", "name", "profile"]
    before = published_folders(spark, root)
    with monkeypatch.context() as m:
        m.setattr(layered_build, "report_views", lambda tables: {"v_broken": tables.table("no such table")})
        with pytest.raises(KeyError):
            layered_build.build_layers(spark, sf001, root)
    assert published_folders(spark, root) == before
    assert spark.table("reporting.v_shared_urls").count() == first["reporting", "v_shared_urls"]
    again = {(r.layer, r.table_name): r.n_rows for r in layered_build.build_layers(spark, odd, root).collect()}
    assert again == first and set(published_folders(spark, root)) == set(before)
