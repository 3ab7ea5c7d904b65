"""Loaders on small files written by the tests themselves."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sonicat.schemas import ARTIST_DOC_DDL
from sonicat.sources.delimited import (
    BadRecordBudgetExceeded,
    load_delimited,
    loaded_rows,
    parse_lines,
    publish_under_budget,
)
from sonicat.sources.documents import (
    field_values,
    infer_document_schema,
    leaf_fields,
    load_json_documents,
    parse_json_documents,
    read_xml_documents,
    write_xml_documents,
)
from sonicat.sources.inference import infer_positional_schema
from sonicat.sources.publish import published_folders, read_published


def _write(scratch, name: str, text: str) -> str:
    folder = scratch / f"{name}-{uuid.uuid4().hex[:8]}"
    folder.mkdir()
    (folder / "part-0.txt").write_text(text, encoding="utf-8")
    return str(folder)


COLUMNS = ("id", "name", "code")


def test_delimited_budget_at_and_above_limit(spark, scratch):
    # Made-up dump lines: two good, one with a tab inside a cell, one wrong id, one short line.
    text = "1\tZoë ▲ 東京\t\n2\t\"Heroes\t7\n3\tbad\ttab\tcell\nx\ta\tb\ncorrupt\n"
    path = _write(scratch, "dump", text)
    out = str(scratch / f"out-{uuid.uuid4().hex[:6]}")
    figures = load_delimited(spark, path, COLUMNS, "t", out, max_bad=3)
    assert (figures.n_lines, figures.n_loaded, figures.n_bad) == (5, 2, 3)
    rows = sorted(tuple(r) for r in read_published(spark, out, "t").collect())
    assert rows == [(1, "Zoë ▲ 東京", None), (2, '"Heroes', "7")]
    assert sorted(r.value for r in read_published(spark, out, "_bad/t").collect()) == ["3\tbad\ttab\tcell", "corrupt", "x\ta\tb"]
    with pytest.raises(BadRecordBudgetExceeded):
        load_delimited(spark, path, COLUMNS, "t", str(scratch / "out-over"), max_bad=2)
    assert published_folders(spark, str(scratch / "out-over")) == {}


def test_a_clean_file_is_read_once(spark, scratch):
    path = _write(scratch, "clean", "1\ta\t\n2\tb\t7\n")
    reads = spark.sparkContext.accumulator(0)
    lines = spark.read.text(path).mapInArrow(lambda batches: (reads.add(len(b)) or b for b in batches), "value string")
    figures = publish_under_budget(lines, lambda rows: parse_lines(rows, COLUMNS), lambda rows: loaded_rows(rows, COLUMNS),
                                   "t", str(scratch / "once"), 0)
    assert (figures.n_lines, figures.n_bad, reads.value) == (2, 0, 2)


def test_schema_of_mixed_documents(spark, scratch):
    # Made-up documents: names in two cases, a late field, two types in one field, lists with nulls, and bad lines.
    docs = [{"id": 1, "Name": {"Val": "x"}, "l": [{"a": 1}, None, {"b": "q"}], "gone": None, "e": {}, "m": 1},
            {"id": 2**40, "name": {"val": "y", "Zid": 3}, "m": "s", "l": []}, {"late": "2020-01-01", "m": {"k": [1]}}]
    path = _write(scratch, "schema", "\n".join(json.dumps(d) for d in docs) + "\n{broken\n[1]\n")
    schema = infer_document_schema(spark.read.text(path))
    assert dict((p, t.simpleString()) for p, t in leaf_fields(schema)) == {
        "id": "bigint", "Name.Val": "string", "Name.Zid": "bigint", "l[].a": "bigint", "l[].b": "string", "late": "string", "m": "string"}
    load_json_documents(spark, path, None, "t", str(scratch / "inferred"))
    loaded = read_published(spark, str(scratch / "inferred"), "t")
    assert {r.field: r.n_values for r in field_values(loaded, "t").collect()} == {
        "id": 2, "Name.Val": 2, "Name.Zid": 1, "l[].a": 1, "l[].b": 1, "late": 1, "m": 3}
    assert infer_document_schema(spark.createDataFrame([("[]",), ("{}",)], "value string")) == StructType()


def test_json_keys_match_without_case_and_bad_lines(spark, scratch):
    # Made-up documents: mixed-case keys, a missing field, and lines that are not JSON objects.
    docs = [{"id": 1, "name": {"val": "A"}, "Groups": {"NAME": [{"Val": "B", "zid": 5}]}},
            {"id": 2, "realname": {"Val": "Real\nName"}, "data_quality": {"Val": "Correct"}}]
    text = "\n".join(json.dumps(d) for d in docs) + "\n{broken\n[1,2]\n5\n"
    path = _write(scratch, "json", text)
    schema = StructType.fromDDL(ARTIST_DOC_DDL)
    out = str(scratch / f"json-out-{uuid.uuid4().hex[:6]}")
    figures = load_json_documents(spark, path, schema, "artist_docs", out, max_bad=3)
    assert (figures.n_lines, figures.n_loaded, figures.n_bad) == (5, 2, 3)
    got = {r.id: r for r in read_published(spark, out, "artist_docs").collect()}
    assert got[1].name.Val == "A" and got[1].groups.name[0].Zid == 5 and got[1].groups.name[0].Val == "B"
    assert got[1].realname is None and got[2].realname.Val == "Real\nName" and got[2].groups is None
    with pytest.raises(BadRecordBudgetExceeded):
        load_json_documents(spark, path, schema, "artist_docs", str(scratch / "json-over"), max_bad=2)
    assert published_folders(spark, str(scratch / "json-over")) == {}


def test_positional_inference(spark, scratch):
    # Made-up dump lines: column 1 holds one \N, column 2 is empty in one line, column 3 has a word.
    text = "1\t10\t\tx\n2\t\\N\t-4\t7\n"
    lines = spark.read.text(_write(scratch, "infer", text))
    got = sorted((r.position, r.column_name) for r in infer_positional_schema(lines, "t").collect())
    assert got == [(0, "int64_field_0"), (1, "string_field_1"), (2, "int64_field_2"), (3, "string_field_3")]


def test_xml_round_trip(spark, scratch):
    docs = spark.createDataFrame(
        [(1, ("A",), None, None, None, None, None, ([("B", 5), ("C", 6)],), ([("u1",)],)),
         (2, ("D",), ("Real",), None, ("Correct",), ([("Dee",)],), ([("Alias", 9)],), ([("E", 7)],), None)],
        ARTIST_DOC_DDL)
    path = str(scratch / f"xml-{uuid.uuid4().hex[:6]}")
    write_xml_documents(docs, path, "artist", "artists")
    back = read_xml_documents(spark, path, "artist", StructType.fromDDL(ARTIST_DOC_DDL))
    assert sorted(map(str, back.collect())) == sorted(map(str, docs.collect()))


def test_scan_and_create_once(spark, scratch):
    from sonicat.sources.tables import scan_table, write_new_table, write_table

    path = str(scratch / f"table-{uuid.uuid4().hex[:6]}")
    df = spark.range(5).withColumnRenamed("id", "k")
    write_new_table(df, path)
    with pytest.raises(Exception):
        write_new_table(df, path)
    write_table(spark.range(2).withColumnRenamed("id", "k"), path)
    assert scan_table(spark, path).count() == 2
    spark.read.parquet(path).createOrReplaceTempView("scan_me")
    assert scan_table(spark, "SELECT k FROM scan_me WHERE k > 0").count() == 1


def test_text_beside_a_json_object_makes_a_line_bad(spark):
    rows = [('{"id": 1}', True), (' {"id": 1} ', True), ('{"id": 1} trailing', False), ('{"id": 1},{"id": 2}', False),
            ('{"id": 1', False), ("[1]", False), ("", False), ("{}", True)]
    lines = spark.createDataFrame(rows, "value string, expected boolean")
    schema = StructType([StructField("id", LongType())])
    good = [parse_json_documents(lines.filter(F.col("value") == v), schema).first()["_good"] for v, _ in rows]
    assert good == [g for _, g in rows]
