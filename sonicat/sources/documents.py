"""Nested catalogue documents: newline-delimited JSON and the original XML dumps.

JSON field names match without regard to case (``Val`` equals ``val``), which
Spark's JSON reader does not do. Each line is therefore parsed with built-in
functions into a text map at every struct level, the keys are matched
case-insensitively against the declared schema, and leaves are cast to their
declared types. A line that is not a JSON object is bad; over the budget the
load fails and publishes nothing. Without a declared schema, the fields and their
types are merged over all lines first, so a field may turn up in the last one.

XML dumps are read with Spark's XML source: element text lands in ``Val`` and
attributes in ``Z``-prefixed fields, so ``<name id="5">Band</name>`` becomes
``{Val: "Band", Zid: 5}``. A declared schema keeps a single child element an
array and keeps text leaves wrapped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StringType, StructField, StructType, VariantType

from sonicat.sources.delimited import LoadFigures, publish_under_budget

DEFAULT_JSON_BUDGET = 10_000

_TEXT_MAP = "map<string,string>"
_TEXT_ARRAY = "array<string>"


def _field(m: Column, name: str) -> Column:
    """The value under ``name`` in a text map, matching the key without regard to case."""
    target = name.lower()
    return F.try_element_at(F.map_values(F.map_filter(m, lambda k, _v: F.lower(k) == F.lit(target))), F.lit(1))


def parse_json_text(text: Column, dtype: DataType) -> Column:
    """Convert JSON text to ``dtype``; struct fields match keys case-insensitively."""
    if isinstance(dtype, StructType):
        m = F.from_json(text, _TEXT_MAP)
        fields = [parse_json_text(_field(m, f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(m.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        items = F.from_json(text, _TEXT_ARRAY)
        return F.transform(items, lambda x: parse_json_text(x, dtype.elementType))
    if isinstance(dtype, StringType):
        return text
    return text.try_cast(dtype)


def field_names(dtype: DataType) -> set[str]:
    """Every struct field name at any depth of ``dtype``."""
    if isinstance(dtype, StructType):
        names = set()
        for f in dtype.fields:
            names |= {f.name} | field_names(f.dataType)
        return names
    if isinstance(dtype, ArrayType):
        return field_names(dtype.elementType)
    return set()


# A JSON object key: a quoted run of word characters followed by a colon.
_KEY_PATTERN = r'"(\w+)"\s*:'


def parse_json_documents(lines: DataFrame, schema: StructType) -> DataFrame:
    """``lines`` (one ``value`` column) as documents of ``schema`` plus ``_good``.

    Lines whose every key is spelled exactly as in the schema take Spark's
    native JSON parser; the others take the case-insensitive route. Text that
    merely looks like a key inside a string value can only send a line to the
    general route, which gives the same result, so both routes agree.
    """
    value = F.col("value")
    exact = F.array(*[F.lit(n) for n in sorted(field_names(schema))])
    keys = F.regexp_extract_all(value, F.lit(_KEY_PATTERN), 1)
    spelled_exactly = F.size(F.array_except(keys, exact)) == 0
    doc = F.when(spelled_exactly, F.from_json(value, schema)).otherwise(parse_json_text(value, schema))
    # As the only item of a list, an object with text after it is malformed, and two objects are two items.
    alone = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<{_TEXT_MAP}>")
    good = F.coalesce((F.size(alone) == 1) & F.get(alone, 0).isNotNull(), F.lit(False))
    return lines.select("value", doc.alias("_doc"), good.alias("_good"))


def _merged(a: DataType, b: DataType) -> DataType:
    """One type for both: text, unless they are equal, nothing but missing values, or lists or objects to merge."""
    if isinstance(a, StructType) and isinstance(b, StructType):
        return _readable(StructType([*a.fields, *b.fields]))
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(_merged(a.elementType, b.elementType))
    if isinstance(a, NullType) or isinstance(b, NullType):
        return b if isinstance(a, NullType) else a
    return a if a == b else StringType()


def _readable(dtype: DataType) -> DataType:
    """``dtype`` without fields that never hold a value; names that differ in case only are one field."""
    if isinstance(dtype, VariantType):
        return StringType()
    if isinstance(dtype, ArrayType):
        return ArrayType(_readable(dtype.elementType))
    if not isinstance(dtype, StructType):
        return dtype
    fields: dict[str, StructField] = {}
    for field in dtype.fields:
        found = fields.setdefault(field.name.lower(), StructField(field.name, NullType()))
        fields[field.name.lower()] = StructField(found.name, _merged(found.dataType, _readable(field.dataType)))
    kept = [f for f in fields.values() if leaf_fields(f.dataType)]
    return StructType(kept) if kept else NullType()


def leaf_fields(dtype: DataType, path: str = "") -> list[tuple[str, DataType]]:
    """Path and type of every single value in ``dtype``; lists add ``[]`` to their name."""
    if isinstance(dtype, StructType):
        return [leaf for f in dtype.fields for leaf in leaf_fields(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(dtype, ArrayType):
        return leaf_fields(dtype.elementType, f"{path}[]")
    return [] if isinstance(dtype, NullType) else [(path, dtype)]


def infer_document_schema(lines: DataFrame) -> StructType:
    """The schema that fits every JSON object of ``lines`` (one ``value`` column).

    Types are merged per task and then once more, so only schemas travel. Lines
    that are no JSON objects play no part. Fields come in binary order of names.
    """
    objects = lines.filter(F.ltrim("value").startswith("{"))
    merged = objects.agg(F.schema_of_variant_agg(F.try_parse_json("value"))).first()[0]
    found = _readable(StructType.fromDDL(f"document {merged.replace('OBJECT<', 'STRUCT<')}")["document"].dataType)
    return found if isinstance(found, StructType) else StructType()


def _values(value: Column, dtype: DataType, path: list[str]) -> Column:
    """How many values stand at ``path`` (field names, and ``[]`` for a list's elements) below ``value``."""
    if not path:
        return F.when(value.isNotNull(), 1).otherwise(0).cast("long")
    if isinstance(dtype, ArrayType):
        each = F.aggregate(value, F.lit(0).cast("long"), lambda n, x: n + _values(x, dtype.elementType, path[1:]))
        return F.coalesce(each, F.lit(0).cast("long"))
    return _values(value[path[0]], dtype[path[0]].dataType, path[1:])


def field_values(docs: DataFrame, table_name: str) -> DataFrame:
    """table_name, field, type and n_values (all but missing ones) of every single-valued field that has a value."""
    leaves = leaf_fields(docs.schema)
    if not leaves:
        return docs.sparkSession.createDataFrame([], "table_name string, field string, type string, n_values long")
    counts = docs.select(*[_values(F.struct(*docs.columns), docs.schema, path.replace("[]", ".[]").split(".")).alias(f"n{k}")
                           for k, (path, _) in enumerate(leaves)]).agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in range(len(leaves))])
    rows = [F.struct(F.lit(path).alias("field"), F.lit(kind.simpleString()).alias("type"), F.col(f"n{k}").alias("n_values"))
            for k, (path, kind) in enumerate(leaves)]
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*rows))).filter("n_values > 0")


def load_json_documents(spark: SparkSession, path: str, schema: StructType | None, table_name: str, root: str,
                        max_bad: int = DEFAULT_JSON_BUDGET) -> LoadFigures:
    """Load one file of JSON lines and publish it as ``table_name`` under ``root``.

    Without a ``schema`` it is inferred from all lines. Above ``max_bad`` bad
    lines the load fails and nothing is published.
    """
    lines = spark.read.text(path)
    fields = schema or infer_document_schema(lines)
    return publish_under_budget(lines, lambda text: parse_json_documents(text, fields),
                                lambda parsed: parsed.select("_doc.*"), table_name, root, max_bad)


def read_xml_documents(spark: SparkSession, path: str, row_tag: str, schema: StructType) -> DataFrame:
    """Documents of ``schema`` from an XML dump, one per ``row_tag`` element."""
    return (spark.read.format("xml").option("rowTag", row_tag).option("valueTag", "Val")
            .option("attributePrefix", "Z").option("mode", "PERMISSIVE").schema(schema).load(path))


def write_xml_documents(docs: DataFrame, path: str, row_tag: str, root_tag: str) -> None:
    """Write documents in the dump's XML shape (text in elements, ids in attributes)."""
    (docs.write.format("xml").option("rowTag", row_tag).option("rootTag", root_tag).option("valueTag", "Val")
     .option("attributePrefix", "Z").mode("overwrite").save(path))
