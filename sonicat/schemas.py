"""Declared shapes of the two catalogues.

Each flat-catalogue entity is described once, as data: the dump it comes from,
the typed table it becomes, and the kind of every kept column. One generic
cleaner and one generic auditor work from these specs instead of one script per
table.
"""

from __future__ import annotations

from dataclasses import dataclass

INT = "int"
FLAG = "flag"
TEXT = "text"

# The six partial-date columns shared by several entities, in dump order.
DATE_PARTS = ("begin_year", "begin_month", "begin_day", "end_year", "end_month", "end_day")

SENTINEL = "\\N"
FLAGGED_INCORRECT = "Entirely Incorrect"


@dataclass(frozen=True)
class EntitySpec:
    """A flat-catalogue entity: dump name, typed table name and typed columns."""

    dump: str
    table: str
    columns: tuple[tuple[str, str], ...]
    key: str | None

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    def of_kind(self, kind: str) -> list[str]:
        return [name for name, k in self.columns if k == kind]

    @property
    def first(self) -> str:
        return self.columns[0][0]


def _dates() -> tuple[tuple[str, str], ...]:
    return tuple((d, INT) for d in DATE_PARTS)


AREA = EntitySpec(
    "area_dump", "Area",
    (("area_id", INT), ("area_name", TEXT), ("area_type", INT)) + _dates() + (("ended", FLAG),),
    "area_id",
)
ARTIST = EntitySpec(
    "artist_dump", "Artist",
    (("artist_id", INT), ("artist_name", TEXT), ("sort_name", TEXT)) + _dates()
    + (("artist_type", INT), ("area_id", INT), ("gender", INT), ("comment", TEXT), ("ended", FLAG),
       ("begin_area_id", INT), ("end_area_id", INT)),
    "artist_id",
)
EVENT = EntitySpec(
    "event_dump", "Event",
    (("event_id", INT), ("event_name", TEXT)) + _dates()
    + (("start_time", TEXT), ("event_type", INT), ("cancelled", FLAG), ("setlist", TEXT), ("comment", TEXT)),
    "event_id",
)
LABEL = EntitySpec(
    "label_dump", "Label",
    (("label_id", INT), ("label_name", TEXT)) + _dates()
    + (("label_code", INT), ("label_type", INT), ("label_area_id", INT), ("comment", TEXT), ("ended", FLAG)),
    "label_id",
)
PLACE = EntitySpec(
    "place_dump", "Place",
    (("place_id", INT), ("place_name", TEXT), ("place_type", INT), ("address", TEXT), ("area_id", INT),
     ("coordinates", TEXT), ("comment", TEXT)) + _dates() + (("ended", FLAG),),
    "place_id",
)
RECORDING = EntitySpec(
    "recording_dump", "Recording",
    (("rec_id", INT), ("rec_name", TEXT), ("artist_id", INT), ("length", INT), ("comment", TEXT)),
    None,
)
RELEASE = EntitySpec(
    "release_dump", "Release",
    (("rel_id", INT), ("rel_name", TEXT), ("artist_id", INT), ("rel_group", INT), ("status", INT),
     ("packaging", INT), ("language", INT), ("script", INT), ("barcode", TEXT), ("comment", TEXT),
     ("quality", INT)),
    "rel_id",
)
RELEASE_GROUP = EntitySpec(
    "release_group_dump", "Release_Group",
    (("rel_gr_id", INT), ("rel_gr_name", TEXT), ("artist_id", INT), ("rel_gr_type", INT), ("comment", TEXT)),
    "rel_gr_id",
)
URL = EntitySpec("url_dump", "URL", (("url_id", INT), ("link", TEXT)), "url_id")

# Works are a job of their own: no other table refers to them.
WORK = EntitySpec("work_dump", "Work", (("work_id", INT), ("work_name", TEXT), ("work_type", INT), ("comment", TEXT)),
                  "work_id")

ENTITIES: tuple[EntitySpec, ...] = (AREA, ARTIST, EVENT, LABEL, PLACE, RECORDING, RELEASE, RELEASE_GROUP, URL)
ENTITY_BY_DUMP = {spec.dump: spec for spec in ENTITIES}

# Column order of every raw dump, as delivered (first column is the id).
DUMP_COLUMNS: dict[str, tuple[str, ...]] = {
    "area_dump": ("area_id", "gid", "area_name", "area_type", "edits_pending", "last_updated") + DATE_PARTS
    + ("ended",),
    "artist_dump": ("artist_id", "gid", "artist_name", "sort_name") + DATE_PARTS
    + ("artist_type", "area_id", "gender", "comment", "edits_pending", "last_updated", "ended",
       "begin_area_id", "end_area_id"),
    "label_dump": ("label_id", "gid", "label_name") + DATE_PARTS
    + ("label_code", "label_type", "label_area_id", "comment", "edits_pending", "last_updated", "ended"),
    "place_dump": ("place_id", "gid", "place_name", "place_type", "address", "area_id", "coordinates", "comment",
                   "edits_pending", "last_updated") + DATE_PARTS + ("ended",),
    "recording_dump": ("rec_id", "gid", "rec_name", "artist_id", "length", "comment", "edits_pending",
                       "last_updated", "video"),
    "release_dump": ("rel_id", "gid", "rel_name", "artist_id", "rel_group", "status", "packaging", "language",
                     "script", "barcode", "comment", "edits_pending", "quality", "last_updated"),
    "release_group_dump": ("rel_gr_id", "gid", "rel_gr_name", "artist_id", "rel_gr_type", "comment",
                           "edits_pending", "last_updated"),
    "event_dump": ("event_id", "gid", "event_name") + DATE_PARTS
    + ("start_time", "event_type", "cancelled", "setlist", "comment", "edits_pending", "last_updated", "ended"),
    "url_dump": ("url_id", "gid", "link", "edits_pending", "last_updated"),
}
DUMPS: tuple[str, ...] = tuple(DUMP_COLUMNS)

CODE_DUMP = "code_dump"
CODE_COLUMNS = ("code_table", "code_id", "code_name", "code_short", "comment")

# The lookup kinds held by the code dump, each named by its code_table value.
LOOKUP_TABLES = ("area_type", "artist_type", "event_type", "gender", "label_type", "place_type",
                 "release_group_type", "release_status", "script", "language")

LANGUAGE_COLUMNS = (("language_id", INT), ("language_name", TEXT), ("lang_name_short", TEXT))

ARTIST_DOCS = "artist_docs"
LABEL_DOCS = "label_docs"
DOC_TABLES = (ARTIST_DOCS, LABEL_DOCS)

# Every input table of the two catalogues, in a fixed reporting order.
INPUT_TABLES: tuple[str, ...] = DUMPS + (CODE_DUMP,) + DOC_TABLES

_TEXT = "struct<Val: string>"
_REF = "struct<Val: string, Zid: bigint>"

# Nested document schemas, as converted from the XML dumps: a text leaf is
# wrapped in {Val}, a reference in {Val, Zid}.
ARTIST_DOC_DDL = (
    f"id bigint, name {_TEXT}, realname {_TEXT}, profile {_TEXT}, data_quality {_TEXT}, "
    f"namevariations struct<name: array<{_TEXT}>>, aliases struct<name: array<{_REF}>>, "
    f"groups struct<name: array<{_REF}>>, urls struct<url: array<{_TEXT}>>"
)
LABEL_DOC_DDL = (
    f"id bigint, name {_TEXT}, contactinfo {_TEXT}, profile {_TEXT}, data_quality {_TEXT}, "
    f"parentLabel {_REF}, sublabels struct<label: array<{_REF}>>, urls struct<url: array<{_TEXT}>>"
)
DOC_DDL = {ARTIST_DOCS: ARTIST_DOC_DDL, LABEL_DOCS: LABEL_DOC_DDL}


@dataclass(frozen=True)
class ForeignKey:
    """A child column that should name a row of a parent table."""

    child: str
    child_column: str
    parent: str
    parent_column: str
    lookup: str | None = None  # code_table name when the parent is a lookup kind

    @property
    def child_label(self) -> str:
        return f"{self.child}.{self.child_column}"

    @property
    def parent_label(self) -> str:
        if self.lookup:
            return f"{CODE_DUMP}.{self.lookup}"
        return f"{self.parent}.{self.parent_column}"


# Declared relationships of the flat catalogue (child dump column -> parent).
FLAT_FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("recording_dump", "artist_id", "artist_dump", "artist_id"),
    ForeignKey("release_dump", "artist_id", "artist_dump", "artist_id"),
    ForeignKey("release_group_dump", "artist_id", "artist_dump", "artist_id"),
    ForeignKey("release_dump", "rel_group", "release_group_dump", "rel_gr_id"),
    ForeignKey("place_dump", "area_id", "area_dump", "area_id"),
    ForeignKey("artist_dump", "area_id", "area_dump", "area_id"),
    ForeignKey("label_dump", "label_area_id", "area_dump", "area_id"),
    ForeignKey("area_dump", "area_type", CODE_DUMP, "code_id", lookup="area_type"),
)


@dataclass(frozen=True)
class LookupUse:
    """A lookup kind of the code dump and one child column that refers to it."""

    lookup: str
    child: str
    child_column: str

    @property
    def child_label(self) -> str:
        return f"{self.child}.{self.child_column}"


LOOKUP_USES: tuple[LookupUse, ...] = (
    LookupUse("area_type", "area_dump", "area_type"),
    LookupUse("language", "release_dump", "language"),
    LookupUse("release_status", "release_dump", "status"),
    LookupUse("label_type", "label_dump", "label_type"),
    LookupUse("place_type", "place_dump", "place_type"),
    LookupUse("release_group_type", "release_group_dump", "rel_gr_type"),
    LookupUse("event_type", "event_dump", "event_type"),
    LookupUse("artist_type", "artist_dump", "artist_type"),
    LookupUse("gender", "artist_dump", "gender"),
)

