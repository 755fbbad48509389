"""Table schemas and constraints, from which readers, validation and database DDL are derived."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, `parent` is the referenced table."""

    name: str
    type: str
    required: bool = False
    non_blank: bool = False
    max_length: int | None = None
    not_future: bool = False
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """A table schema.

    The first column is the primary key of a stored table, or identifies an incoming row's origin.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _id_field(name: str, parent: Table | None = None) -> Field:
    return Field(name, "BIGINT", required=True, parent=parent)


def _label_field(name: str, max_length: int | None, required: bool = True) -> Field:
    return Field(
        name, "STRING", required=required, non_blank=True, max_length=max_length
    )


def _build_kinds_table(fact_name: str) -> Table:
    value_field = Field(f"{fact_name}_value", "INT", required=True)
    fields = (
        _id_field(f"{fact_name}_id"),
        value_field,
        _label_field("description", 15),
    )
    return Table(
        f"{fact_name}_kinds", fields, unique=((value_field.name,), ("description",))
    )


FLOORS = Table(
    "floors",
    (_id_field("floor_id"), _label_field("floor_name", 10)),
    unique=(("floor_name",),),
)
DEPARTMENTS = Table(
    "departments",
    (_id_field("department_id"), _label_field("department_name", 30)),
    unique=(("department_name",),),
)
RATING_KINDS = _build_kinds_table("rating")
REQUEST_KINDS = _build_kinds_table("request")
EXHIBITIONS = Table(
    "exhibitions",
    (
        _id_field("exhibition_id"),
        _label_field("exhibition_name", 50),
        _id_field("floor_id", FLOORS),
        Field("department_id", "BIGINT", parent=DEPARTMENTS),
        Field("exhibition_start_date", "DATE", required=True, not_future=True),
        _label_field("description", None, required=False),
        _label_field("public_id", 10),
    ),
    unique=(("public_id",),),
)
EXHIBITION_INTAKE = Table(
    "exhibition_intake",
    (
        Field("entry_no", "BIGINT"),
        _id_field("exhibition_id"),
        _label_field("exhibition_name", 50),
        _label_field("floor_name", 10),
        _label_field("department_name", 30, required=False),
        Field("exhibition_start_date", "DATE", required=True, not_future=True),
        _label_field("description", None, required=False),
        _label_field("public_id", 10),
    ),
)
KIOSK_MESSAGES = Table(
    "kiosk_messages",
    (
        Field("message_id", "BIGINT"),
        Field("kiosk_key", "STRING"),
        Field("received_at", "TIMESTAMP"),
        Field("payload", "BINARY"),
        Field("broker_error", "STRING"),
    ),
)
BUTTON_PRESSES = Table(
    "button_presses",
    (
        Field("batch_id", "BIGINT"),
        Field("at_text", "STRING"),
        Field("site", "BIGINT"),
        Field("val", "INT"),
        Field("request_type", "INT"),
    ),
)


@dataclass(frozen=True)
class Fact:
    """A press type with its button lookup table, fact table and staging table."""

    name: str
    kinds: Table
    stored: Table
    staging: Table

    @property
    def kind_column(self) -> str:
        return self.kinds.id_column

    @property
    def value_column(self) -> str:
        return self.kinds.columns[1]

    @property
    def natural_key(self) -> tuple[str, ...]:
        return self.stored.unique[0]


def _build_fact(name: str, kinds: Table) -> Fact:
    press_fields = (
        Field("time_at", "TIMESTAMP", not_future=True),
        _id_field("exhibition_id", EXHIBITIONS),
        _id_field(kinds.id_column, kinds),
    )
    natural_key = tuple(field.name for field in press_fields)
    fact_table = Table(
        f"exhibition_{name}s",
        (_id_field(f"exhibition_{name}_id"), *press_fields),
        (natural_key,),
    )
    staging_table = Table(
        f"{name}_staging", (Field("batch_id", "BIGINT"), *press_fields)
    )
    return Fact(name, kinds, fact_table, staging_table)


RATING = _build_fact("rating", RATING_KINDS)
REQUEST = _build_fact("request", REQUEST_KINDS)
FACTS = (RATING, REQUEST)

# Composite key of a press in a DataFrame that combines ratings and requests.
PRESS_KEY = ("fact", "time_at", "exhibition_id", "kind_id")

# Listed in foreign key dependency order, parent tables first.
LOOKUP_TABLES = (FLOORS, DEPARTMENTS, RATING_KINDS, REQUEST_KINDS)
DIMENSION_TABLES = (*LOOKUP_TABLES, EXHIBITIONS)
FACT_TABLES = (RATING.stored, REQUEST.stored)
STORED_TABLES = DIMENSION_TABLES + FACT_TABLES
INCOMING_TABLES = (
    KIOSK_MESSAGES,
    BUTTON_PRESSES,
    EXHIBITION_INTAKE,
    RATING.staging,
    REQUEST.staging,
)


def get_table(name: str) -> Table:
    """Look up a declared table by name, so raw input is never used in a path or query."""
    for table in STORED_TABLES + INCOMING_TABLES:
        if table.name == name:
            return table
    raise ValueError(f"unknown table {name!r}")
