"""Declarative table definitions.

A ``TableSpec`` ties together everything the sync needs to know about one keyed
table: its columns (type, length limit, source field, NOT NULL, default), the
columns a key conflict updates, and its foreign keys.  Every operator in the
package is driven by a spec, so the same code serves any keyed table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def parse_type(text: str) -> T.DataType:
    """Turn a type name such as ``decimal(5,2)`` into a Spark data type."""
    if text in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[text]
    if text.startswith("decimal(") and text.endswith(")"):
        precision, scale = (int(x) for x in text[8:-1].split(","))
        return T.DecimalType(precision, scale)
    raise ValueError(f"unknown column type {text!r}")


@dataclass(frozen=True)
class ColumnSpec:
    """One table column and how the source fills it."""

    name: str
    type_name: str
    max_length: int | None = None
    source: str | None = None
    key: bool = False
    required: bool = False
    default: str | None = None  # "false" or "now"; None means NULL

    @property
    def data_type(self) -> T.DataType:
        return parse_type(self.type_name)

    @property
    def mapped(self) -> bool:
        return self.source is not None


@dataclass(frozen=True)
class ForeignKey:
    """``table.column`` refers to ``parent.id``; ``cascade`` deletes the child with its parent."""

    column: str
    parent: str
    cascade: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A keyed table, the source object that feeds it and its constraints."""

    name: str
    object_type: str
    columns: tuple[ColumnSpec, ...]
    update_columns: tuple[str, ...] = ("name", "last_modified_by_id", "last_modified_date")
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    key: str = "id"

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def mapped_columns(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.mapped]

    @property
    def unmapped_columns(self) -> list[ColumnSpec]:
        return [c for c in self.columns if not c.mapped]

    @property
    def source_fields(self) -> list[str]:
        return [c.source for c in self.columns if c.mapped]

    @property
    def required_columns(self) -> list[ColumnSpec]:
        """NOT NULL columns other than the key."""
        return [c for c in self.columns if c.required and not c.key]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def parse_columns(text: str) -> tuple[ColumnSpec, ...]:
    """Parse a column table: ``name type length source rules`` per line, ``-`` for none."""
    cols = []
    for line in text.strip().splitlines():
        name, type_name, length, source, *rules = line.split()
        flags = set(" ".join(rules).replace("-", "").split())
        default = None
        if "default_false" in flags:
            default = "false"
        elif "default_now" in flags:
            default = "now"
        cols.append(
            ColumnSpec(
                name=name,
                type_name=type_name,
                max_length=None if length == "-" else int(length),
                source=None if source == "-" else source,
                key="key" in flags,
                required="required" in flags or "key" in flags,
                default=default,
            )
        )
    return tuple(cols)
