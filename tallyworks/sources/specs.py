"""Table specs: schemas, primary keys and constraints that Parquet cannot enforce."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a SQL expression applied only when the source omits the column.

    If this varies by row, ``sent_flag`` names a boolean column indicating whether the value was provided.
    """

    name: str
    type: str
    required: bool = False
    default: str = "NULL"
    sent_flag: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``column`` to the column of the same name in the ``parent`` table."""

    column: str
    parent: str


@dataclass(frozen=True)
class Check:
    """A named SQL check constraint on one column. A row violates it only if the condition is false; null passes."""

    name: str
    column: str
    condition: str


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, primary key and constraints.

    ``layout`` is an integer SQL expression that determines the storage layout. If it is unset,
    ``default_layout`` is used.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[Check, ...] = ()
    layout: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def default_layout(self) -> str:
        """SQL expression for the first primary key column, hashed unless it is an int or bigint."""
        key_field = self.fields[self.columns.index(self.key[0])]
        return (
            f"`{key_field.name}`"
            if key_field.type in ("int", "bigint")
            else f"xxhash64(`{key_field.name}`)"
        )

    def with_fields(self, *fields: Field) -> "TableSpec":
        """Return a copy of this spec with ``fields`` appended."""
        return replace(self, fields=(*self.fields, *fields))
