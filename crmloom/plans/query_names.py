"""Name resolution for the objects, fields and parent relationships used in query text."""

from collections.abc import Sequence
from dataclasses import dataclass

from crmloom.sources.schemas import SCHEMAS, id_column, get_parent_relationships
from crmloom.sources.service import SERVICE_FIELD_NAMES, SERVICE_OBJECT_NAMES


class QueryError(ValueError):
    """The query text is invalid, or references an object or path that does not exist."""


@dataclass(frozen=True)
class ParentPath:
    """A relationship path from an object to a parent field or an entire parent record."""

    # The path segments, using query names and stored names respectively.
    parts: tuple[str, ...]
    stored: tuple[str, ...]
    # The table of each parent along the path.
    tables: tuple[str, ...]

    @property
    def name(self) -> str:
        """The name of the column that holds the path's value."""
        return ".".join(self.parts)

    @property
    def is_parent(self) -> bool:
        """Whether the path ends at a parent record rather than a field."""
        return len(self.parts) == len(self.tables)


class NameResolver:
    """Resolves query names case-insensitively, using either stored names or the service's names."""

    def __init__(self, service_names: bool) -> None:
        self._objects = (
            SERVICE_OBJECT_NAMES if service_names else {name: name for name in SCHEMAS}
        )
        self._fields = SERVICE_FIELD_NAMES if service_names else {}

    def of_table(self, table: str) -> str:
        """Return the query name of a stored table."""
        return self._objects[table]

    def of_field(self, table: str, name: str) -> str:
        """Return the query name of a stored column or relationship."""
        return self._fields.get(table, {}).get(name, name)

    def own_fields(self, table: str) -> dict[str, str]:
        """Map each of a table's columns to its query name."""
        return {column: self.of_field(table, column) for column in SCHEMAS[table].names}

    def table(self, name: str) -> str | None:
        """Return the stored table for an object name, or ``None`` if it is unknown."""
        return {
            object_name.lower(): table for table, object_name in self._objects.items()
        }.get(name.lower())

    def path(self, table: str, parts: Sequence[str]) -> ParentPath | None:
        """Resolve ``parts`` to a path, or ``None`` if they do not start at a parent of ``table``."""
        query_parts, stored_parts, tables = [], [], []
        for part in parts:
            relationships = (
                get_parent_relationships(table)
                if len(tables) == len(stored_parts)
                else {}
            )
            fields = (
                self.own_fields(table) if 0 < len(tables) == len(stored_parts) else {}
            )
            candidates = fields | {
                name: self.of_field(table, name) for name in relationships
            }
            stored_name = next(
                (key for key in candidates if candidates[key].lower() == part.lower()),
                None,
            )
            if stored_name is None and not stored_parts:
                return None
            if stored_name is None:
                available = ", ".join(candidates.values()) or "none"
                raise QueryError(
                    f"{'.'.join(query_parts)} has no field '{part}'; it has: {available}"
                )
            query_parts.append(candidates[stored_name])
            stored_parts.append(stored_name)
            if stored_name in relationships:
                tables.append(table := relationships[stored_name].parent)
        return ParentPath(tuple(query_parts), tuple(stored_parts), tuple(tables))

    def ids_along(self, path: ParentPath) -> list[tuple[str, ...]]:
        """Return the path to the id field of each parent along ``path``."""
        return [
            (*path.parts[:depth], self.of_field(table, id_column(table)))
            for depth, table in enumerate(path.tables, 1)
        ]

    def describe(self) -> str:
        """List the objects and their parent relationships for use in an error message."""
        lines = ["Objects, and the parents that paths can follow:"]
        for table, name in self._objects.items():
            parents = ", ".join(
                self.of_field(table, rel) for rel in get_parent_relationships(table)
            )
            lines.append(f"  {name}: {parents or 'none'}")
        return "\n".join(lines)
