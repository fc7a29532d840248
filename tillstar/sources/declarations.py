"""PostgreSQL DDL for the star schema's constraints, indexes, defaults and id sequences."""

from typing import NamedTuple

from tillstar.schema import FACT_SALES, FOREIGN_KEYS, STAR_TABLES, StarTable

_DDL_TEMPLATES = {
    "primary_key": 'ALTER TABLE {table} ADD PRIMARY KEY ("{column}")',
    "sequence": 'ALTER TABLE {table} ALTER COLUMN "{column}" ADD GENERATED BY DEFAULT AS IDENTITY',
    "unique": 'ALTER TABLE {table} ADD UNIQUE ("{column}")',
    "not_null": 'ALTER TABLE {table} ALTER COLUMN "{column}" SET NOT NULL',
    "default": 'ALTER TABLE {table} ALTER COLUMN "{column}" SET DEFAULT CURRENT_TIMESTAMP',
    "foreign_key": 'ALTER TABLE {table} ADD FOREIGN KEY ("{column}") REFERENCES {parent}',
    "index": 'CREATE INDEX {table}_{column} ON {table} ("{column}")',
}


class Declaration(NamedTuple):
    table: StarTable
    column: str
    kind: str
    parent: StarTable | None = None

    @property
    def statement(self) -> str:
        parent = self.parent and f'{self.parent.name} ("{self.parent.id}")'
        template_args = {
            "table": self.table.name,
            "column": self.column,
            "parent": parent,
        }
        return _DDL_TEMPLATES[self.kind].format(**template_args)


def get_declarations(table: StarTable) -> list[Declaration]:
    """Return a table's declarations in execution order. Parent tables must be declared first."""
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.child is table]
    return [
        Declaration(table, table.id, "primary_key"),
        Declaration(table, table.id, "sequence"),
        Declaration(table, table.key, "unique"),
        Declaration(table, table.key, "not_null"),
        Declaration(table, "created_at", "default"),
        *(
            Declaration(table, fk.column, "foreign_key", fk.parent)
            for fk in foreign_keys
        ),
        *(
            Declaration(table, fk.column, "index")
            for fk in foreign_keys
            if table is FACT_SALES
        ),
    ]


DECLARATIONS = [
    declaration for table in STAR_TABLES for declaration in get_declarations(table)
]


def take_ids(table: str, column: str, last_id: int, count: int = 0) -> str:
    """Build a query that advances a column's sequence past ``last_id``, then by ``count``.

    The query returns the id preceding the reserved range, or null if the column has no sequence.
    It never moves a sequence backwards.
    """
    sequence = f"pg_get_serial_sequence('{table}', '{column}')"
    first_id = f"GREATEST(nextval({sequence}), {last_id + 1})"
    return f"SELECT setval({sequence}, {first_id} + {count}, false) - {count + 1}"
