"""SQL dialects that build the statements for loading a relational database."""

from collections.abc import Iterable, Sequence

from pyspark.sql.types import StringType, StructField, StructType

from tillstar.sources.declarations import Declaration, take_ids


class Dialect:
    """Standard SQL, as supported by PostgreSQL 15 and later."""

    longest_key: int | None = None

    def creation(
        self, table: str, schema: StructType, unique: Sequence[str] = ()
    ) -> list[str]:
        """Build the DDL for a table whose ``unique`` columns are NOT NULL and indexed."""
        column_defs = (
            (
                f'"{column.name}" {self._key_type(column)} NOT NULL'
                if column.name in unique
                else f'"{column.name}" {self._type(column)}'
            )
            for column in schema
        )
        index_statements = (
            f'CREATE {self._index(schema[column])} {table}_{column} ON {table} ("{column}")'
            for column in unique
        )
        return [f"CREATE TABLE {table} ({', '.join(column_defs)})", *index_statements]

    def declaring(self, declarations: Iterable[Declaration]) -> list[str]:
        """Build the DDL for declarations not already covered by ``creation``."""
        return [
            decl.statement
            for decl in declarations
            if decl.kind not in ("unique", "not_null")
        ]

    def reservation(
        self, table: str, column: str, last_id: int, count: int
    ) -> list[str]:
        """Build statements to reserve sequence ids; the last returns the id preceding them."""
        # The lock prevents other writers from allocating an id while the sequence is advanced.
        lock = f"LOCK TABLE {table} IN SHARE ROW EXCLUSIVE MODE"
        return [lock, take_ids(table, column, last_id, count)]

    def lookup(
        self, table: str, staging: str, key: StructType, columns: Sequence[str]
    ) -> str:
        """Build a query for the ``key`` and ``columns`` of rows whose key is in ``staging``."""
        select_list = _format_column_list([*key.fieldNames(), *columns], "kept.")
        return f"SELECT {select_list} FROM {staging} staged JOIN {table} kept ON {self._same(key)}"

    def insertion(self, table: str, staging: str, columns: Sequence[str]) -> list[str]:
        return [
            f"INSERT INTO {table} ({_format_column_list(columns)}) SELECT {_format_column_list(columns)} FROM {staging}"
        ]

    def upsert(
        self,
        table: str,
        staging: str,
        columns: Sequence[str],
        key: StructType,
        updated: Sequence[str],
    ) -> list[str]:
        """Build a MERGE that inserts new rows and sets ``updated`` columns on a ``key`` match."""
        assignments = ", ".join(f'"{column}" = staged."{column}"' for column in updated)
        merge = f"""
            MERGE INTO {table} kept USING {staging} staged ON {self._same(key)}
            WHEN MATCHED THEN UPDATE SET {assignments}
            WHEN NOT MATCHED THEN INSERT ({_format_column_list(columns)}) VALUES ({_format_column_list(columns, "staged.")})
        """
        return [merge]

    def _same(self, key: StructType) -> str:
        return " AND ".join(
            f'kept."{column.name}" = CAST(staged."{column.name}" AS {self._key_type(column)})'
            for column in key
        )

    def _type(self, column: StructField) -> str:
        return (
            "TEXT"
            if _is_text(column)
            else column.dataType.simpleString().removesuffix("_ntz")
        )

    def _key_type(self, column: StructField) -> str:
        return self._type(column)

    def _index(self, column: StructField) -> str:
        return "UNIQUE INDEX"


class DerbyDialect(Dialect):
    """Derby, which ships with Spark. Its only unbounded text type, CLOB, cannot be compared."""

    longest_key = 32_672

    def declaring(self, declarations: Iterable[Declaration]) -> list[str]:
        """Build primary key and default DDL. Foreign keys are omitted as upserts delete rows."""
        return [
            decl.statement
            for decl in declarations
            if decl.kind in ("primary_key", "default")
        ]

    def reservation(
        self, table: str, column: str, last_id: int, count: int
    ) -> list[str]:
        return []

    def upsert(
        self,
        table: str,
        staging: str,
        columns: Sequence[str],
        key: StructType,
        updated: Sequence[str],
    ) -> list[str]:
        """Build a delete-then-insert upsert, since Derby's MERGE fails on some CLOB values."""
        merge = f"MERGE INTO {table} kept USING {staging} staged ON {self._same(key)}"
        return [
            f"{merge} WHEN MATCHED THEN DELETE",
            *self.insertion(table, staging, columns),
        ]

    def _type(self, column: StructField) -> str:
        return "CLOB" if _is_text(column) else super()._type(column)

    def _key_type(self, column: StructField) -> str:
        return (
            f"VARCHAR({self.longest_key})"
            if _is_text(column)
            else super()._key_type(column)
        )

    def _index(self, column: StructField) -> str:
        """Use a non-unique index for text keys, as Derby ignores trailing spaces in comparisons."""
        return "INDEX" if _is_text(column) else super()._index(column)


def get_dialect(url: str) -> Dialect:
    return DerbyDialect() if url.startswith("jdbc:derby:") else Dialect()


def _is_text(column: StructField) -> bool:
    return column.dataType == StringType()


def _format_column_list(columns: Iterable[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{column}"' for column in columns)
