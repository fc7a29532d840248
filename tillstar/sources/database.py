"""A relational database load target, as an alternative to the Parquet warehouse.

Spark still does the processing: it deduplicates a batch to one row per dimension member and event,
assigns surrogate keys, and writes the rows to staging tables in parallel. The database then runs
one set-based statement per table, all in a single transaction that also saves the job state. Each
batch looks up only its own keys, so read volume does not grow with the size of the star schema.

The JDBC driver jar must be on the classpath of every Spark process.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, encode, octet_length, raise_error, when
from pyspark.sql.types import StructType

from tillstar.session import run_concurrently
from tillstar.sources.declarations import Declaration
from tillstar.sources.dialects import get_dialect
from tillstar.sources.files import Location
from tillstar.sources.warehouse import ConcurrentCommitError
from tillstar.sources.workspace import is_local, materialize, scratch_folder

STATE_TABLE = "load_state"

_JDBC_BATCH_SIZE = "5000"
_MAX_STAGING_ATTEMPTS = 3


class Database:
    """A database at a JDBC URL. ``options``, such as ``user``, are passed to Spark's JDBC source.

    Each table is read or written over at most ``max_connections`` connections.
    """

    def __init__(
        self, spark: SparkSession, url: str, max_connections: int = 8, **options: str
    ):
        self.spark = spark
        self.url = url
        self.dialect = get_dialect(url)
        self.max_connections = int(max_connections)
        self.options = options

    def begin(self) -> "DatabaseTransaction":
        return DatabaseTransaction(self)

    def snapshot(self) -> "Database":
        """Return a live view of the tables. Unlike a warehouse snapshot, it sees later commits."""
        return self

    def table_names(self) -> set[str]:
        """Return the lowercase table names in the connection's default schema."""
        with self.connect() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            names = set()
            while result_set.next():
                names.add(result_set.getString("TABLE_NAME").lower())
            return names

    def read(self, name: str) -> DataFrame:
        """Read a table in parallel, partitioned on its first column, which must be numeric."""
        column = self.query(f"SELECT * FROM {name}").columns[0]
        min_value, max_value = self.numbers(
            f'SELECT MIN("{column}"), MAX("{column}") FROM {name}'
        )
        return self.query(
            f"SELECT * FROM {name}",
            partitionColumn=column,
            lowerBound=min_value,
            upperBound=max_value,
            numPartitions=self.max_connections,
        )

    def query(self, sql: str, **options) -> DataFrame:
        """Return a query as a DataFrame, passing extra ``options`` to Spark's JDBC source."""
        reader = self.spark.read.options(
            preferTimestampNTZ=True, fetchsize=_JDBC_BATCH_SIZE
        )
        return reader.options(**options, **self.options).jdbc(
            self.url, f"({sql}) wanted"
        )

    def numbers(self, *statements: str) -> list[int]:
        """Run statements and return the last one's single row as integers, with null as 0."""
        with self.connect() as connection:
            _execute_statements(connection, statements[:-1])
            result = connection.createStatement().executeQuery(statements[-1])
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self.connect() as connection:
            _execute_statements(connection, statements)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name, and drop it on exit."""
        staging_table = f"stage_{uuid4().hex}"
        self.execute(*self.dialect.creation(staging_table, df.schema))
        try:
            self._fill(staging_table, df)
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    @contextmanager
    def connect(self) -> Iterator[JavaObject]:
        """Yield a JDBC connection that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        """Load a staging table and verify its row count, as a retried task can insert twice."""
        expected_count = df.count()
        writer = df.write.options(
            numPartitions=self.max_connections, batchsize=_JDBC_BATCH_SIZE
        )
        for _ in range(_MAX_STAGING_ATTEMPTS):
            writer.jdbc(self.url, staging_table, mode="append", properties=self.options)
            if self.numbers(f"SELECT COUNT(*) FROM {staging_table}") == [
                expected_count
            ]:
                return
            self.execute(f"TRUNCATE TABLE {staging_table}")
        raise RuntimeError(f"could not stage exactly {expected_count} rows")


class _StagedWrite(NamedTuple):
    """Rows to stage, and a function from the staging table name to the SQL that applies them."""

    rows: DataFrame
    statements: Callable[[str], list[str]]


class DatabaseTransaction:
    """Buffers writes like a warehouse ``Transaction`` and applies them on ``commit``."""

    def __init__(self, database: Database):
        self.spark = database.spark
        self._database = database
        self._dialect = database.dialect
        self._existing = database.table_names()
        self._creations: list[str] = []
        self._unique: dict[str, Sequence[str]] = {}
        self._writes: list[_StagedWrite] = []
        self.version, self.state = self._saved_state()

    def __contains__(self, name: str) -> bool:
        return name in self._existing

    def read(self, name: str) -> DataFrame:
        return self._database.read(name)

    def look_up(
        self, name: str, keys: DataFrame, *columns: str, key_count: int = 0
    ) -> DataFrame:
        """Return the key and ``columns`` of the rows matching ``keys``, using an index lookup.

        Unlike the warehouse implementation, this ignores ``key_count``.
        """
        distinct_keys = materialize(self._checked(keys.distinct(), keys.columns))
        with self._database.staged(distinct_keys) as staging_table:
            sql = self._dialect.lookup(name, staging_table, keys.schema, columns)
            return materialize(self._database.query(sql))

    def create(self, name: str, schema: str, unique: Sequence[str] = ()) -> None:
        if name not in self:
            self._existing.add(name)
            self._unique[name] = unique
            self._creations += self._dialect.creation(
                name, StructType.fromDDL(schema), unique
            )

    def declare(self, declarations: Iterable[Declaration]) -> None:
        """Add constraints, defaults and sequences to tables that are being created."""
        self._creations += self._dialect.declaring(declarations)

    def take_ids(self, name: str, column: str, last_id: int, count: int) -> int:
        """Immediately reserve ``count`` ids above ``last_id`` and return the id preceding them.

        Ids come from the column's sequence, if it has one, to avoid collisions with other writers.
        """
        statements = self._dialect.reservation(name, column, last_id, count)
        return (
            max(last_id, *self._database.numbers(*statements))
            if statements
            else last_id
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        df = self._checked(df, self._unique.get(name, ()))
        return self._write(
            df, lambda staging: self._dialect.insertion(name, staging, df.columns)
        )

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], constant: Sequence[str] = ()
    ) -> DataFrame:
        upsert_args = (
            df.columns,
            df.select(*key).schema,
            df.drop(*key, *constant).columns,
        )
        return self._write(
            df, lambda staging: self._dialect.upsert(name, staging, *upsert_args)
        )

    def commit(self) -> None:
        """Load the staging tables, then atomically apply the writes and save the job state."""
        database = self._database
        with ExitStack() as stack:
            tasks = (
                partial(stack.enter_context, database.staged(w.rows))
                for w in self._writes
            )
            staging_tables = run_concurrently(self.spark, *tasks)
            with database.connect() as connection:
                _execute_statements(connection, self._creations)
                self._save_state(connection)
                for write, staging_table in zip(self._writes, staging_tables):
                    _execute_statements(connection, write.statements(staging_table))
        self.version += 1

    def _checked(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Reject string keys that the database would truncate. Length is in UTF-16 code units."""
        max_length = self._dialect.longest_key
        for key in (
            key for key in keys if max_length and dict(df.dtypes)[key] == "string"
        ):
            too_long = octet_length(encode(key, "UTF-16BE")) > 2 * max_length
            error = raise_error(
                f"a {key} is longer than the {max_length} characters of a key"
            )
            df = df.withColumn(key, when(too_long, error).otherwise(col(key)))
        return df

    def _write(
        self, df: DataFrame, build_statements: Callable[[str], list[str]]
    ) -> DataFrame:
        materialized_df = materialize(df)
        self._writes.append(_StagedWrite(materialized_df, build_statements))
        return materialized_df

    def _saved_state(self) -> tuple[int, dict]:
        if STATE_TABLE not in self:
            self.create(STATE_TABLE, "version bigint, state string")
            self._creations.append(f"INSERT INTO {STATE_TABLE} VALUES (0, '{{}}')")
            return 0, {}
        with self._database.connect() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT * FROM {STATE_TABLE}"
            )
            result_set.next()
            return result_set.getLong(1), json.loads(result_set.getString(2))

    def _save_state(self, connection: JavaObject) -> None:
        statement = connection.prepareStatement(
            f'UPDATE {STATE_TABLE} SET "version" = "version" + 1, "state" = ? '
            f'WHERE "version" = {self.version}'
        )
        statement.setString(1, json.dumps(self.state))
        if statement.executeUpdate() != 1:
            raise ConcurrentCommitError(
                f"the database is no longer at version {self.version}"
            )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary Derby database embedded in a local session's JVM, for trial loads.

    It runs in-process and opens no port, so executors on a cluster cannot connect to it.
    """
    if not is_local(spark):
        raise ValueError(
            "on a cluster, give the JDBC URL of a database that all executors reach"
        )
    with scratch_folder(spark, "database") as path:
        folder = Location(spark, path)
        folder.make_folder()
        db_dir = unquote(urlsplit(folder.uri()).path)
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{db_dir}/derby.log"
        )
        try:
            yield Database(spark, f"jdbc:derby:{db_dir}/star;create=true")
        finally:
            # Derby reports a clean shutdown as an exception.
            with suppress(Py4JJavaError):
                Database(spark, f"jdbc:derby:{db_dir}/star;shutdown=true").execute()


def _execute_statements(connection: JavaObject, statements: Sequence[str]) -> None:
    for statement in statements:
        connection.createStatement().executeUpdate(statement)
