"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pipeworks.session import is_local
from pipeworks.storage import make_unique_name

URL_SETTING = "spark.pipeworks.jdbc.url"

MIN_ROWS_PER_READER = 50_000
# The SQLSTATE classes "data exception" and "integrity constraint violation".
_DATA_ERROR_SQLSTATE_CLASSES = ("22", "23")
# Dialects that paginate with LIMIT instead of the SQL-standard FETCH.
_LIMIT_DIALECT_URL_PREFIXES = ("jdbc:mysql", "jdbc:mariadb", "jdbc:sqlite")


class RowsRejectedError(Exception):
    """Raised when the database rejects a write because of invalid data or a constraint violation."""


class Database:
    """A database client with a per-job concurrent connection limit. Passes ``properties`` to Spark's JDBC source."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self.properties = {
            "batchsize": "10000",
            "fetchsize": "10000",
            **(properties or {}),
        }
        self._dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(url)
        self._sql_error = spark._jvm.java.lang.Class.forName("java.sql.SQLException")

    def execute(self, sql: str) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.execute(sql)

    @contextmanager
    def prepared(self, sql: str) -> Iterator[Callable[..., str | None]]:
        """Yield a function that executes ``sql`` as a prepared statement, in one transaction per call.

        The function returns the error message if the database rejects the data, or None on success.
        """
        with self._connection() as connection, closing(
            connection.prepareStatement(sql)
        ) as statement:
            execute = self._returning_its_error(statement)

            def try_execute(*parameters) -> str | None:
                for index, parameter in enumerate(parameters, start=1):
                    statement.setObject(index, parameter)
                error = execute()
                rejection_reason = self._refusal_behind(error)
                if error is not None and rejection_reason is None:
                    stack_trace = getattr(
                        self.spark._jvm, "org.apache.spark.util.Utils"
                    ).exceptionString(error)
                    raise RuntimeError(f"{sql} failed: {stack_trace}")
                return rejection_reason

            yield try_execute

    def quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def create_plain_table(
        self, table: str, schema: StructType | str, key: str
    ) -> None:
        """Create a table using Spark's default JDBC type mapping, with a primary ``key`` as its only constraint."""
        self.spark.createDataFrame([], schema).limit(0).write.jdbc(
            self.url, table, properties=self.properties
        )
        self.execute(f"ALTER TABLE {table} ADD PRIMARY KEY ({self.quoted(key)})")

    def create_table(
        self, table: str, key: str, key_type: str, max_lengths: Mapping[str, int]
    ) -> None:
        """Create a table with a primary key and nullable text columns limited to ``max_lengths`` characters."""
        column_defs = (
            self._text_column(self.quoted(column), max_length)
            for column, max_length in max_lengths.items()
        )
        self.execute(
            f"CREATE TABLE {table} ({self.quoted(key)} {key_type} NOT NULL PRIMARY KEY, {', '.join(column_defs)})"
        )

    def primary_key(self, table: str) -> list[str]:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            schema, _, name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            ).rpartition(".")
            with closing(
                metadata.getPrimaryKeys(None, schema or None, name)
            ) as result_set:
                return [
                    result_set.getString("COLUMN_NAME")
                    for _ in iter(result_set.next, False)
                ]

    def read(self, table: str, key: str | None = None) -> DataFrame:
        """Read a table with its database schema. Given a primary ``key``, read large tables in parallel key ranges."""
        predicates = self._key_ranges(table, self.quoted(key)) if key else None
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )

    def count(self, table: str) -> int:
        return int(self._first_value(f"SELECT COUNT(*) FROM {table}"))

    def append(self, df: DataFrame, table: str, *, atomic: bool = False) -> None:
        """Insert rows. Connections commit independently, so a rejected write may be partly committed unless ``atomic``.

        Each connection writes a disjoint, sorted primary key range to avoid contention on index pages.
        """
        key_columns = self.primary_key(table)
        num_partitions = 1 if atomic else self.connections
        if key_columns and set(key_columns) <= set(df.columns):
            partitioned_df = df.repartitionByRange(
                num_partitions, *key_columns
            ).sortWithinPartitions(*key_columns)
        else:
            partitioned_df = df.repartition(num_partitions)
        try:
            partitioned_df.write.jdbc(self.url, table, "append", self.properties)
        except Py4JJavaError as error:
            rejection_reason = self._refusal_behind(error.java_exception)
            if rejection_reason is None:
                raise
            raise RowsRejectedError(rejection_reason) from None

    def reload(self, df: DataFrame, table: str) -> None:
        """Truncate a table, verify that it is empty and its schema and primary key are unchanged, then insert ``df``.

        If ``df`` is derived from the same table, checkpoint it first to break the lineage.
        """
        definition = self.read(table).schema, self.primary_key(table)
        df = df.select(*definition[0].names)
        self.execute(f"TRUNCATE TABLE {table}")
        if (
            self.count(table)
            or (self.read(table).schema, self.primary_key(table)) != definition
        ):
            raise RuntimeError(f"{table} is not empty or has lost its definition")
        self.append(df, table)

    def _text_column(self, column: str, max_length: int) -> str:
        return f"{column} VARCHAR({max_length})"

    def _key_ranges(self, table: str, key: str) -> list[str] | None:
        """Return predicates for evenly sized key ranges. Boundaries come from the database to match its collation."""
        row_count = self.count(table)
        rows_per_partition = max(
            math.ceil(row_count / self.connections), MIN_ROWS_PER_READER
        )
        offset_clause = f"OFFSET {rows_per_partition} ROWS FETCH FIRST 1 ROW ONLY"
        if self.url.startswith(_LIMIT_DIALECT_URL_PREFIXES):
            offset_clause = f"LIMIT 1 OFFSET {rows_per_partition}"
        predicates, lower_predicate = [], "1 = 1"
        for _ in range((row_count - 1) // rows_per_partition):
            boundary = self._first_value(
                f"SELECT {key} FROM {table} WHERE {lower_predicate} ORDER BY {key} {offset_clause}"
            )
            if boundary is not None:
                predicates.append(
                    f"{lower_predicate} AND {key} < {self._dialect.compileValue(boundary)}"
                )
                lower_predicate = f"{key} >= {self._dialect.compileValue(boundary)}"
        return [*predicates, lower_predicate] if predicates else None

    def _first_value(self, query: str):
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            return result_set.getObject(1) if result_set.next() else None

    def _connection(self) -> closing:
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": "unused"}
        )
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(settings)
        return closing(self._dialect.createConnectionFactory(options).apply(-1))

    def _returning_its_error(self, statement) -> Callable:
        """Return a function that executes a prepared statement and returns its exception, if any.

        The exception is caught in the JVM because raising it in Python takes about 30 ms.
        """
        java = self.spark._jvm.java
        invoke = java.lang.invoke
        load_class = java.lang.Class.forName
        method_type = invoke.MethodType.fromMethodDescriptorString("()I", None)
        statement_class = load_class("java.sql.PreparedStatement")
        update_handle = invoke.MethodHandles.publicLookup().findVirtual(
            statement_class, "executeUpdate", method_type
        )
        runnable = invoke.MethodHandleProxies.asInterfaceInstance(
            load_class("java.lang.Runnable"), update_handle.bindTo(statement)
        )
        run_async = java.util.concurrent.CompletableFuture.runAsync
        identity = java.util.function.Function.identity()
        return lambda: run_async(runnable).exceptionally(identity).join()

    def _refusal_behind(self, error) -> str | None:
        while error is not None:
            if self._sql_error.isInstance(error) and (
                error.getSQLState() or ""
            ).startswith(_DATA_ERROR_SQLSTATE_CLASSES):
                return error.getMessage()
            error = error.getCause()
        return None


class EmbeddedDatabase(Database):
    """An in-process, in-memory Derby database for local mode. It opens no ports and writes no files."""

    def __init__(self, spark: SparkSession):
        if not is_local(spark):
            raise RuntimeError(
                f"Executors cannot reach an embedded database; set {URL_SETTING}"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        super().__init__(spark, f"jdbc:derby:memory:{make_unique_name('pipeworks')}")
        spark._jvm.java.sql.DriverManager.getConnection(
            f"{self.url};create=true"
        ).close()
        self.execute(
            "CREATE FUNCTION code_points(text VARCHAR(32672)) RETURNS INT LANGUAGE JAVA PARAMETER STYLE JAVA "
            "DETERMINISTIC NO SQL RETURNS NULL ON NULL INPUT EXTERNAL NAME 'com.ibm.icu.text.UTF16.countCodePoint'"
        )

    def close(self) -> None:
        """Drop the database to free its memory. Derby signals success by raising an exception with SQLSTATE 08006."""
        try:
            self.spark._jvm.java.sql.DriverManager.getConnection(
                f"{self.url};drop=true"
            )
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != "08006":
                raise

    def _text_column(self, column: str, max_length: int) -> str:
        # Derby's VARCHAR counts UTF-16 code units, truncates excess spaces, and rejects nulls that Spark binds as CLOB.
        varchar_expr = f"CAST({column} AS VARCHAR({2 * max_length + 2}))"
        return f"{column} CLOB CHECK (code_points({varchar_expr}) <= {max_length})"


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database at ``spark.pipeworks.jdbc.url`` or, if unset, an embedded one scoped to the ``with`` block."""
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url)
    else:
        with closing(EmbeddedDatabase(spark)) as database:
            yield database
