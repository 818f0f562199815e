"""Parallel JDBC reads and writes for SQL database tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stocktide.session import is_local, new_folder

SETTINGS_PREFIX = "spark.stocktide.jdbc."
RELOAD_ATTEMPTS = 3

# Disable predicate pushdown: many databases ignore case or padding when comparing strings, so the
# firm status "Cancel" would match "cancel".
_DEFAULT_OPTIONS = {
    "batchsize": "5000",
    "fetchsize": "5000",
    "pushDownPredicate": "false",
}


@dataclass(frozen=True)
class Database:
    """A SQL database and its JDBC connection settings.

    ``options`` are passed through to Spark's JDBC source (user, password, fetch size, etc.) and are
    excluded from ``repr``. ``connections`` limits how many tasks access the database concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """The database named by the session's ``spark.stocktide.jdbc.*`` settings; ``url`` is required."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise LookupError(f"set {SETTINGS_PREFIX}url to a JDBC address")
        url = options.pop("url")
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database for experiments and tests, accessible only within Spark's JVM."""
        if not is_local(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
            )
        folder = new_folder(spark, "database").removeprefix("file:")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}.log")
        return cls(f"jdbc:derby:/{folder.lstrip('/')};create=true")

    def _settings(self, table: str) -> dict[str, str]:
        connection_limit = {"numPartitions": str(self.connections)}
        return {
            **_DEFAULT_OPTIONS,
            **connection_limit,
            **self.options,
            "url": self.url,
            "dbtable": table,
        }

    def read(
        self, spark: SparkSession, table: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a table or view, fetching only the columns that the job uses.

        Pass a numeric or date ``partition_column`` to read one range of its values per connection.
        """
        reader = spark.read.format("jdbc").options(**self._settings(table))
        if partition_column:
            column = self._quoted(spark, partition_column)
            low, high = self.query(
                spark,
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}",
            ).first()
            if low is not None:
                reader = reader.options(
                    partitionColumn=partition_column,
                    lowerBound=str(low),
                    upperBound=str(high),
                )
        return reader.load()

    def query(
        self, spark: SparkSession, statement: str, partition_column: str | None = None
    ) -> DataFrame:
        """Push a ``SELECT`` down to the database and return its result."""
        return self.read(spark, f"({statement}) selected", partition_column)

    def insert(self, df: DataFrame, table: str) -> None:
        """Append rows by column name, creating the table if needed. Task retries can insert duplicates."""
        df.write.format("jdbc").options(**self._settings(table)).mode("append").save()

    def reload(self, df: DataFrame, table: str) -> int:
        """Create or truncate the table, preserving any existing definition, then insert ``df`` by column name.

        Each task commits independently, so readers can see a partial load. Losing an executor just
        after it commits produces duplicate rows; a row count check detects this and the load is
        retried. Returns the number of rows in the table.
        """
        expected_count = df.count()
        for _ in range(RELOAD_ATTEMPTS):
            # Check schema compatibility with an empty insert before truncating the table.
            self.insert(df.limit(0), table)
            df.write.format("jdbc").options(
                **self._settings(table), truncate="true"
            ).mode("overwrite").save()
            actual_count = self.query(
                df.sparkSession, f"SELECT COUNT(*) AS row_total FROM {table}"
            ).first()[0]
            if actual_count == expected_count:
                return expected_count
        raise RuntimeError(
            f"table {table} holds {actual_count} rows after loading {expected_count}"
        )

    def reload_together(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> None:
        """Atomically replace the rows of several tables in one database transaction.

        Tasks load a ``<table>_incoming`` staging table for each. Only the final in-database copy is serial.
        """
        statements = []
        for table, df in tables.items():
            self.insert(df.limit(0), table)
            self.reload(df, f"{table}_incoming")
            table_columns = {
                name.lower(): name for name in self.read(spark, table).columns
            }
            target_columns = ", ".join(
                self._quoted(spark, table_columns[name.lower()]) for name in df.columns
            )
            source_columns = ", ".join(self._quoted(spark, name) for name in df.columns)
            statements.append(f"DELETE FROM {table}")
            statements.append(
                f"INSERT INTO {table} ({target_columns}) SELECT {source_columns} FROM {table}_incoming"
            )
        self._execute_together(spark, statements)

    def _execute_together(self, spark: SparkSession, statements: Sequence[str]) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)
