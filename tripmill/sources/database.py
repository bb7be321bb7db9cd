"""JDBC access to the dashboard's relational database."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import ConfigurationError

SETTING_PREFIX = "spark.tripmill.jdbc."
PASSWORD_ENV_VAR = "TRIPMILL_JDBC_PASSWORD"


class Connection:
    """A JDBC connection wrapper for control statements. Not used for bulk data transfer."""

    def __init__(self, connection: JavaObject):
        self._connection = connection

    def _prepare(self, sql: str, params: tuple[str, ...]) -> closing[JavaObject]:
        statement = self._connection.prepareStatement(sql)
        for index, value in enumerate(params, start=1):
            statement.setString(index, value)
        return closing(statement)

    def execute(self, sql: str, *params: str) -> None:
        """Execute a statement, binding ``params`` to its ``?`` placeholders."""
        with self._prepare(sql, params) as statement:
            statement.execute()

    def count(self, sql: str, *params: str) -> int:
        """Execute a scalar query and return its integer result."""
        with self._prepare(sql, params) as statement:
            result_set = statement.executeQuery()
            result_set.next()
            return result_set.getLong(1)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the connection's current schema."""
        metadata = self._connection.getMetaData()
        identifier = (
            name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
        )
        with closing(
            metadata.getTables(None, self._connection.getSchema(), identifier, None)
        ) as tables:
            return tables.next()


@dataclass(frozen=True)
class Database:
    """A JDBC table, with a limit on the number of concurrent connections Spark may open."""

    spark: SparkSession
    url: str = field(repr=False)
    table: str = "aggregated_zones"
    connections: int = 8
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.table):
            raise ConfigurationError(f"{self.table!r} is not a plain table name")

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by ``spark.tripmill.jdbc.url``, or None if it is unset.

        ``table`` and ``connections`` use the same config prefix. Any other key under it, such as
        ``user``, is passed as a connection property. The password falls back to the environment
        variable named by `PASSWORD_ENV_VAR`.
        """
        settings = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if "url" not in settings:
            return None
        if PASSWORD_ENV_VAR in os.environ:
            settings.setdefault("password", os.environ[PASSWORD_ENV_VAR])
        url = settings.pop("url")
        table = settings.pop("table", cls.table)
        max_connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, table, max_connections, settings)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database for trial runs. In-process, so local mode only."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ConfigurationError(
                f"set {SETTING_PREFIX}url to a database that executors reach"
            )
        return cls(spark, f"jdbc:derby:memory:trial_{uuid.uuid4().hex};create=true")

    @contextmanager
    def transaction(self) -> Iterator[Connection]:
        """Open a transaction that commits on success and rolls back on any exception."""
        jvm = self.spark._jvm
        # Use Spark's connection factory so that JDBC drivers added with --jars are found too.
        settings = {**self.properties, "url": self.url, "dbtable": self.table}
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(settings)
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield Connection(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def append(self, df: DataFrame, table: str) -> None:
        """Append a DataFrame to the table using batched inserts from the executors."""
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table, "append", self.properties)

    def select(self, query: str, predicates: list[str]) -> DataFrame:
        """Read a query in parallel, one JDBC partition per predicate. Predicates must be disjoint."""
        df = self.spark.read.jdbc(
            self.url,
            f"({query}) selected",
            predicates=predicates,
            properties=self.properties,
        )
        return df.coalesce(self.connections)
