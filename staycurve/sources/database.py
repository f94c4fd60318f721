"""JDBC reader for the operational database."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from staycurve.schemas import SOURCE_SCHEMAS

URL_ENV_VAR = "STAYCURVE_DB_URL"
USER_ENV_VAR = "STAYCURVE_DB_USER"
PASSWORD_ENV_VAR = "STAYCURVE_DB_PASSWORD"
TABLES_ENV_VAR = "STAYCURVE_DB_TABLES"

# Default limit on the number of connections per read.
MAX_CONNECTIONS = 16


class DatabaseError(RuntimeError):
    """The database is not configured, cannot be reached, or rejected a statement."""


@dataclass(frozen=True, repr=False)
class Database:
    """Connection settings. Spark opens one connection per task and closes it even on failure."""

    url: str
    user: str | None = None
    password: str | None = None
    table_names: Mapping[str, str] = field(default_factory=dict)
    """Mapping from source table names to database table names, where they differ."""

    @classmethod
    def from_environment(
        cls, url: str | None = None, table_names: str | None = None
    ) -> Database:
        """Load credentials and any omitted settings from environment variables.

        Table name overrides use the format ``restaurant_users=users,table_sessions=pos.tabs``.
        """
        url = url or os.environ.get(URL_ENV_VAR)
        if not url:
            raise DatabaseError(f"Set {URL_ENV_VAR} to the database's JDBC URL.")
        pairs = (
            (table_names or os.environ.get(TABLES_ENV_VAR, ""))
            .replace(",", " ")
            .split()
        )
        overrides = dict(pair.partition("=")[::2] for pair in pairs)
        if not (overrides.keys() <= SOURCE_SCHEMAS.keys() and all(overrides.values())):
            raise DatabaseError(
                f"Name each table as source=name, for sources of {list(SOURCE_SCHEMAS)}."
            )
        return cls(
            url,
            os.environ.get(USER_ENV_VAR),
            os.environ.get(PASSWORD_ENV_VAR),
            overrides,
        )

    @property
    def options(self) -> dict[str, str]:
        """The connection settings as Spark JDBC options."""
        settings = {"url": self.url, "user": self.user, "password": self.password}
        return {name: value for name, value in settings.items() if value is not None}

    def query(
        self,
        spark: SparkSession,
        statement: str,
        split_by: str | None = None,
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Push a SQL query down to the database and return its result.

        If set, ``split_by`` is an integer result column used to partition the read by range. Tasks
        do not share a transaction, so read from a replica or while there are no concurrent writes.
        """
        subquery = f"({statement.strip().rstrip(';')}\n) statement_result"
        reader = spark.read.format("jdbc").options(
            **self.options, dbtable=subquery, preferTimestampNTZ=True, fetchsize=10_000
        )
        with self.reporting_errors():
            if split_by is not None:
                bounds = f"SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {subquery}"
                lower_bound, upper_bound = self.query(spark, bounds).first()
                n_cores = spark.sparkContext.defaultParallelism
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower_bound or 0,
                    upperBound=upper_bound or 0,
                    numPartitions=n_partitions or min(n_cores, MAX_CONNECTIONS),
                )
            return reader.load()

    def table(
        self, spark: SparkSession, name: str, after: int | None = None
    ) -> DataFrame:
        """Read a source table with its declared schema.

        If ``after`` is set, read only rows whose first column exceeds it.
        """
        columns = SOURCE_SCHEMAS[name]
        key = next(iter(SOURCE_SCHEMAS[name]))
        statement = (
            f"SELECT {', '.join(columns)} FROM {self.table_names.get(name, name)}"
        )
        if after is not None:
            statement += f" WHERE {key} > {after:d}"
        df = self.query(spark, statement, split_by=key)
        return df.select(
            [df[col].cast(dtype).alias(col) for col, dtype in columns.items()]
        )

    def value_or_zero(self, spark: SparkSession, statement: str) -> object:
        """Return the first value of a query result, or 0 if it is missing or null."""
        with self.reporting_errors():
            row = self.query(spark, statement).first()
        return 0 if row is None or row[0] is None else row[0]

    @contextmanager
    def reporting_errors(self) -> Iterator[None]:
        """Re-raise read failures as :class:`DatabaseError` with the URL and password redacted."""
        try:
            yield
        except (Py4JJavaError, PySparkException) as error:
            message = str(getattr(error, "java_exception", error))
            for secret in filter(None, (self.url, self.password)):
                message = message.replace(secret, "***")
            raise DatabaseError(f"The database read failed: {message}") from None
