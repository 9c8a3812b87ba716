"""Parallel reads and writes of relational tables over JDBC."""

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from skyledger.session import is_local
from skyledger.settings import require_settings
from skyledger.sources.scratch import checkpoint

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.skyledger.jdbc."
POSTGRES_VARIABLES = ("PGHOST", "PGPORT", "PGDATABASE", "PGUSER", "PGPASSWORD")
EMBEDDED_URL = "jdbc:derby:memory:skyledger;create=true"

_JDBC_BATCH_SIZE = 10_000
_WRITE_ATTEMPTS = 3
_DATABASE_ERRORS = (Py4JJavaError, PySparkException)


@dataclass(frozen=True)
class Database:
    """A JDBC database client with a per-job limit on concurrent connections."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    def __post_init__(self):
        require_settings(url=self.url)

    @classmethod
    def configured(cls, spark: SparkSession, env: Mapping[str, str]) -> "Database":
        """Create a client from the `spark.skyledger.jdbc.url`, `.user` and `.password` settings.

        If no URL is set, fall back to the standard PostgreSQL environment variables in `env`.
        If any of those variables is set, all are required.
        """
        connections = int(
            spark.conf.get(SETTING_PREFIX + "connections", str(cls.connections))
        )
        url, user, password = (
            spark.conf.get(SETTING_PREFIX + name, None)
            for name in ("url", "user", "password")
        )
        if not url and any(name in env for name in POSTGRES_VARIABLES):
            require_settings(**{name: env.get(name) for name in POSTGRES_VARIABLES})
            host, port, name, user, password = map(env.get, POSTGRES_VARIABLES)
            url = f"jdbc:postgresql://{host}:{port}/{name}?reWriteBatchedInserts=true"
        require_settings(**{SETTING_PREFIX + "url": url})
        return cls(url, user, password, connections)

    @classmethod
    def configured_or_embedded(
        cls, spark: SparkSession, env: Mapping[str, str]
    ) -> "Database":
        """Return the configured database, falling back to embedded Derby in local mode.

        Embedded Derby runs in the driver process, where remote executors cannot reach it, so
        connection settings are required on a cluster.
        """
        url = spark.conf.get(SETTING_PREFIX + "url", None)
        if is_local(spark) and not url and env.keys().isdisjoint(POSTGRES_VARIABLES):
            return cls(EMBEDDED_URL)
        return cls.configured(spark, env)

    @property
    def _options(self) -> dict[str, str]:
        options = {"url": self.url, "user": self.user, "password": self.password}
        return {name: value for name, value in options.items() if value}

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            preferTimestampNTZ=True, fetchsize=_JDBC_BATCH_SIZE, **self._options
        )

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            dbtable=table, truncate=True, batchsize=_JDBC_BATCH_SIZE, **self._options
        )

    def _ask(self, spark: SparkSession, query: str) -> tuple:
        return self._reader(spark).option("query", query).load().first()

    def read(self, spark: SparkSession, table: str, key: str = "id") -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer column `key`."""
        min_key, max_key = self._ask(
            spark, f'select min("{key}") as lo, max("{key}") as hi from {table}'
        )
        reader = self._reader(spark).option("dbtable", table)
        if min_key is None:
            return reader.load()
        return reader.options(
            partitionColumn=key,
            lowerBound=min_key,
            upperBound=max_key,
            numPartitions=self.connections,
        ).load()

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Truncate and reload a table in parallel, preserving its grants and indexes.

        Tasks commit independently, so retrying a task that failed just after its commit inserts
        duplicates. The row count is therefore verified, and the write is retried on a mismatch.
        """
        expected_count = df.count()
        writer = self._writer(df.repartition(self.connections, *df.columns), table)
        for _ in range(_WRITE_ATTEMPTS):
            writer.save(mode="overwrite")
            (actual_count,) = self._ask(
                df.sparkSession, f"select count(*) as n from {table}"
            )
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d", table, actual_count, expected_count
            )
        raise RuntimeError(f"could not store exactly {expected_count} rows in {table}")

    def create_if_absent(
        self, spark: SparkSession, table: str, schema: StructType, key: str = "id"
    ) -> None:
        """Create a table with `key` as its primary key if it does not already exist."""
        try:
            self._ask(spark, f"select count(*) as n from {table} where 1 = 0")
            return
        except _DATABASE_ERRORS:
            log.info("creating %s", table)
        self._writer(spark.createDataFrame([], schema).limit(0), table).save(
            mode="errorifexists"
        )
        # Spark maps the column types for the database but cannot declare a primary key.
        connect = spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self.url, self.user, self.password)) as connection:
            connection.createStatement().execute(
                f'alter table {table} add primary key ("{key}")'
            )

    def highest(self, spark: SparkSession, table: str, key: str = "id") -> int | None:
        """Return the maximum value of `key`, or None if the table is empty."""
        return self._ask(spark, f'select max("{key}") as hi from {table}')[0]

    def append(self, df: DataFrame, table: str, key: str = "id") -> None:
        """Idempotently insert rows whose integer primary `key` is not already in the table.

        Retrying a task that failed just after its commit causes a primary key violation. The
        write is then retried with only the rows that are still missing.
        """
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return
        for attempt in range(1, _WRITE_ATTEMPTS + 1):
            existing_df = self.read(df.sparkSession, table, key).filter(
                col(key).between(min_key, max_key)
            )
            missing_df = checkpoint(df.join(existing_df, key, "left_anti"))
            try:
                partitioned_df = missing_df.repartitionByRange(self.connections, key)
                self._writer(partitioned_df.sortWithinPartitions(key), table).save(
                    mode="append"
                )
                return
            except _DATABASE_ERRORS:
                if attempt == _WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "appending to %s failed; trying again with what is missing", table
                )
