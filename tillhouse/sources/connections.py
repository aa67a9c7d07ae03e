"""Named JDBC connections."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tillhouse.folders import ManagedFolder, qualify_path, generate_unique_name
from tillhouse.session import is_local

_SETTINGS = "spark.tillhouse.connection"
_JDBC_OPTIONS = ("url", "driver", "user", "password")
_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_READ_OPTIONS = {
    "fetchsize": "5000",
    "preferTimestampNTZ": "true",
    "pushDownAggregate": "false",
}


@dataclass(frozen=True)
class Connection:
    """Spark JDBC options for a database, plus its concurrency limit (`workers`)."""

    url: str
    driver: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    workers: int | None = None
    name: str = field(default_factory=lambda: generate_unique_name("database"))

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Connection:
        """Load a connection from the `spark.tillhouse.connection.<name>.<field>` config keys."""
        options = {
            option: spark.conf.get(f"{_SETTINGS}.{name}.{option}", None)
            for option in (*_JDBC_OPTIONS, "workers")
        }
        if not options["url"]:
            raise LookupError(f"no connection named {name}: set {_SETTINGS}.{name}.url")
        workers = options.pop("workers")
        return cls(**options, workers=workers and int(workers), name=name)

    @classmethod
    def named_or_embedded(cls, spark: SparkSession, name: str) -> Connection:
        """Load the named connection, falling back to a new embedded database in local mode."""
        try:
            return cls.named(spark, name)
        except LookupError:
            if not is_local(spark):
                raise
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Connection:
        """Create a temporary Apache Derby database in the driver JVM, for experiments and tests.

        Executors in other processes cannot connect to it, so it only works in local mode.
        """
        folder = ManagedFolder(spark, "staging")
        scheme, _, derby_home = qualify_path(spark, folder.path).partition(":")
        if not is_local(spark) or scheme != "file":
            raise RuntimeError(
                "an embedded database needs a local session and working folder"
            )
        folder.create()
        folder.remove_at_exit()
        connection = cls(f"jdbc:derby:{derby_home}/db;create=true")
        # Derby reads these JVM system properties when it boots a database. Durability is not needed.
        boot_properties = {
            "derby.stream.error.file": f"{derby_home}/derby.log",
            "derby.system.durability": "test",
            "derby.storage.logBufferSize": "1048576",
            "derby.storage.logSwitchInterval": "64000000",
            "derby.storage.checkpointInterval": "128000000",
            "derby.storage.indexStats.auto": "false",
        }
        with _jvm_properties(spark, boot_properties), connection.opened(spark):
            return connection

    @property
    def options(self) -> dict[str, str]:
        return {
            key: value
            for key in _JDBC_OPTIONS
            if (value := getattr(self, key)) is not None
        }

    @property
    def read_options(self) -> dict[str, str]:
        return self.options | _READ_OPTIONS

    def attach(self, spark: SparkSession) -> None:
        """Register the database as a JDBC catalog in this session, under the connection's name."""
        spark.conf.set(f"spark.sql.catalog.{self.name}", _JDBC_CATALOG)
        for option, value in self.read_options.items():
            spark.conf.set(f"spark.sql.catalog.{self.name}.{option}", value)

    @contextmanager
    def opened(self, spark: SparkSession) -> Iterator:
        """Yield a `java.sql.Connection` for statements Spark's reader and writer cannot run."""
        if self.driver:
            # DriverManager does not automatically discover drivers supplied through `--jars`.
            jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self.driver)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, self.user, self.password
        )
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def _jvm_properties(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    system = spark._jvm.java.lang.System
    missing_keys = [key for key in defaults if system.getProperty(key) is None]
    for key in missing_keys:
        system.setProperty(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            system.clearProperty(key)
