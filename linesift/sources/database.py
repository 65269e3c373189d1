"""Database access for alerts, model metrics, output manifests and training jobs."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import Protocol
from uuid import uuid4

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linesift.session import is_local
from linesift.sources.folders import Folder

ALERTS = "alerts"
MODEL_METRICS = "model_metrics"
OUTPUT_MANIFESTS = "output_manifests"
TRAIN_JOBS = "train_jobs"

_HISTOGRAM_STEPS = 4096


class Database(Protocol):
    """Interface for reading and appending to named tables."""

    def has_table(self, table: str) -> bool:
        """Return whether ``table`` exists."""

    def read(
        self, table: str, split_by: str | None = None, then_by_text: str | None = None
    ) -> DataFrame:
        """Read ``table``, optionally range-partitioned on the integer column ``split_by``.

        Skewed keys are split further by the length of the ``then_by_text`` column.
        """

    def append(self, table: str, df: DataFrame, by_position: bool = False) -> None:
        """Append ``df`` to ``table``, matching columns by name if possible. Raise on failure."""


class TableNotFound(LookupError):
    """Raised when a table does not exist and table creation is disabled."""


@dataclass(frozen=True)
class DatabaseSettings:
    """Settings for database reads and writes.

    ``table_names`` maps the library's logical table names to physical names where they differ.
    A missing table is created on first append unless ``create_tables`` is false. The remaining
    settings are JDBC-only: ``options`` holds Spark JDBC options such as ``user``, and ``staged``
    makes appends atomic at the cost of writing twice and creating and dropping a staging table.
    """

    table_names: Mapping[str, str] = field(default_factory=dict)
    create_tables: bool = True
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_rows: int = 5000
    staged: bool = False

    def name_of(self, table: str) -> str:
        return self.table_names.get(table, table)

    def require_creatable(self, table: str) -> None:
        if not self.create_tables:
            raise TableNotFound(f"The database has no table {self.name_of(table)}")


@dataclass(frozen=True)
class JdbcDatabase:
    """A relational database accessed over JDBC."""

    spark: SparkSession
    url: str
    settings: DatabaseSettings = DatabaseSettings()

    def has_table(self, table: str) -> bool:
        return bool(self._columns_of(self.settings.name_of(table)))

    def read(
        self, table: str, split_by: str | None = None, then_by_text: str | None = None
    ) -> DataFrame:
        table = self.settings.name_of(table)
        properties = {
            "fetchsize": str(self.settings.batch_rows),
            **self.settings.options,
        }
        predicates = (
            self._balanced_ranges(table, split_by, then_by_text) if split_by else None
        )
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def append(self, table: str, df: DataFrame, by_position: bool = False) -> None:
        """Insert ``df`` in batches, with one transaction per task.

        An existing table requires only the INSERT privilege. A task lost just after committing
        is retried, which can insert duplicates unless staging is enabled.
        """
        table_name = self.settings.name_of(table)
        target_cols = self._columns_of(table_name)
        if not target_cols:
            self.settings.require_creatable(table)
            self._create(table_name, df)
        aligned_df = df.toDF(
            *_match_columns(df.columns, target_cols or df.columns, by_position)
        )
        # Without the shuffle, the connection limit would also reduce upstream parallelism.
        rebalanced_df = aligned_df.hint("rebalance").coalesce(
            self.settings.max_connections
        )
        insert = self._insert_through_staging if self.settings.staged else self._insert
        insert(table_name, rebalanced_df)

    def _insert_through_staging(self, table: str, df: DataFrame) -> None:
        """Insert ``df`` atomically, without duplicating rows even if executors are lost.

        Each task attempt writes to a staging table in one transaction, tagging rows with its
        attempt ID. A single statement then copies the rows of one attempt per task.
        """
        columns = ", ".join(map(self._quoted, df.columns))
        task = self._quoted("task_number")
        attempt = self._quoted("attempt_number")
        staging_table = f"{table}_{uuid4().hex[:12]}"
        tagged_df = _with_task_and_attempt(df)
        self._create(staging_table, tagged_df)
        try:
            self._insert(staging_table, tagged_df)
            self._execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table} "
                f"WHERE {attempt} IN (SELECT MAX({attempt}) FROM {staging_table} GROUP BY {task})"
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _columns_of(self, table: str) -> list[str]:
        """Return column names from JDBC metadata (no SELECT), or ``[]`` for a missing table."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            *qualifiers, name = (
                _to_catalog_case(part, metadata) for part in table.split(".")
            )
            namespace = [connection.getCatalog(), connection.getSchema()]
            levels = 2 if metadata.supportsSchemasInDataManipulation() else 1
            namespace[levels - len(qualifiers) : levels] = qualifiers
            result_set = metadata.getColumns(*namespace, name, "%")
            columns = []
            while result_set.next():
                if result_set.getString("TABLE_NAME").lower() == name.lower():
                    columns.append(result_set.getString("COLUMN_NAME"))
            return columns

    @property
    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def _create(self, table: str, template_df: DataFrame) -> None:
        template_df.limit(0).write.jdbc(
            self.url, table, properties=dict(self.settings.options)
        )

    def _insert(self, table: str, df: DataFrame) -> None:
        """Call Spark's JDBC writer directly, skipping the SELECT probe of ``write.jdbc``."""
        jvm = self.spark._jvm
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = {"batchsize": str(self.settings.batch_rows), **self.settings.options}
        write_opts = jdbc.JdbcOptionsInWrite(
            self.url, table, jvm.PythonUtils.toScalaMap(options)
        )
        jdbc.JdbcUtils.saveTable(df._jdf, jvm.scala.Option.empty(), True, write_opts)

    def _connection(self) -> closing[JavaObject]:
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", jvm.PythonUtils.toScalaMap(dict(self.settings.options))
        )
        return closing(self._dialect.createConnectionFactory(options).apply(-1))

    def _execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().executeUpdate(statement)

    def _select(self, query_body: str) -> list[Row]:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, **self.settings.options
        )
        return reader.option("query", f"SELECT {query_body}").load().collect()

    def _balanced_ranges(
        self, table: str, partition_col: str, text_col: str | None
    ) -> list[str]:
        """Build one predicate per connection, each selecting roughly the same number of rows."""
        table_cols = self._columns_of(table)

        def resolve_column(name: str) -> str:
            return self._quoted(*_match_columns([name], table_cols or [name]))

        key = resolve_column(partition_col)
        connections_by_bound = Counter(self._quantiles(table, key))
        bounds, predicates = list(connections_by_bound)[:-1], ["1 = 1"]
        if bounds:
            inner = [
                f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)
            ]
            predicates = [
                f"{key} <= {bounds[0]} OR {key} IS NULL",
                *inner,
                f"{key} > {bounds[-1]}",
            ]
        if text_col is None or not connections_by_bound:
            return predicates
        # The JDBC driver translates {fn ...} escape syntax into the database's SQL dialect.
        length = f"COALESCE({{fn LENGTH({resolve_column(text_col)})}}, 0)"
        return [
            (
                predicate
                if count == 1
                else f"({predicate}) AND {{fn MOD({length}, {count})}} = {salt}"
            )
            for predicate, count in zip(
                predicates, connections_by_bound.values(), strict=True
            )
            for salt in range(count)
        ]

    def _quantiles(self, table: str, column: str) -> list[int]:
        """Return ascending upper bounds, one per connection, for the already quoted ``column``.

        Bounds come from a fixed-size histogram computed in the database. The list is empty if the
        column has no non-null values.
        """
        n = self.settings.max_connections
        [(min_val, max_val)] = self._select(
            f"MIN({column}) AS a, MAX({column}) AS b FROM {table}"
        )
        if min_val is None:
            return []
        bin_id = f"FLOOR(({column} - ({min_val})) / {(max_val - min_val) // _HISTOGRAM_STEPS + 1})"
        bins = f"(SELECT {column}, {bin_id} AS step FROM {table} WHERE {column} IS NOT NULL) steps"
        histogram = self._select(
            f"MAX({column}) AS a, COUNT(*) AS b FROM {bins} GROUP BY step"
        )
        bounds, counts = zip(*sorted(histogram))
        cum_counts = list(accumulate(counts))
        return [
            bounds[bisect_left(cum_counts, cum_counts[-1] * i / n)]
            for i in range(1, n + 1)
        ]


def _to_catalog_case(identifier: str, metadata: JavaObject) -> str:
    """Normalize an identifier to the form stored in the database catalog."""
    if identifier.startswith(('"', "`", "[")):
        return identifier[1:-1]
    if metadata.storesUpperCaseIdentifiers():
        return identifier.upper()
    return identifier.lower() if metadata.storesLowerCaseIdentifiers() else identifier


def _match_columns(
    source: list[str], target: list[str], by_position: bool = False
) -> list[str]:
    """Map ``source`` columns to ``target`` by case-insensitive name, or else all by position."""
    by_name = {column.lower(): column for column in target}
    if not by_position and all(column.lower() in by_name for column in source):
        return [by_name[column.lower()] for column in source]
    if len(source) != len(target):
        raise ValueError(f"The columns {source} do not fit a table of {target}")
    return target


def _with_task_and_attempt(df: DataFrame) -> DataFrame:
    @F.arrow_udf("bigint")
    def get_attempt_id(partition_ids: pa.Array) -> pa.Array:
        return pa.repeat(TaskContext.get().taskAttemptId(), len(partition_ids))

    task_df = df.withColumn("task_number", F.spark_partition_id())
    return task_df.withColumn(
        "attempt_number", get_attempt_id.asNondeterministic()("task_number")
    )


@dataclass(frozen=True)
class ParquetDatabase:
    """A warehouse directory of Parquet tables, for data too large for a database server."""

    spark: SparkSession
    root: str
    settings: DatabaseSettings = DatabaseSettings()

    def has_table(self, table: str) -> bool:
        names = Folder(self.spark, self._path(table)).names()
        return any(not name.startswith(("_", ".")) for name in names)

    def read(
        self, table: str, split_by: str | None = None, then_by_text: str | None = None
    ) -> DataFrame:
        return self.spark.read.parquet(self._path(table))

    def append(self, table: str, df: DataFrame, by_position: bool = False) -> None:
        if self.has_table(table):
            target_df = self.read(table)
            aligned_df = df.toDF(
                *_match_columns(df.columns, target_df.columns, by_position)
            )
            df = aligned_df.to(target_df.schema)
        else:
            self.settings.require_creatable(table)
        df.write.mode("append").parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.root}/{self.settings.name_of(table)}"


def open_database(
    spark: SparkSession, location: str, settings: DatabaseSettings = DatabaseSettings()
) -> Database:
    """Open the database at ``location``, either a JDBC URL or a warehouse directory."""
    database_cls = JdbcDatabase if location.startswith("jdbc:") else ParquetDatabase
    return database_cls(spark, location, settings)


def get_embedded_location(spark: SparkSession, base_dir: str) -> str:
    """Return the location for a new embedded database under ``base_dir``.

    Local mode uses the Derby engine bundled with Spark. Embedded Derby is only accessible from
    its own JVM, so clusters use a warehouse directory instead.
    """
    uri = Folder(spark, f"{base_dir}/database").uri()
    if not is_local(spark) or not uri.startswith("file:"):
        return uri
    path = uri.removeprefix("file:")
    # Derby would otherwise write its log to the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{path}.log"
    )
    return f"jdbc:derby:{path};create=true"


def read_alerts(database: Database) -> DataFrame:
    """Read the alerts table in balanced partitions, even if ``job_id`` is heavily skewed."""
    return database.read(ALERTS, split_by="job_id", then_by_text="job_log_line")


def read_train_jobs(database: Database) -> DataFrame:
    """Read the ``id``, ``name`` and ``status`` of every training job, cast to strings."""
    jobs_df = database.read(TRAIN_JOBS, split_by="id")
    return jobs_df.select(
        *(F.col(name).cast("string") for name in ("id", "name", "status"))
    )
