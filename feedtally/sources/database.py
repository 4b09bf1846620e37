"""Publish the warehouse to a relational database for SQL-based dashboards.

Executors write each batch to a staging table in parallel. A single transaction then applies it
atomically, and no rows pass through the driver. The same transaction updates a ledger of what was
published for each day, so change detection never has to read the rows back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.times import midnight, clamp_timestamp
from feedtally.session import cached, is_single_process
from feedtally.sources.scratch import new_local_scratch_path
from feedtally.sources.tables import TableSpec

SETTINGS_PREFIX = "spark.feedtally.database."
URL_SETTING = f"{SETTINGS_PREFIX}url"

JDBC_BATCH_SIZE = 10_000
STAGING_ATTEMPTS = 3

_ID_COLUMNS = ("fact_id", "event_id")
_FIRST_DATED_DAY = date(1970, 1, 2)

_LEDGER_TABLE = "published_days"
_LEDGER_COLUMNS = (
    "table_name VARCHAR(128) NOT NULL, stored_day VARCHAR(10) NOT NULL, note VARCHAR(4000), "
    "PRIMARY KEY (table_name, stored_day)"
)

# A half-open time range [start, end). None leaves that side unbounded.
Span = tuple[datetime | None, datetime | None]


class _Dialect(NamedTuple):
    """Database-specific JDBC options, and overrides for SQL types that cannot hold every value."""

    options: Mapping[str, str]
    types: Mapping[str, str]


_DIALECTS = {
    # Derby cannot compare CLOBs, so disable predicate pushdown and filter in Spark.
    "derby": _Dialect(
        {
            "driver": "org.apache.derby.jdbc.EmbeddedDriver",
            "pushDownPredicate": "false",
        },
        {"string": "CLOB"},
    ),
    "postgresql": _Dialect(
        {"driver": "org.postgresql.Driver"},
        {"string": "TEXT", "timestamp": "TIMESTAMPTZ"},
    ),
}


@dataclass(frozen=True)
class Database:
    """A PostgreSQL (15 or later) or Derby database.

    Dated tables have a primary key of timestamp and ID. A fact's ID is a hash of its key, so keys
    of any length compare exactly, however the database treats case or trailing spaces. With the
    timestamp first, the same index serves dashboard range queries and grows only at its end.

    Attributes:
        properties: JDBC properties, such as `user` and `password`.
        connections: number of tasks that read or write a table concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        if self.product not in _DIALECTS:
            raise ValueError(f"expected a JDBC URL for one of: {', '.join(_DIALECTS)}")

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Configure from `spark.feedtally.database.url`, using sibling keys as JDBC properties."""
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            raise RuntimeError(f"set {URL_SETTING} to the JDBC URL of the database")
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, settings, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Return a new embedded Derby database, which tasks can only reach in local mode."""
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that the executors can reach"
            )
        db_path = new_local_scratch_path(spark, "database")
        # Derby writers contend for a table's last page, so more connections slow writes down.
        return cls(f"jdbc:derby:{db_path};create=true", connections=2)

    @classmethod
    def for_trial(cls, spark: SparkSession, specs: Sequence[TableSpec]) -> Database:
        """Return the configured database, or an embedded fallback, with empty tables for `specs`.

        Raises if any of the tables already has rows, since a trial run would overwrite them.
        """
        configured_url = spark.conf.get(URL_SETTING, None)
        database = cls.from_settings(spark) if configured_url else cls.embedded(spark)
        for spec in specs:
            database.create(spark, spec)
            if database.has_rows(spark, spec):
                raise RuntimeError(
                    f"the database has {spec.name} already; use the publish command"
                )
        return database

    @property
    def product(self) -> str:
        """The database product name, parsed from the JDBC URL."""
        return self.url.removeprefix("jdbc:").partition(":")[0]

    def create(self, spark: SparkSession, spec: TableSpec) -> None:
        """Create the table and the ledger table if they do not exist."""
        pk_clause = (
            f", PRIMARY KEY ({_format_column_list(_row_key(spec))})"
            if spec.day_of
            else ""
        )
        tables = {
            spec.name: self.column_definitions(spec) + pk_clause,
            _LEDGER_TABLE: _LEDGER_COLUMNS,
        }
        with self._transaction(spark) as connection:
            metadata = connection.getMetaData()
            for name, columns in tables.items():
                if not metadata.getTables(
                    None, connection.getSchema(), name, None
                ).next():
                    _execute(connection, f'CREATE TABLE "{name}" ({columns})')

    def has_rows(self, spark: SparkSession, spec: TableSpec) -> bool:
        """Return whether the table has any rows. The table must exist."""
        with self._transaction(spark) as connection:
            return _has_rows(connection, spec)

    def ledger(self, spark: SparkSession, spec: TableSpec) -> dict[date | None, str]:
        """Return the note recorded by `replace` for each day that has not been modified since."""
        with self._transaction(spark) as connection:
            sql = f'SELECT stored_day, note FROM "{_LEDGER_TABLE}" WHERE table_name = ?'
            result_set = _prepare_statement(connection, sql, spec.name).executeQuery()
            notes = {}
            while result_set.next():
                day = result_set.getString(1)
                notes[date.fromisoformat(day) if day else None] = result_set.getString(
                    2
                )
            return notes

    def upsert(self, spec: TableSpec, df: DataFrame) -> None:
        """Upsert into a dated table, inserting new keys and updating counts for existing ones."""

        def merge_batch(connection: Any, staging: str) -> None:
            build_statement = (
                merge_statement if _has_rows(connection, spec) else _copy_statement
            )
            _execute(connection, build_statement(spec, staging))
            _update_ledger(connection, spec, dict.fromkeys(counts_by_day))

        with cached(_to_published_rows(spec, df)) as batch:
            if counts_by_day := dict(batch.groupBy("day").count().collect()):
                self._apply(spec, batch, sum(counts_by_day.values()), merge_batch)

    def replace(
        self,
        spec: TableSpec,
        df: DataFrame,
        spans: Sequence[Span],
        notes: Mapping[date | None, str | None],
    ) -> None:
        """Overwrite the given time ranges with `df` and record `notes` in the ledger.

        The overwrite is atomic for readers. A note of None removes that day's ledger entry.
        """

        def overwrite_spans(connection: Any, staging: str) -> None:
            for span in spans:
                _delete(df.sparkSession, connection, spec, span)
            _execute(connection, _copy_statement(spec, staging))
            _update_ledger(connection, spec, notes)

        with cached(_to_published_rows(spec, df)) as batch:
            self._apply(spec, batch, batch.count(), overwrite_spans)

    def expire(self, spark: SparkSession, spec: TableSpec, cutoff: date) -> None:
        """Delete the rows for all days before `cutoff`, using the primary key index."""
        self.delete(spark, spec, [(None, midnight(cutoff))], lambda day: day < cutoff)

    def delete(
        self,
        spark: SparkSession,
        spec: TableSpec,
        spans: Sequence[Span],
        is_deleted: Callable[[date], bool],
    ) -> None:
        """Delete whole-day time ranges and the ledger entries for days matching `is_deleted`."""
        deleted_days = dict.fromkeys(filter(is_deleted, self.ledger(spark, spec)))
        with self._transaction(spark) as connection:
            for span in spans:
                _delete(spark, connection, spec, span)
            _update_ledger(connection, spec, deleted_days)

    def read(
        self, spark: SparkSession, spec: TableSpec, since: date | None = None
    ) -> DataFrame:
        """Read a table. Dated tables include `day` and are read in equal time-range partitions."""

        def read_jdbc(**options: object) -> DataFrame:
            base_options = {
                "url": self.url,
                "fetchsize": JDBC_BATCH_SIZE,
                **self._options,
            }
            return spark.read.format("jdbc").options(**base_options, **options).load()

        table = f'"{spec.name}"'
        time_col = f'"{spec.day_of}"'
        if not spec.day_of:
            return read_jdbc(dbtable=table)
        span = read_jdbc(
            query=f"SELECT MIN({time_col}) AS oldest, MAX({time_col}) AS newest FROM {table} "
            f"WHERE {time_col} >= '{since or _FIRST_DATED_DAY} 00:00:00'"
        )
        min_ts, max_ts = span.select(
            *(F.col(name).cast("string") for name in span.columns)
        ).first()
        # The first and last partitions are unbounded, so undated rows are read as well.
        partition_options = {
            "partitionColumn": spec.day_of,
            "lowerBound": min_ts,
            "upperBound": max_ts,
            "numPartitions": self.connections,
        }
        df = _to_published_spec(spec).stamp(
            read_jdbc(dbtable=table, **(partition_options if min_ts != max_ts else {}))
        )
        return df if since is None else df.where(F.col(spec.day_of) >= midnight(since))

    def column_definitions(self, spec: TableSpec) -> str:
        """Return the table's DDL column definitions in this database's dialect."""
        type_overrides = _DIALECTS[self.product].types
        key_cols = _row_key(spec)

        def define_column(name: str, data_type: str) -> str:
            sql_type = (
                "VARCHAR(36)"
                if name in _ID_COLUMNS
                else type_overrides.get(data_type, data_type.upper())
            )
            return f'"{name}" {sql_type}' + (" NOT NULL" if name in key_cols else "")

        return ", ".join(
            define_column(*column)
            for column in _to_published_spec(spec).columns.items()
        )

    @property
    def _options(self) -> dict[str, str]:
        """JDBC options. The driver class is explicit, as `--jars` drivers are not found by URL."""
        return {**_DIALECTS[self.product].options, **self.properties}

    def _apply(
        self,
        spec: TableSpec,
        batch: DataFrame,
        expected_count: int,
        apply_batch: Callable[[Any, str], None],
    ) -> None:
        """Stage `batch`, then verify the row count and call `apply_batch` in one transaction."""
        spark = batch.sparkSession
        # A task that is lost just after committing is retried and stages duplicate rows.
        for _ in range(STAGING_ATTEMPTS):
            with self._staged(spec, batch) as staging, self._transaction(
                spark
            ) as connection:
                result_set = connection.createStatement().executeQuery(
                    f"SELECT COUNT(*) FROM {staging}"
                )
                if result_set.next() and result_set.getLong(1) == expected_count:
                    apply_batch(connection, staging)
                    return
        raise RuntimeError(
            f"could not stage the {expected_count} rows for {spec.name} exactly once"
        )

    @contextmanager
    def _staged(self, spec: TableSpec, batch: DataFrame) -> Iterator[str]:
        """Write `batch` to a staging table, yield the table name and drop the table on exit."""
        spark = batch.sparkSession
        staging = f'"staging_{uuid.uuid4().hex}"'
        with self._transaction(spark) as connection:
            _execute(
                connection, f"CREATE TABLE {staging} ({self.column_definitions(spec)})"
            )
        try:
            repartitioned_df = batch.repartition(self.connections)
            sorted_df = repartitioned_df.sortWithinPartitions(
                *(_row_key(spec) or spec.key)
            )
            writer = sorted_df.write.option("batchsize", JDBC_BATCH_SIZE)
            writer.jdbc(self.url, staging, "append", self._options)
            yield staging
        finally:
            with self._transaction(spark) as connection:
                _execute(connection, f"DROP TABLE {staging}")

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC connection, committing on success and rolling back on failure."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = getattr(spark._jvm, self._options["driver"])().connect(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def merge_statement(spec: TableSpec, staging: str) -> str:
    """Build the MERGE statement for a staged batch. Tables without `cnt` are insert-only."""
    columns = list(_to_published_spec(spec).columns)
    merge_condition = " AND ".join(
        f'kept."{name}" = staged."{name}"' for name in _row_key(spec)
    )
    update_clause = 'WHEN MATCHED AND kept."cnt" <> staged."cnt" THEN UPDATE SET "cnt" = staged."cnt"'
    return (
        f'MERGE INTO "{spec.name}" AS kept USING {staging} AS staged ON {merge_condition} '
        f"{update_clause if 'cnt' in columns else ''} "
        f"WHEN NOT MATCHED THEN INSERT ({_format_column_list(columns)}) VALUES ({_format_column_list(columns, 'staged.')})"
    )


def _copy_statement(spec: TableSpec, staging: str) -> str:
    return f'INSERT INTO "{spec.name}" SELECT * FROM {staging}'


def _to_published_spec(spec: TableSpec) -> TableSpec:
    """Return the database-side spec. Dated tables gain a `day` column and, if needed, an ID."""
    if not spec.day_of:
        return spec
    keyed_spec = spec if tuple(spec.key) == (spec.day_of,) else spec.with_id()
    return replace(keyed_spec, columns={**keyed_spec.columns, "day": "date"})


def _to_published_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
    if spec.day_of:
        timestamp_cols = [
            name for name, data_type in spec.columns.items() if data_type == "timestamp"
        ]
        df = spec.with_id().stamp(df).withColumn("day", spec.day())
        df = df.withColumns({name: clamp_timestamp(name) for name in timestamp_cols})
    return _to_published_spec(spec).stamp(df)


def _row_key(spec: TableSpec) -> list[str]:
    """Return the primary key (timestamp and ID). Lookup tables are fully replaced and need none."""
    return [
        name
        for name in (spec.day_of, *_ID_COLUMNS)
        if name in _to_published_spec(spec).columns
    ]


def _has_rows(connection: Any, spec: TableSpec) -> bool:
    sql = f'SELECT 1 FROM "{spec.name}" FETCH FIRST 1 ROW ONLY'
    return connection.createStatement().executeQuery(sql).next()


def _execute(connection: Any, *statements: str) -> None:
    for statement in statements:
        connection.createStatement().execute(statement)


def _prepare_statement(connection: Any, sql: str, *values: object) -> Any:
    statement = connection.prepareStatement(sql)
    for index, value in enumerate(values, 1):
        statement.setObject(index, value)
    return statement


def _delete(spark: SparkSession, connection: Any, spec: TableSpec, span: Span) -> None:
    bounds = {op: bound for op, bound in zip((">=", "<"), span, strict=True) if bound}
    conditions = " AND ".join(f'"{spec.day_of}" {op} ?' for op in bounds) or "1 = 1"
    timestamps = (_to_jdbc_timestamp(spark, bound) for bound in bounds.values())
    _prepare_statement(
        connection, f'DELETE FROM "{spec.name}" WHERE {conditions}', *timestamps
    ).execute()


def _to_jdbc_timestamp(spark: SparkSession, dt: datetime) -> Any:
    """Convert to a JDBC timestamp as Spark does, using local wall-clock time before 1900."""
    java = spark._jvm.java
    instant = java.time.Instant.ofEpochSecond(int(dt.timestamp()))
    if dt.year >= 1900:
        return java.sql.Timestamp(instant.toEpochMilli())
    local_datetime = java.time.LocalDateTime.ofInstant(
        instant, java.time.ZoneId.systemDefault()
    )
    return java.sql.Timestamp.valueOf(local_datetime)


def _update_ledger(
    connection: Any, spec: TableSpec, notes: Mapping[date | None, str | None]
) -> None:
    delete_sql = (
        f'DELETE FROM "{_LEDGER_TABLE}" WHERE table_name = ? AND stored_day = ?'
    )
    insert_sql = f'INSERT INTO "{_LEDGER_TABLE}" VALUES (?, ?, ?)'
    for day, note in notes.items():
        ledger_key = (spec.name, str(day or ""))
        _prepare_statement(connection, delete_sql, *ledger_key).execute()
        if note is not None:
            _prepare_statement(connection, insert_sql, *ledger_key, note).execute()


def _format_column_list(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{name}"' for name in names)
