"""Helpers for building test inputs and collecting results. All accounts and posts are synthetic."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtally.sources.inputs import SCHEMAS
from feedtally.sources.logs import FileLog
from feedtally.vocabulary import COLLECTIONS

# Base timestamp: a Monday evening, aligned to a window start.
T0 = datetime(2025, 3, 17, 23, tzinfo=UTC)
DAY = 86_400


def at(seconds: float) -> datetime:
    """Return `T0` offset by the given number of seconds."""
    return T0 + timedelta(seconds=seconds)


def message(seconds: float = 0, tipo: str = "like", did: str = "ann", **fields) -> str:
    """Build a JSON payload for the message log."""
    return json.dumps(
        {"tipo": tipo, "did": did, "timestamp": at(seconds).timestamp(), **fields}
    )


def make_post_message(
    seconds: float, text: str | None, did: str = "ann", lang: str = "en"
) -> str:
    """Build the JSON message for a post event."""
    return message(seconds, "post", did, texto=text, langs=[lang], embed_tipo=None)


def commit(
    seconds=0, kind="post", did="ann", rkey="1", operation="create", **record
) -> str:
    """Build a raw feed commit frame as JSON."""
    change = {"operation": operation, "collection": COLLECTIONS[kind], "rkey": rkey}
    time_us = round(at(seconds).timestamp() * 1e6)
    return json.dumps(
        {
            "kind": "commit",
            "did": did,
            "time_us": time_us,
            "commit": {**change, "record": record},
        }
    )


def make_post_uri(did: str, rkey: str) -> str:
    return f"at://{did}/{COLLECTIONS['post']}/{rkey}"


def make_df(spark: SparkSession, schema: str, data: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to keep Python workers out of the plan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_payloads_df(spark: SparkSession, *payloads: str | None) -> DataFrame:
    return make_df(spark, "msg_id BIGINT, payload STRING", enumerate(payloads))


def stored_posts(spark: SparkSession, posts: Iterable[tuple]) -> DataFrame:
    """Create a posts DataFrame from (seconds, author, lang, text) tuples, with zero-based IDs."""
    data = [
        (event_id, at(seconds), at(seconds + 5), "post", author, lang, "txt", text)
        for event_id, (seconds, author, lang, text) in enumerate(posts)
    ]
    return make_df(spark, SCHEMAS["stored_posts"], data)


def blocklist(spark: SparkSession, *entries: tuple) -> DataFrame:
    return make_df(spark, SCHEMAS["blocklist"], entries)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison."""
    return Counter(rows(df, *columns))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield counts of rows `shuffled` and `written` by the block's jobs, populated on exit."""
    row_counts = Counter()
    with stages_run(spark) as stages:
        yield row_counts
    for stage in stages:
        row_counts.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list of Spark metrics for each stage run by the block's jobs, populated on exit."""
    sc, stages = spark.sparkContext, []
    tracker = sc.statusTracker()
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if (
            stage_info := tracker.getStageInfo(stage_id)
        ) and stage_info.numCompletedTasks:
            stages.append(sc._jsc.sc().statusStore().lastStageAttempt(stage_id))


def run_sql(archive_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against an archive's tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(f"{archive_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-15, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _normalize_table(table: pa.Table) -> pa.Table:
    def normalize_type(kind: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(kind) else kind

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


class AppendableLog:
    """A message log for tests that writes one Parquet file per appended batch."""

    def __init__(self, log_dir: Path) -> None:
        log_dir.mkdir()
        self.folder = log_dir
        self.source = FileLog(str(log_dir), "parquet")
        self.size = 0

    def add(self, *payloads: str | None, logged: float = 0) -> None:
        batch = {
            "msg_id": pa.array(range(self.size, self.size + len(payloads)), pa.int64()),
            "logged_at": pa.array(
                [at(logged)] * len(payloads), pa.timestamp("us", "UTC")
            ),
            "payload": pa.array(payloads, pa.string()),
        }
        staging_path = self.folder / "_unfinished"
        pq.write_table(pa.table(batch), staging_path)
        staging_path.rename(self.folder / f"{self.size}.parquet")
        self.size += len(payloads)
