"""Builders for small test inputs. All names and text are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from techtide.schemas import EVENT, TABLES
from techtide.settings import DEFAULT_KEYWORDS

START = datetime(2026, 3, 2)


def at(minutes: float = 0, **offset: float) -> datetime:
    """Return a naive UTC datetime offset from ``START``, for comparison with results."""
    return START + timedelta(minutes=minutes, **offset)


def aware_timestamp(minutes: float = 0, **offset: float) -> datetime:
    """Return :func:`at` as a timezone-aware datetime, for input timestamp columns."""
    return at(minutes, **offset).replace(tzinfo=UTC)


def event(event_id="1", text="llm", minutes: float = 0, repo="o/x", **fields) -> dict:
    """Build a flat event created and collected ``minutes`` after ``START``."""
    timestamp = aware_timestamp(minutes).isoformat()
    return {
        "event_id": event_id,
        "event_type": "PushEvent",
        "repo_name": repo,
        "actor_login": "ada",
        "created_at": timestamp,
        "collected_at": timestamp,
        "text_content": text,
    } | fields


def feed_event(event_id="1", text="llm", **fields) -> dict:
    """Build a nested push event with one commit."""
    return {
        "id": event_id,
        "type": "PushEvent",
        "actor": {"login": "ada"},
        "repo": {"name": "a/b"},
        "created_at": aware_timestamp().isoformat(),
        "payload": {"commits": [{"message": text}]},
    } | fields


def polled(receipt_id: int, event_id="1", minutes: float = 0, **fields) -> dict:
    """Build a nested event with its receipt ID and poll timestamp."""
    return feed_event(
        event_id, receipt_id=receipt_id, polled_at=aware_timestamp(minutes), **fields
    )


def make_page(
    page_id: int, body: list | str | None, status=200, minutes: float = 0
) -> dict:
    """Build a raw feed page record. A list body is serialized as JSON."""
    text = json.dumps(body) if isinstance(body, list) else body
    return {
        "page_id": page_id,
        "fetched_at": aware_timestamp(minutes),
        "http_status": status,
        "body": text,
    }


def make_message(
    offset: int, value: dict | bytes | None, partition=0, minutes: float = 0
) -> dict:
    """Build a topic message. A dict value is serialized as JSON."""
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "appended_at": aware_timestamp(minutes),
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
    }


def make_arrow_table(records: list[dict], schema: str) -> pa.Table:
    """Build an Arrow table from records. Missing fields are null."""
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_dataframe(
    spark: SparkSession, records: list[dict], schema: str = EVENT
) -> DataFrame:
    """Build a DataFrame from records. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(records, schema))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, except for the default vocabulary."""
    vocabulary = [
        {"keyword": keyword, "list_position": position}
        for position, keyword in enumerate(DEFAULT_KEYWORDS, start=1)
    ]
    tables.setdefault("vocabulary", vocabulary)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
