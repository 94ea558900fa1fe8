"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row document item content digest kept keep_id fingerprint label draw size copies place "
    "origin start shard length shared outline host has.dot"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), StructType.fromDDL(schema)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names could collide with those the operators use."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of IDs, texts and ``extra_ddl`` columns, plus the conflicting columns."""
    return add_conflicting_columns(
        table(spark, rows, f"doc_id long, text string{extra_ddl and ', '}{extra_ddl}")
    )


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words that rarely repeat."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstuv"
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(random_words(seed, num_words))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
