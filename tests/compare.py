"""Helpers for collecting Spark and DuckDB results in comparable formats."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.crosscheck import load_crosscheck_sql
from tillworks.sources.landing import LANDED_TABLES


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid Python worker startup in every job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_dicts(df):
    """Collect a DataFrame as dicts, with timestamps as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def collect_tuples(df):
    """Collect a DataFrame as tuples, preserving order."""
    return [tuple(row.values()) for row in collect_dicts(df)]


def bag(rows):
    """Return rows as a multiset, with floats rounded to nine significant digits."""
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def rows_read(spark, action):
    """Call `action` and return the number of rows that Spark tasks read from files."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def run_duckdb_query(landing_dir, sql):
    """Run a DuckDB query on a landing dataset and return its column names, types and rows."""
    with duckdb.connect() as connection:
        for name in LANDED_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{landing_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return (
            list(result.columns),
            [str(dtype) for dtype in result.types],
            result.fetchall(),
        )


def get_expected_rows(landing_dir, name):
    """Return the expected rows of a built-in query by running its DuckDB cross-check SQL."""
    return bag(run_duckdb_query(landing_dir, load_crosscheck_sql()[name])[2])
