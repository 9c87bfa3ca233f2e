"""Helpers for building synthetic test inputs and collecting results."""

import json
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa

from hirelake import schemas
from hirelake.queries import sql_parts
from hirelake.sources.dataset import SCHEMAS

# A Monday.
START = datetime(2025, 10, 6, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}


def make_timestamp(**offset):
    return START + timedelta(**offset)


def create_arrow_table(schema, data):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = [column.split() for column in schema.split(", ")]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in data]
    assert all(set(record) <= set(names) for record in records)
    return pa.Table.from_pylist(
        records, pa.schema((n, _ARROW_TYPES[t]) for n, t in fields)
    )


def create_df(spark, schema, data):
    return spark.createDataFrame(create_arrow_table(schema, data), schema)


def rows(df, *columns):
    """Collect a DataFrame as tuples, preserving row order and converting timestamps to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return arrow_to_rows(table)


def arrow_to_rows(table):
    columns = (
        (
            column.cast(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def sort_rows(records):
    """Sort rows by a null-safe key, comparing floats last to tolerate rounding error."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(records, key=sort_key)


def collect_sorted(df, *columns):
    return sort_rows(rows(df, *columns))


def evaluate_expression(spark, expression, values, value_type="string"):
    """Evaluate a column expression for each input value."""
    input_df = create_df(spark, f"value {value_type}", [(value,) for value in values])
    return [value for (value,) in rows(input_df.select(expression(input_df.value)))]


def postings(spark, *overrides):
    """Build a job postings DataFrame with sequential `job_id` values by default."""
    records = [
        {"job_id": f"job-{index}", "_ingested_at": START, **override}
        for index, override in enumerate(overrides)
    ]
    return create_df(spark, schemas.JOB_POSTINGS_SCHEMA, records)


def feed(spark, *overrides):
    """Build a posting feed DataFrame with sequential IDs and hourly fetch times by default."""
    records = [
        {
            "record_id": index,
            "fetched_at": make_timestamp(hours=index),
            "landed_at": START,
            **override,
        }
        for index, override in enumerate(overrides)
    ]
    return create_df(spark, schemas.POSTING_FEED_SCHEMA, records)


def make_response_body(*jobs, **json_options):
    return json.dumps({"data": {"jobs": jobs}}, **json_options)


def responses(spark, *overrides):
    """Build API responses with sequential IDs, daily fetch times and status 200 by default."""
    records = [
        {
            "response_id": f"r{index}",
            "fetched_at": make_timestamp(days=index),
            "status": 200,
            **override,
        }
        for index, override in enumerate(overrides)
    ]
    return create_df(spark, schemas.API_RESPONSES_SCHEMA, records)


def aliases(spark, *entries):
    return create_df(
        spark,
        schemas.SKILL_ALIASES_SCHEMA,
        [(n, *entry) for n, entry in enumerate(entries)],
    )


def simulate_large_inputs(spark):
    """Return a new session with partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


def run_sql(sql, data_dir):
    """Run a DuckDB query on the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def compute_expected_silver(data_dir):
    """Return postings as dicts, with extracted fields and annual pay from the reference SQL."""
    return run_sql(
        f"FROM {sql_parts.with_annual_pay(sql_parts.SILVER)}", data_dir
    ).to_pylist()
