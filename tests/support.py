"""Test data builders and order-insensitive result comparisons."""

import json
import math
import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripline import schemas
from tripline.logs import Logs

START = datetime(2025, 1, 27, 10, tzinfo=UTC)
EXPLOIT_PATH = "/_layouts/15/ToolPane.aspx"
LISTED_SOURCE = "131.226.2.6"
LISTED_ACTOR = "Storm-2603"


def data_folder(scale: str) -> str:
    """Return the archive path for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``, or None if ``seconds`` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def request(seconds: float | None = 0, **fields) -> dict:
    """Build an exploit request. ``fields`` override the defaults."""
    defaults = {
        "source_ip": "192.0.2.1",
        "destination_hostname": "web1",
        "url_path": EXPLOIT_PATH,
    }
    return {"timestamp": at(seconds), "request_method": "POST", **defaults, **fields}


def page_view(seconds: float | None = 0, **fields) -> dict:
    """Build a benign request."""
    return request(seconds, **{"url_path": "/", "request_method": "GET", **fields})


def drop(seconds: float | None = 0, **fields) -> dict:
    """Build a webshell creation event. ``fields`` override the defaults."""
    return {
        "timestamp": at(seconds),
        "hostname": "web1",
        "action": "create",
        "file_name": "spinstall0.aspx",
        **fields,
    }


def launch(seconds: float | None = 0, **fields) -> dict:
    """Build a process event whose command references a machine key. ``fields`` override the defaults."""
    defaults = {
        "hostname": "web1",
        "process_name": "cmd.exe",
        "command_line": "echo MachineKey",
    }
    return {"timestamp": at(seconds), **defaults, **fields}


def connection(seconds: float | None = 0, **fields) -> dict:
    """Build a connection event to a command-and-control port. ``fields`` override the defaults."""
    defaults = {
        "hostname": "web1",
        "remote_address": "192.0.2.9",
        "remote_port": 4444,
        "direction": "outbound",
    }
    return {"timestamp": at(seconds), "protocol": "tcp", **defaults, **fields}


def payload(record: dict) -> str:
    """Serialize a record to JSON, as a producer would."""
    return json.dumps(record, default=datetime.isoformat)


def make_arrow_table(schema: StructType, records: list[dict]) -> pa.Table:
    """Build an Arrow table. If the first column is an ID, default it to the row number and arrival to event time."""
    rows = [
        (
            {
                schema.names[0]: row_number,
                "arrived_at": record.get("timestamp") or START,
                **record,
            }
            if schema.names[0].endswith("_id")
            else record
        )
        for row_number, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, records: list[dict]
) -> DataFrame:
    """Build a DataFrame from ``records``. ``schema`` is a StructType or the name of an archive table."""
    schema = schemas.TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_logs(spark: SparkSession, **tables: list[dict]) -> Logs:
    """Build the four log DataFrames from the given records; omitted logs are empty."""
    return Logs.only(
        spark,
        **{name: make_df(spark, name, records) for name, records in tables.items()},
    )


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write the given records as a Parquet archive and return its path; omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each archive table."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        conn.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )
    return conn


def query_duckdb(folder: str, statement: str) -> pa.Table:
    """Run ``statement`` against an archive in DuckDB and return the result as an Arrow table."""
    return connect_duckdb(folder).sql(statement).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table, *column_names: str
) -> list[tuple]:
    """Collect the given columns (default: all) as sorted rows, converting timestamps to UTC and lists to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in table[name].to_pylist()]
        for name in column_names or table.column_names
    ]
    return sorted(zip(*columns), key=_order)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, list | dict):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return value


def _order(row: tuple) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, tuple) else value)
        for value in row
    ]


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicates. Ignore row order and floating-point rounding."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    left = collect_sorted_rows(actual)
    right = collect_sorted_rows(expected)
    if len(left) != len(right) or not all(map(_rows_close, left, right)):
        extra = Counter(left) - Counter(right)
        missing = Counter(right) - Counter(left)
        raise AssertionError(
            f"{len(left)} rows for {len(right)}; unexpected {list(extra)[:3]}; missing {list(missing)[:3]}"
        )


def _rows_close(left: tuple, right: tuple) -> bool:
    return left == right or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive scores higher than a negative, counting ties as half."""
    is_positive = labels.astype(bool)
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``. This is the final adaptive plan if the query has been executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
