"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from uuid import UUID

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cloakroom.schemas import TABLE_SCHEMAS
from cloakroom.statements import sql_for

BASE_TS = datetime(2024, 1, 31, 12)


def at(seconds):
    return BASE_TS + timedelta(seconds=seconds)


def patient_id(number):
    return str(
        UUID(int=number * 0x9E3779B97F4A7C15F39CC0605CEDC835 % 2**128, version=4)
    )


def raw_message(msg_id, payload, seconds=0):
    return (msg_id, msg_id % 3, msg_id // 3, at(seconds), payload)


def message(msg_id, name, color, seconds=0, dob="1990-01-02"):
    record = {"name": name, "DOB": dob, "favorite_color": color}
    return raw_message(msg_id, json.dumps(record).encode(), seconds)


def arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), StructType.fromDDL(schema))


def write_tables(folder, **tables):
    """Append a Parquet file to every table in `folder`. Omitted tables get a file with no rows."""
    for table, schema in TABLE_SCHEMAS.items():
        table_dir = Path(folder, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            arrow_table(tables.get(table, []), schema),
            table_dir / f"{file_index}.parquet",
        )
    return str(folder)


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_row_counts(df):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(tuple(record.values()) for record in collect_records(df))


def collect_as_map(df):
    """Collect a two-column DataFrame into a dict, asserting that the keys are unique."""
    pairs = list(collect_row_counts(df).elements())
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def corrupt_parquet_data(folder):
    """Corrupt Parquet data pages but keep the footers, so only reads that skip the data succeed."""
    for path in get_parquet_mtimes(folder):
        content = path.read_bytes()
        footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4] + b"\xff" * (footer_start - 4) + content[footer_start:]
        )
        path.with_name(f".{path.name}.crc").unlink()


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(statement))


def assert_matches_sql(result_df, job, data_dir):
    assert_same_table(result_df.toArrow(), run_sql(sql_for(job), data_dir))


def assert_same_table(actual, expected):
    def count_normalized_rows(table):
        return Counter(
            tuple(
                f"{value:.9g}" if isinstance(value, float) else value
                for value in row.values()
            )
            for row in table.to_pylist()
        )

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert count_normalized_rows(actual) == count_normalized_rows(expected)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
