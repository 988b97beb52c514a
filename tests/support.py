"""Test helpers for building input tables and comparing job output with expected rows."""

import datetime
import functools
import io
import math
import re
import zipfile
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from transitloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRUCT<lat: DOUBLE, lon: DOUBLE>>": pa.list_(
        pa.struct({"lat": pa.float64(), "lon": pa.float64()})
    ),
}

DAY = datetime.timedelta(days=1)


class Record(dict):
    """A row whose fields can be read as attributes."""

    __getattr__ = dict.__getitem__

    def pick(self, *names, **extra_fields):
        return Record({name: self[name] for name in names}, **extra_fields)

    def plus(self, **extra_fields):
        return Record(self, **extra_fields)

    def without(self, *names):
        return Record(
            {name: value for name, value in self.items() if name not in names}
        )

    def key(self, *names):
        return tuple(self[name] for name in names)


class Tables:
    """A directory of Parquet input tables that can be read as records or queried with DuckDB."""

    def __init__(self, folder):
        self.folder = str(folder)

    @functools.cache
    def rows(self, table_name):
        return list(
            map(
                Record, pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()
            )
        )

    @functools.cache
    def sql(self, query):
        with duckdb.connect() as connection:
            for table_name in SCHEMAS:
                connection.register(
                    table_name, pq.read_table(f"{self.folder}/{table_name}.parquet")
                )
            cursor = connection.execute(query)
            column_names = [column[0] for column in cursor.description]
            return [Record(zip(column_names, row)) for row in cursor.fetchall()]


def arrow_table(table_name, rows):
    """Build an Arrow table with the named input table's schema, filling omitted columns with nulls."""
    fields = re.findall(r"(\w+) (\w+(?:<.*>)?)", SCHEMAS[table_name])
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(field, _ARROW_TYPES[sql_type]) for field, sql_type in fields]),
    )


def make_input_df(spark, table_name, rows):
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def write_tables(folder, **rows_by_table):
    """Write all input tables as Parquet, using an empty table for any that are not provided."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, rows_by_table.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return Tables(folder)


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def day(text):
    """Parse an ISO date, defaulting to 2023 if the year is omitted."""
    return datetime.date.fromisoformat(text if len(text) == 10 else f"2023-{text}")


def parse_timestamp(text):
    return datetime.datetime.fromisoformat(text)


def date_range(start_date, end_date):
    return [
        start_date + DAY * offset for offset in range((end_date - start_date).days + 1)
    ]


def group_by_key(rows, *names):
    groups = defaultdict(list)
    for row in rows:
        groups[row.key(*names)].append(row)
    return groups


def index_by_key(rows, *names):
    """Map each key to its first row."""
    return {key: group[0] for key, group in group_by_key(rows, *names).items()}


def collect(result):
    return list(map(Record, result.toArrow().to_pylist()))


def get_file_mtimes(folder):
    """Map each part file under a directory to its modification time."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def assert_rows(result, expected):
    """Assert that a DataFrame or Arrow table has the expected columns and rows, ignoring order and float rounding."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    actual, expected, columns = (
        list(map(Record, table.to_pylist())),
        list(expected),
        table.column_names,
    )
    assert all(set(row) == set(columns) for row in expected[:1]), (
        columns,
        list(expected[0]),
    )
    float_columns = [field.name for field in table.schema if field.type == pa.float64()]
    key_columns = [name for name in columns if name not in float_columns]
    actual_by_key = group_by_key(actual, *key_columns)
    expected_by_key = group_by_key(map(Record, expected), *key_columns)
    unexpected = [
        rows
        for key, rows in actual_by_key.items()
        if len(rows) != len(expected_by_key.get(key, []))
    ]
    missing = [
        rows for key, rows in expected_by_key.items() if key not in actual_by_key
    ]
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
    for key, rows in actual_by_key.items():
        sorted_groups = (
            sorted(group, key=lambda row: [row[name] or 0 for name in float_columns])
            for group in (rows, expected_by_key[key])
        )
        for actual_row, expected_row in zip(*sorted_groups):
            assert all(
                _is_close(actual_row[name], expected_row[name])
                for name in float_columns
            ), f"{actual_row} differs from {expected_row}"


def _is_close(actual, expected):
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
