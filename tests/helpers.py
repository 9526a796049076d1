"""Test helpers for building inputs, inspecting results and injecting failures."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources import tables
from tallyhouse.storage import keyed_table

LINE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "line_no": pa.int64(),
        "landed_at": pa.timestamp("us"),
        "line": pa.string(),
    }
)
TYPED_SCHEMAS = {
    "seller_units": pa.schema(
        dict.fromkeys(
            ["seller_code", "seller_name", "region_name", "parent_code"], pa.string()
        )
    ),
    "lineitem": pa.schema(
        dict.fromkeys(["l_orderkey", "l_partkey", "l_suppkey"], pa.int64())
    ),
    "part": pa.schema({"p_partkey": pa.int64(), "p_name": pa.string()}),
}
SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def invoice(seller, number="1", issued="2024-01-01T10:00:00", amount="1.00"):
    return f"{number} {seller} buyer {issued} {amount} STD"


def book(category_id, book_id="1", title="title"):
    return "\t".join([book_id, title, "author", "publisher", *"xxxxxx", category_id])


def make_file_rows(path, landed_at, lines):
    """Build the line-table rows for a single file."""
    landed_ts = datetime.fromisoformat(landed_at)
    return [(path, line_no, landed_ts, line) for line_no, line in enumerate(lines, 1)]


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_lines_df(spark, rows):
    return spark.createDataFrame(
        make_arrow_table(rows, LINE_SCHEMA), tables.LINE_SCHEMA
    )


def make_lines_df_from_text(spark, lines):
    return make_lines_df(spark, make_file_rows("file", "2024-01-02", lines))


def make_df(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def write_tables(folder, rows_by_table):
    for name, rows in rows_by_table.items():
        table = make_arrow_table(rows, TYPED_SCHEMAS.get(name, LINE_SCHEMA))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_text(folder, **files):
    """Write each keyword argument's lines to a text file of that name and return the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def list_part_files(folder):
    return sorted(Path(folder).glob("part-*"))


def read_output_text(folder):
    return b"".join(part.read_bytes() for part in list_part_files(folder)).decode()


def written_lines(folder):
    return read_output_text(folder).split("\n")[:-1]


def run_sql(sql, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return Spark-style dtypes and rows."""
    with duckdb.connect() as db:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            db.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        result = db.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(sql, data_dir):
    return run_sql(sql, data_dir)[1]


def assert_matches_sql(df, sql, data_dir):
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} differ from {expected_dtypes}"
    actual = _to_multiset(df.collect())
    expected = _to_multiset(expected)
    assert (
        actual == expected
    ), f"extra: {actual - expected}; missing: {expected - actual}"


def executed_plan(df):
    """Execute ``df`` and return its final physical plan, omitting the initial AQE plans."""
    df.collect()
    plan_lines, skipped_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skipped_depth is None or depth < skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
            return sum_shuffle_records(
                node.executedPlan() if node_name == "AdaptiveSparkPlan" else node.plan()
            )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_parquet_rows(folder):
    """Count the rows in all Parquet part files under ``folder``, including stale files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("part-*.parquet")
    )


class SimulatedCrash(Exception):
    """Raised by tests to simulate a job crash."""


@contextmanager
def stop_at(module, name, call=1, after=False):
    """Inject a crash before or after the given call to a function and assert the block raises."""
    original = getattr(module, name)
    call_counter = count(1)

    def inject_crash(*args):
        if next(call_counter) != call:
            return original(*args)
        if after:
            original(*args)
        raise SimulatedCrash("stopped by the test")

    expect_crash = pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="stopped by the test"
    )
    with patch.object(module, name, inject_crash), expect_crash:
        yield


def crash_at_commit(call=1, after=False):
    return stop_at(keyed_table, "create_marker", call, after)


def _to_multiset(rows):
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
