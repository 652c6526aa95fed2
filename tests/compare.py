"""Helpers for comparing Spark results with DuckDB and plain Python reference results."""

import contextlib
import io
import json
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunledger.schemas import INPUT_TABLES
from sunledger.sources.tables import table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones and sort the rows, by float columns last so that rounding errors rarely affect the order."""
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert list(actual.schema) == list(expected.schema)
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch = next(
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            )
            raise AssertionError(f"{name} differs: {mismatch}")


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_nulls_first(tuple(row) for row in selected_df.collect())


def sort_nulls_first(tuples) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def read_work_list(folder: Path, column: str) -> list:
    """Read one column of a work list, preserving file and line order."""
    lines = (
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().splitlines()
    )
    return [json.loads(line)[column] for line in lines]


def plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names, from the root down to the scans."""
    return re.findall(r"(?m)^[ :+-]*(\w+)", plan(df))


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
