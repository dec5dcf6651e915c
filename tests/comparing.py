"""Helpers for comparing job output with reference SQL results or other expected rows."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from daybreak.sources.schemas import TABLE_SCHEMAS
from daybreak.sources.tables import table_path
from daybreak.statements import build_statement

# Free-text columns, which the reference queries omit.
FREE_TEXT_COLUMNS = {"detail", "resolution_note", "narrative"}


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def query_duckdb(data_dir, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = table_path(data_dir, table)
            files = f"{path}/**/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_reference_query(data_dir, name: str) -> list[dict]:
    return query_duckdb(data_dir, build_statement(name))


def assert_matches_reference(df: DataFrame, data_dir, name: str) -> None:
    assert_same_rows(collect_rows(df), run_reference_query(data_dir, name))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match, ignoring order. Free-text columns absent from ``expected`` need only be non-empty."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    columns = list(expected[0])
    free_text_columns = FREE_TEXT_COLUMNS.intersection(actual[0]).difference(columns)
    assert [
        name for name in actual[0] if name not in free_text_columns
    ] == columns, f"{list(actual[0])} instead of {columns}"
    assert all(row[name] for row in actual for name in free_text_columns)

    def sort_key(row: dict) -> list:
        return [
            (row[name] is not None, row[name])
            for name in columns
            if not isinstance(row[name], list)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name in columns:
            assert (
                actual_row[name] == expected_row[name]
            ), f"{name} differs: {actual_row} instead of {expected_row}"
