"""Compare a DataFrame with expected rows, in any order and with a tolerance for floats."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def index_by_key(rows: Iterable[Mapping], key: str = "review_key") -> dict:
    return {row[key]: row for row in rows}


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert expected, "the comparison would prove nothing"
    assert actual_df.columns == list(expected[0])
    assert_rows_equal(actual_df, expected)


def assert_rows_equal(
    actual_df: DataFrame, expected: Iterable[Mapping], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match on the columns of ``actual_df``, ignoring row order.

    Duplicate rows must occur the same number of times on both sides.
    """
    columns = actual_df.columns

    def sort_rows(rows: Iterable[Mapping]) -> list[list]:
        values = [[row[name] for name in columns] for row in rows]
        return sorted(
            values,
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float)
            ],
        )

    actual_rows = sort_rows(collect_records(actual_df))
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _is_close(*pair, tolerance)
        }
        assert (
            not mismatches
        ), f"(found, wanted) {mismatches!r:.1500} in row {expected_row!r:.500}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
