"""Helpers for comparing job results with expected rows and with each job's reference SQL."""

from __future__ import annotations

import duckdb
from pyspark.sql import DataFrame

from prorrata.sources.schemas import TABLE_SCHEMAS
from prorrata.sqlspec import build_sql


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str, **filters: str) -> duckdb.DuckDBPyConnection:
    """Load the tables in `data_dir` into in-memory DuckDB, applying any per-table filters."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        query = f"FROM '{data_dir}/{name}.parquet' WHERE {filters.get(name, 'true')}"
        conn.execute(f"CREATE TABLE {name} AS {query}")
    return conn


def assert_matches_sql(
    result_df: DataFrame, name: str, data_dir: str, **filters: str
) -> int:
    """Assert that the schema and rows match the reference SQL, and return the row count.

    Doubles are compared with a relative tolerance of 1e-9.
    """
    conn = connect_duckdb(data_dir, **filters)
    conn.register("result", result_df.toArrow())
    conn.execute("CREATE TABLE actual AS FROM result")
    conn.execute(f"CREATE TABLE expected AS {build_sql(name)}")

    def get_schema(table: str) -> list[tuple[str, str]]:
        return [row[:2] for row in conn.sql(f"DESCRIBE {table}").fetchall()]

    assert get_schema("actual") == get_schema("expected")
    double_columns = [
        column for column, dtype in get_schema("actual") if dtype == "DOUBLE"
    ]
    exact_columns = [
        f'"{column}"' for column, dtype in get_schema("actual") if dtype != "DOUBLE"
    ]

    def diff_rows(left: str, right: str) -> list[tuple]:
        select_list = ", ".join(exact_columns)
        diff_query = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
        return conn.sql(f"{diff_query} ORDER BY ALL LIMIT 3").fetchall()

    unexpected = diff_rows("actual", "expected")
    missing = diff_rows("expected", "actual")
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected}, missing rows {missing}"
    join_condition = " AND ".join(
        f"a.{column} IS NOT DISTINCT FROM e.{column}" for column in exact_columns
    )
    for double_column in double_columns:
        mismatches = conn.sql(
            f"""SELECT a.{double_column}, e.{double_column} FROM actual a JOIN expected e ON {join_condition}
                WHERE (a.{double_column} IS NULL) <> (e.{double_column} IS NULL)
                   OR abs(a.{double_column} - e.{double_column}) > 1e-9 * abs(e.{double_column}) LIMIT 3"""
        ).fetchall()
        assert not mismatches, f"{double_column} differs: {mismatches}"
    return conn.sql("SELECT count(*) FROM actual").fetchall()[0][0]
