"""Helpers for comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from staycurve.schemas import SOURCE_SCHEMAS
from staycurve.sql_definitions import definition

# Make small data use large-data query plans: multiple shuffle partitions, no automatic broadcast.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def run_all(run_job, names):
    """Call ``run_job`` with each name, and return the completed futures keyed by name.

    Spark scheduling overhead dominates small jobs, so several run concurrently. Each test reads
    the result of its own future, which re-raises any exception from its job.
    """
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def run_selected(request, run_job):
    """Call :func:`run_all` with the ``name`` of each selected test using the requesting fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    return run_all(run_job, [test.callspec.params["name"] for test in tests])


def to_spark(spark, pdf):
    """Convert a pandas DataFrame to Spark, replacing NaN with null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def to_sorted_pandas(df, *sort_columns):
    """Convert a Spark DataFrame to pandas, sorted by the given columns, if any."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def run_sql(statement, data_dir):
    """Run a DuckDB statement on the source tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name, data_dir):
    """Run the SQL definition ``name`` on the source tables in ``data_dir``."""
    return run_sql(definition(name), data_dir)


def assert_matches_sql_definition(df, name, data_dir):
    """Assert that a DataFrame's columns and rows match the SQL definition ``name``."""
    expected = run_sql_definition(name, data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, zip(*(column.to_pylist() for column in expected.columns)))


def assert_rows_equal(df, expected):
    """Assert that rows match, ignoring order and allowing for floating-point rounding."""
    actual_rows = sorted(df.collect(), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), (row, expected_row)


def _row_sort_key(row):
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected
