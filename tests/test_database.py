"""Tests for JDBC reads, using an embedded Derby database in the Spark JVM."""

import pytest
from staycurve.plans.features import feature_table
from staycurve.sources.database import (
    PASSWORD_ENV_VAR,
    URL_ENV_VAR,
    Database,
    DatabaseError,
)
from staycurve.sources.tables import read_source
from tests.support import assert_matches_sql_definition, assert_rows_equal


@pytest.fixture(scope="module")
def url(spark, awkward_data):
    jdbc_url = "jdbc:derby:memory:operations"
    for name in (
        "restaurants",
        "restaurant_users",
        "table_sessions",
        "ignored_restaurants",
    ):
        df = read_source(spark, awkward_data, name)
        df.toDF(*map(str.upper, df.columns)).write.jdbc(f"{jdbc_url};create=true", name)
    return jdbc_url


@pytest.mark.parametrize("n_parts", [1, 7])
def test_partitioned_read_preserves_null_and_duplicate_keys(
    spark, awkward_data, url, n_parts
):
    users = Database(url).query(
        spark, "SELECT * FROM restaurant_users;", "restaurant_id", n_parts
    )
    assert users.rdd.getNumPartitions() == n_parts
    assert_rows_equal(
        users, read_source(spark, awkward_data, "restaurant_users").collect()
    )


def test_jobs_can_read_their_sources_from_the_database(spark, awkward_data, url):
    assert_matches_sql_definition(
        feature_table(spark, url), "feature_table", awkward_data
    )


@pytest.mark.parametrize(
    ("statement", "value"),
    [
        ("SELECT MAX(id) AS latest FROM restaurants", 120),
        ("SELECT MAX(id) AS latest FROM restaurants WHERE id < 0", 0),
        ("SELECT id FROM restaurants WHERE id < 0", 0),
    ],
)
def test_scalar_query_returns_value_or_zero(spark, url, statement, value):
    assert Database(url).value_or_zero(spark, statement) == value


def test_errors_do_not_leak_credentials(spark, monkeypatch):
    password = "made-up-password"  # Dummy credential for this test.
    monkeypatch.setenv(PASSWORD_ENV_VAR, password)
    database = Database.from_environment(f"jdbc:derby:memory:{password}")
    with pytest.raises(DatabaseError) as exc_info:
        database.query(spark, "SELECT * FROM restaurants")
    assert password not in f"{exc_info.value} {database}"


def test_missing_url_raises_database_error(monkeypatch):
    monkeypatch.delenv(URL_ENV_VAR, raising=False)
    with pytest.raises(DatabaseError, match=URL_ENV_VAR):
        Database.from_environment()
