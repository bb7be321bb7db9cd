"""Tests for JDBC publishing, using an in-process embedded database."""

import pytest

from tests.builders import make_df, values
from tripmill.errors import ConfigurationError
from tripmill.schemas import WAREHOUSE_HOURS
from tripmill.sources.database import PASSWORD_ENV_VAR, SETTING_PREFIX, Database


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def hours(spark):
    return lambda *records: make_df(spark, records, WAREHOUSE_HOURS)


def _count(database, sql):
    with database.transaction() as connection:
        return connection.count(sql)


def test_connection_settings_come_from_configuration(spark, setting, monkeypatch):
    assert Database.from_settings(spark) is None
    # The URL and credentials are dummy test values.
    setting(SETTING_PREFIX + "url", "jdbc:postgresql://db.invalid/trips")
    setting(SETTING_PREFIX + "user", "nobody")
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    configured_db = Database.from_settings(spark)
    assert configured_db.properties == {"user": "nobody", "password": "made-up"}
    assert "made-up" not in repr(configured_db)
    setting(SETTING_PREFIX + "table", "hours; --")
    with pytest.raises(ConfigurationError):
        Database.from_settings(spark)
