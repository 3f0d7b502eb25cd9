"""Shared fixtures: one local Spark session and a fresh table store."""

from __future__ import annotations

import tempfile

import pytest

from ledgerlens.session import STORE_DIR_KEY, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="ledgerlens-tests", shuffle_partitions=8)
    session.conf.set(STORE_DIR_KEY, tempfile.mkdtemp(prefix="ledgerlens-test-store-"))
    yield session


@pytest.fixture()
def fresh_store(spark):
    """Point the library at an empty store folder for one test."""
    previous = spark.conf.get(STORE_DIR_KEY)
    spark.conf.set(STORE_DIR_KEY, tempfile.mkdtemp(prefix="ledgerlens-test-store-"))
    yield spark.conf.get(STORE_DIR_KEY)
    spark.conf.set(STORE_DIR_KEY, previous)
