"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from barlytics.llm import joins as salting
from barlytics.operators import joins


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Reduce shuffle partitions, since the tables are tiny and the operators run many stages."""
    configure("spark.sql.shuffle.partitions", "3")


@pytest.fixture
def as_if_large(monkeypatch):
    """Simulate large inputs: disable size-based broadcasts and salt keys with only a few rows."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(salting, "MAX_SALTED_KEYS", 20)
