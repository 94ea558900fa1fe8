"""Shared fixtures for the corpus tests."""

import pytest


@pytest.fixture
def many_partitions(set_conf):
    """Disable AQE coalescing so that small inputs exercise partition boundaries like large ones."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
