"""Fixtures for the corpus-preparation tests."""

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture
def python_free(monkeypatch):
    """Fail the test if any Python function is serialized for the executors."""

    def fail_on_serialize(*_):
        raise AssertionError("Python code was sent to the executors")

    monkeypatch.setattr(CloudPickleSerializer, "dumps", fail_on_serialize)
