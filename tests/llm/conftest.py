import pytest

from celscope.llm import tables


@pytest.fixture
def as_if_large(as_if_large, monkeypatch):
    """Extend the base fixture to also shuffle the texts instead of broadcasting the join keys."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", -1)
