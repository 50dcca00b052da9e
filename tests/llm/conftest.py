import pytest

from footfall.operators import skew


@pytest.fixture
def large_corpus_plans(monkeypatch, small_hot_keys):
    """Force large-corpus query plans on small data: disable size-based broadcasts and salt hot keys."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
