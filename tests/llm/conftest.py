from __future__ import annotations

import pytest
from pyspark.cloudpickle import CloudPickler

from tests.llm.texts import CLASHING_COLUMNS


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a documents DataFrame from (ID, text) pairs.

    Extra columns are added to expose column name collisions.
    """

    def build_documents(rows):
        extra_fields = ", ".join(f"{name} string" for name in CLASHING_COLUMNS)
        schema = f"doc_id bigint, text string, {extra_fields}"
        return table([(*row, *CLASHING_COLUMNS) for row in rows], schema)

    return build_documents


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    """Fail any test whose tasks pickle library code from outside ``halfstar.llm``.

    Such tasks would need the rest of the library installed on the executors.
    """
    original_reducer = CloudPickler.reducer_override

    def check_and_reduce(pickler, value):
        module = str(getattr(value, "__module__", ""))
        assert module.startswith("halfstar.llm") or not module.startswith(
            "halfstar"
        ), value
        return original_reducer(pickler, value)

    monkeypatch.setattr(CloudPickler, "reducer_override", check_and_reduce)


@pytest.fixture(params=["by shard", "by key"])
def either_summing(request, monkeypatch):
    """Run the test with counts aggregated by shard and by key (used for very large corpora)."""
    if request.param == "by key":
        monkeypatch.setattr("halfstar.llm.tallies.MAX_SHARDS", 2)
