"""Fault injection: fail a job immediately before or after it commits a version."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from halfstar.files import HadoopPath


@contextmanager
def stopped_at_commit(number: int, committed: bool = False) -> Iterator[None]:
    """Inject a failure at the ``number``-th commit and assert that the block raises it.

    The failure occurs after the commit is written if ``committed`` is true, otherwise before.
    """
    original_create_text = HadoopPath.create_text
    commit_counter = count(1)

    def create_text_with_fault(path: HadoopPath, text: str) -> None:
        should_fail = next(commit_counter) == number
        if committed or not should_fail:
            original_create_text(path, text)
        if should_fail:
            raise OSError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(HadoopPath, "create_text", create_text_with_fault)
        yield
