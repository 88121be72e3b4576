"""Fault injection helpers that fail a job at a commit or folder move."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from carrydesk.sources.files import HadoopFileSystem


@contextmanager
def stopped_at_commit(number: int = 1, committed: bool = False) -> Iterator[None]:
    """Inject a failure just before the block's `number`th commit, or just after if `committed`."""
    original_publish = HadoopFileSystem.publish_text
    commit_counter = count(1)

    def publish_or_fail(fs: HadoopFileSystem, path: str, text: str) -> bool:
        if next(commit_counter) != number:
            return original_publish(fs, path, text)
        if committed:
            original_publish(fs, path, text)
        raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFileSystem, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def stopped_at_move(number: int) -> Iterator[None]:
    """Inject a failure just before the block's `number`th folder move."""
    original_move = HadoopFileSystem.move
    move_counter = count(1)

    def move_or_fail(fs: HadoopFileSystem, source: str, target: str) -> None:
        if next(move_counter) == number:
            raise OSError("stopped for the test")
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFileSystem, "move", move_or_fail)
        with pytest.raises(OSError, match="stopped for the test"):
            yield
