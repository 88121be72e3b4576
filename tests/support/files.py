"""Helpers to track the files a job reads from and writes to a store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from carrydesk.sources.store import StoreView


def parquet_sizes(folder: str) -> dict[Path, int]:
    """Return the size in bytes of each Parquet file under `folder`."""
    return {
        path: path.stat().st_size
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    }


@contextmanager
def opened_folders() -> Iterator[list[str]]:
    """Record each `<table>/<folder>` path scanned by any store within the block."""
    original_scan, scanned_paths = StoreView._scan, []

    def record_scan(view, table, folders):
        scanned_paths.extend(f"{table.name}/{folder}" for folder in folders)
        return original_scan(view, table, folders)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoreView, "_scan", record_scan)
        yield scanned_paths
