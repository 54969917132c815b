"""Fault injection for simulating job crashes at commit time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from haulbook.sources.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at_commit(after_publish: bool) -> Iterator[None]:
    """Crash the next job once all its files are written, just before or just after its manifest is published."""
    original_publish = Folder.publish_text

    def crash_on_publish(folder: Folder, name: str, text: str) -> None:
        if after_publish:
            original_publish(folder, name, text)
        raise SimulatedCrash

    with patch.object(Folder, "publish_text", crash_on_publish):
        yield
