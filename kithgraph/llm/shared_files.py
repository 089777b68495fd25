"""Access to shared storage from executor tasks, where Spark's Hadoop file systems are unavailable."""

from __future__ import annotations

import re

import numpy as np
from pyarrow import ArrowException, NativeFile, fs

_PAGE_BYTES = 2**14


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class RangedFile:
    """A page cache for an open file. Pages are read on demand, at most once each."""

    def __init__(self, source: NativeFile):
        self._source = source
        self.content = np.zeros(source.size(), np.uint8)
        self._is_held = np.zeros(-(-len(self.content) // _PAGE_BYTES), bool)

    def fetch(self, starts: np.ndarray, size: int) -> None:
        """Load ``size`` bytes at each start offset into ``content``, coalescing adjacent pages into one request."""
        start_pages = starts // _PAGE_BYTES
        stop_pages = -(-(starts + size) // _PAGE_BYTES)
        start_counts, stop_counts = (
            np.bincount(bounds, minlength=len(self._is_held))
            for bounds in (start_pages, stop_pages)
        )
        is_requested = (
            np.cumsum(
                start_counts[: len(self._is_held)] - stop_counts[: len(self._is_held)]
            )
            > 0
        )
        boundaries = np.flatnonzero(
            np.diff(is_requested & ~self._is_held, prepend=False, append=False)
        )
        for start, stop in (boundaries * _PAGE_BYTES).reshape(-1, 2).tolist():
            pages = self.content[start:stop]
            pages[:] = np.frombuffer(self._source.read_at(len(pages), start), np.uint8)
        self._is_held |= is_requested


def is_reachable(uri: str) -> bool:
    try:
        filesystem, path = resolve_filesystem(uri)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (ArrowException, OSError):
        return False
