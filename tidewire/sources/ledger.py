"""Metadata log that tracks source files in the order a reader discovered them.

File names and modification times can't identify new files: files may be copied in with old timestamps, and
retention deletes others. Instead, each new file's row groups are recorded in immutable, numbered pages,
and a stream's offset is a position within a page.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType, LocalFileSystem

_DIGEST_TYPE = pa.binary(16)


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a path or URI to an Arrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return FileSystem.from_uri(path)


class RowGroup(NamedTuple):
    """Row group metadata: file path, index, row count and maximum timetoken."""

    file: str
    number: int
    n_rows: int
    newest: int


class LedgerOffset(NamedTuple):
    """The offset after the first ``entry`` row groups of a page. Page 0 is empty."""

    page: int = 0
    entry: int = 0


class FileLedger:
    """Append-only file ledger in the directory ``path``, created if missing. Supports a single writer.

    Each page also stores the file path digests of the last ``k`` pages, itself included, where ``k`` is
    the value of the page number's lowest set bit. Opening a ledger of ``n`` pages therefore reads about
    ``log n`` of them, pages are never rewritten, and each tracked file uses 16 bytes of memory.
    """

    def __init__(self, path: str):
        self._system, self._folder = locate(path)
        if not self._exists(0):
            self._system.create_dir(self._folder)
            self._write(
                0,
                {"ledger": uuid.uuid4().hex, "head": 0, "row_groups": [], "files": ""},
            )
        page, step = 0, 1
        while step:
            page, step = (
                (page + step, step * 2)
                if self._exists(page + step)
                else (page, step // 2)
            )
        last_page = self._read(page)
        self.identity: str = last_page["ledger"]
        self.head: int = last_page["head"]
        self.end = LedgerOffset(page, len(last_page["row_groups"]))
        self._digests: dict[int, bytes] = {}
        while page:
            self._digests[page] = bytes.fromhex(self._read(page)["files"])
            page &= page - 1

    def knows(self, files: Sequence[str]) -> list[bool]:
        """Return whether each file is already recorded in the ledger."""
        digest_bytes = b"".join(self._digests.values())
        known_digests = pa.Array.from_buffers(
            _DIGEST_TYPE,
            len(digest_bytes) // _DIGEST_TYPE.byte_width,
            [None, pa.py_buffer(digest_bytes)],
        )
        return pc.is_in(
            pa.array(map(_hash_file_path, files), _DIGEST_TYPE), known_digests
        ).to_pylist()

    def record(self, files: Sequence[str], row_groups: Sequence[RowGroup]) -> None:
        """Append a page containing the new files and their row groups."""
        new_page = self.end.page + 1
        max_timetoken = max(
            [self.head, *(row_group.newest for row_group in row_groups)]
        )
        merged_pages = [
            page for page in self._digests if page > new_page & (new_page - 1)
        ]
        digests = b"".join(
            [*map(self._digests.get, merged_pages), *map(_hash_file_path, files)]
        )
        self._write(
            new_page,
            {
                "ledger": self.identity,
                "head": max_timetoken,
                "row_groups": row_groups,
                "files": digests.hex(),
            },
        )
        self._digests = {
            page: page_digests
            for page, page_digests in self._digests.items()
            if page not in merged_pages
        } | {new_page: digests}
        self.head, self.end = max_timetoken, LedgerOffset(new_page, len(row_groups))

    def between(
        self, start: LedgerOffset, end: LedgerOffset
    ) -> Iterator[tuple[RowGroup, LedgerOffset]]:
        """Yield each row group between two offsets, together with its end offset."""
        for page in range(start.page, end.page + 1):
            for entry, row_group in enumerate(self._read(page)["row_groups"], 1):
                if start < LedgerOffset(page, entry) <= end:
                    yield RowGroup(*row_group), LedgerOffset(page, entry)

    def _exists(self, page: int) -> bool:
        return (
            self._system.get_file_info(f"{self._folder}/{page}.json").type
            != FileType.NotFound
        )

    def _read(self, page: int) -> dict:
        with self._system.open_input_stream(f"{self._folder}/{page}.json") as stream:
            return json.loads(stream.read())

    def _write(self, page: int, content: dict) -> None:
        temp_path = f"{self._folder}/{page}.{uuid.uuid4().hex}.draft"
        with self._system.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(content).encode())
        if self._exists(page):
            self._system.delete_file(temp_path)
            raise RuntimeError(
                f"another stream writes to the ledger at {self._folder}; each needs its own"
            )
        self._system.move(temp_path, f"{self._folder}/{page}.json")


def _hash_file_path(file: str) -> bytes:
    return hashlib.blake2b(file.encode(), digest_size=_DIGEST_TYPE.byte_width).digest()
