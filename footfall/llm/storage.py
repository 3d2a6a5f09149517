"""Files that tasks read and write themselves, on any file system that Arrow opens."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs as pafs


def located(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder, and the folder's path there."""
    return pafs.FileSystem.from_uri("file://" + folder.removeprefix("file:").replace("//", "/") if folder.startswith(("/", "file:")) else folder)


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A new file that appears under its name once it is complete; a task that runs twice replaces it whole."""
    store, path = located(folder)
    store.create_dir(path, recursive=True)
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        yield out
    store.move(draft, f"{path}/{name}")
