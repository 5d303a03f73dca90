"""Files that tasks open themselves, in a folder or store that all executors reach."""

from __future__ import annotations

import uuid

from pyarrow import fs


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The filesystem of a path or URL, and the path on it."""
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))


def read_file(path: str) -> bytes | None:
    """What a file holds; None if there is none."""
    store, found = filesystem(path)
    if store.get_file_info(found).type != fs.FileType.File:
        return None
    with store.open_input_stream(found) as file:
        return file.read()


def write_file(path: str, data: bytes) -> None:
    """Write a file under another name first, so that it is never seen half written."""
    store, target = filesystem(path)
    store.create_dir(target.rsplit("/", 1)[0], recursive=True)
    draft = f"{target}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as file:
        file.write(data)
    store.move(draft, target)
