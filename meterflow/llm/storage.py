"""Binary files in the shared folder, written and read by tasks.

Tasks write under names of their own and report them in their result rows, so
only files of tasks that succeeded are ever listed. A task that is repeated
after the loss of an executor writes a new file; the unlisted one is ignored.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, GCS) and the path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def new_file(folder: str, ending: str):
    """An output stream for a new file in ``folder``, and its full name."""
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = f"part-{uuid.uuid4().hex}{ending}"
    return store.open_output_stream(f"{path}/{name}", compression=None), f"{folder}/{name}"


def open_file(name: str):
    store, path = open_store(name)
    return store.open_input_file(path)
