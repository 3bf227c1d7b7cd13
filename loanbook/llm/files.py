"""Binary files in shared storage, written and read inside tasks."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a plain path or a ``file:``, ``hdfs:``, ``s3:`` or ``s3a:`` address."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def new_file(folder: str, suffix: str) -> str:
    """A name that no other task or attempt uses; tables of written files only list those of finished tasks."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def create(uri: str):
    system, path = storage(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def read(uri: str):
    system, path = storage(uri)
    return system.open_input_file(path)
