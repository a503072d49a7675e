"""Binary files in the folder that the whole cluster shares, opened from Spark's tasks."""

from __future__ import annotations

import re
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession

from ..session import shared_dir


def new_folder(spark: SparkSession, kind: str) -> str:
    """The path of a folder of its own for one run's files, in the session's shared folder."""
    return f"{shared_dir(spark)}/{kind}-{uuid4().hex}"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that a folder's address names, and the folder's path in it."""
    local = re.sub(r"^file:/+", "/", folder)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(folder)


def new_file(folder: str, suffix: str) -> tuple[fs.FileSystem, str, str]:
    """A file name that no other task, or other attempt of this task, uses: a repeated task
    writes a second file, and only the one in its committed result is ever read."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid4().hex}{suffix}"
    return system, f"{path}/{name}", f"{folder}/{name}"


def open_file(address: str):
    """A file of ``new_file`` for reading at any place."""
    folder, _, name = address.rpartition("/")
    system, path = open_folder(folder)
    return system.open_input_file(f"{path}/{name}")
