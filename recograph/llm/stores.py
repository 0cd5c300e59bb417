"""Binary files that tasks write to and read from the folder all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def new_file(folder: str, ending: str) -> str:
    """A file path in ``folder`` that no other task or attempt uses.

    Tasks return the paths of the files they finished, and only those are
    read; what a lost or repeated attempt wrote is never looked at.
    """
    return f"{folder.rstrip('/')}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{ending}"


def opened(path: str, write: bool = False):
    """A binary stream over ``path``, which can be local or in a store that Arrow knows."""
    store, inner = fs.FileSystem.from_uri(path)
    if not write:
        return store.open_input_file(inner)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)
