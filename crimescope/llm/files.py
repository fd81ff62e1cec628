"""Binary files that tasks write under the session's shared folder.

A task gives each file a name of its own and returns a row that describes it.
``settle`` stores these rows once, so that later steps see exactly the files of
the tasks that succeeded; files of failed attempts are never listed.
"""

import uuid

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame


def locate(uri: str) -> tuple[FileSystem, str]:
    """The file system of a URI or an absolute local path, and the path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    if uri.startswith("/"):
        return LocalFileSystem(), uri
    return FileSystem.from_uri(uri)


def new_file(folder: str, ending: str) -> str:
    """The URI of a file in ``folder`` that no other task names."""
    fs, path = locate(folder)
    fs.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{ending}"


def settle(rows: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that give ``rows`` once, and read the rows from then on as stored in ``folder``."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
