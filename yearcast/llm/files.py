"""Binary files that tasks write to and read from a folder all machines share."""

from __future__ import annotations

import io
import re
import uuid

import pyarrow as pa
from pyarrow import fs


# Names of stores as Spark writes them, and what Arrow calls the same place.
STORES = (
    (r"^s3[an]://", "s3://"),
    (r"^wasb(s?)://([^@/]+)@([^./]+)\.blob\.", r"abfs\1://\2@\3.dfs."),
    (r"^dbfs:/+", "file:///dbfs/"),
    (r"^file:/(?!/)", "file:///"),
)


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it."""
    for spark_name, arrow_name in STORES:
        uri = re.sub(spark_name, arrow_name, uri)
    try:
        return fs.FileSystem.from_uri(uri)
    except pa.ArrowInvalid as why:
        raise ValueError(f"tasks can't write files to {uri}: set spark.checkpoint.dir to a folder on HDFS, S3, GCS, Azure or a shared disk") from why


def create(folder: str, suffix: str) -> tuple[str, object]:
    """A new file for one attempt of a task: its URI and an open stream.

    Every attempt writes a name of its own, so a repeated task never touches the file of an
    earlier one. Callers return the names of finished files, and only those get listed.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def opened(uri: str) -> io.BufferedReader:
    """A seekable, buffered reader of a file."""
    system, path = located(uri)
    return io.BufferedReader(system.open_input_file(path), 1 << 20)
