"""Files in the storage that Spark uses, opened with Arrow inside tasks."""

from __future__ import annotations

import re
from urllib.parse import urlsplit

import pyarrow.fs

# Spark's names of storage systems and Arrow's; a path without one is local.
SCHEMES = {"": "", "file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs",
           "gcs": "gs", "abfs": "abfs", "abfss": "abfss", "wasb": "abfs", "wasbs": "abfss"}


def arrow_uri(path: str) -> str:
    """``path`` as Arrow names it; a ``ValueError`` tells of storage that Arrow does not know."""
    scheme = urlsplit(path).scheme if re.match(r"[A-Za-z][\w+.-]+:/", path) else ""
    if scheme not in SCHEMES:
        raise ValueError(f"cannot open files in {scheme}:// storage; it can be one of {', '.join(sorted(SCHEMES)[1:])}")
    rest = path[len(scheme) + 1:] if scheme else path
    if scheme.startswith("wasb"):
        rest = rest.replace(".blob.core.", ".dfs.core.", 1)
    return f"{SCHEMES[scheme]}:{rest}" if scheme else path


def file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it."""
    return pyarrow.fs.FileSystem.from_uri(arrow_uri(path))
