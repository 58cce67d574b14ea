"""Names of storage as Spark and Arrow write them."""

import pytest

from skyfold.llm.storage import arrow_uri, file_system


@pytest.mark.parametrize("path, uri", [
    ("s3a://bucket/a b/c", "s3://bucket/a b/c"), ("s3://bucket/x", "s3://bucket/x"), ("hdfs://node:9000/x", "hdfs://node:9000/x"),
    ("wasbs://box@account.blob.core.windows.net/x", "abfss://box@account.dfs.core.windows.net/x"),
    ("file:/tmp/x", "file:/tmp/x"), ("/tmp/x", "/tmp/x"), ("viewfs://cluster/x", "viewfs://cluster/x")])
def test_known_storage(path, uri):
    assert arrow_uri(path) == uri


def test_unknown_storage():
    with pytest.raises(ValueError, match="ftp"):
        arrow_uri("ftp://host/x")


def test_local_files(tmp_path):
    for path in (str(tmp_path), f"file://{tmp_path}"):
        assert file_system(path)[1] == str(tmp_path)
