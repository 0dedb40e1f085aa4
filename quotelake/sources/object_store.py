"""A file-backed object store at ``ROOT/BUCKET/KEY``, listed, read and written on executors.

Not every key is a valid path: it may be too long, contain an empty or ``..`` segment, or be a
parent directory of another key. Such objects are stored under the key's hash in the bucket's
``%odd`` directory, with a sidecar file holding the original key, so every key round-trips.
"""

import posixpath
import re
from collections.abc import Iterator
from contextlib import suppress
from hashlib import sha256
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame

from quotelake.runtime.tasks import map_files, ensure_parallelism

_IRREGULAR_KEY_FOLDER = "%odd"
_LABEL_SUFFIX = ".key"
_MAX_NAME_BYTES = 255
_MAX_KEY_BYTES = 1024


def _is_safe_path(key: str) -> bool:
    """Return whether a key maps to a valid, unique path inside its bucket."""
    parts = key.split("/")
    return (
        len(key.encode()) <= _MAX_KEY_BYTES
        and "\0" not in key
        and not key.startswith(_IRREGULAR_KEY_FOLDER)
        and all(
            part.strip(".") and len(part.encode()) <= _MAX_NAME_BYTES for part in parts
        )
    )


def _is_regular_key(key: str) -> bool:
    """Return whether only the last segment has a dot. No such key can be a parent of another."""
    parent, _, name = key.rpartition("/")
    return "." in name and "." not in parent


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class ObjectStore:
    """Buckets stored under ``root``, a path or URI that Arrow can open on every executor."""

    def __init__(self, root: str):
        # Convert for Arrow: Spark leaves local paths unescaped and uses the s3a scheme for S3.
        location = re.sub("^s3a:", "s3:", re.sub("^file:(//)?", "", root))
        self._files, base_path = fs.FileSystem.from_uri(location)
        self._base = f"{base_path.rstrip('/')}/" if base_path else ""

    def _folder(self, bucket: str) -> str:
        is_safe_name = _is_safe_path(bucket) and "/" not in bucket
        return self._base + (
            bucket if is_safe_name else f"{_IRREGULAR_KEY_FOLDER}-{_digest(bucket)}"
        )

    def _is_in_place(self, bucket: str, key: str) -> bool:
        path = f"{self._folder(bucket)}/{key}"
        return _is_safe_path(key) and (
            _is_regular_key(key) or self._files.get_file_info(path).is_file
        )

    def _path(self, bucket: str, key: str) -> str:
        relative_path = (
            key
            if self._is_in_place(bucket, key)
            else f"{_IRREGULAR_KEY_FOLDER}/{_digest(key)}"
        )
        return f"{self._folder(bucket)}/{relative_path}"

    def read(self, bucket: str, key: str) -> bytes:
        """Read an object's content."""
        return self._get(self._path(bucket, key))

    def write(self, bucket: str, key: str, content: bytes) -> None:
        """Write an object atomically, so readers never see partial content, even after a crash."""
        path = self._path(bucket, key)
        self._put(path, content)
        if not self._is_in_place(bucket, key):
            self._put(path + _LABEL_SUFFIX, key.encode())

    def store(self, objects: DataFrame) -> None:
        """Write each row's ``content`` under its bucket and key."""

        def write_object(row: dict) -> list[dict]:
            self.write(row["bucket"], row["object_key"], row["content"])
            return []

        rows = ensure_parallelism(objects.select("bucket", "object_key", "content"))
        map_files(rows, write_object, "bucket string").count()

    def list_objects(self, buckets: DataFrame, prefix: str) -> DataFrame:
        """List ``bucket`` and ``object_key`` for all objects under a prefix, including empty ones.

        Top-level entries are repartitioned before the recursive listing, so a large bucket is
        listed in parallel.
        """
        prefix = prefix.strip("/")

        def list_top_level(row: dict) -> Iterator[dict]:
            for folder in (
                [prefix, _IRREGULAR_KEY_FOLDER]
                if _is_safe_path(prefix)
                else [_IRREGULAR_KEY_FOLDER]
            ):
                for entry in self._entries(
                    f"{self._folder(row['bucket'])}/{folder}", False
                ):
                    yield {**row, "path": entry.path, "is_file": entry.is_file}

        def list_recursively(top_entry: dict) -> Iterator[dict]:
            paths = [top_entry["path"]]
            if not top_entry["is_file"]:
                paths = [
                    entry.path
                    for entry in self._entries(top_entry["path"], True)
                    if entry.is_file
                ]
            for path in paths:
                key = path.removeprefix(f"{self._folder(top_entry['bucket'])}/")
                if key.startswith(f"{_IRREGULAR_KEY_FOLDER}/") and key.endswith(
                    _LABEL_SUFFIX
                ):
                    key = self._get(path).decode()
                if key.startswith(f"{prefix}/"):
                    yield {"bucket": top_entry["bucket"], "object_key": key}

        num_partitions = buckets.sparkSession.sparkContext.defaultParallelism
        schema = "bucket string, path string, is_file boolean"
        top_entries = map_files(
            buckets.repartition(num_partitions, "bucket"), list_top_level, schema
        )
        return map_files(
            top_entries.repartition(num_partitions, "path"),
            list_recursively,
            "bucket string, object_key string",
        )

    def _entries(self, folder: str, recursive: bool) -> list[fs.FileInfo]:
        selector = fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
        return self._files.get_file_info(selector)

    def _get(self, path: str) -> bytes:
        with self._files.open_input_file(path) as source:
            return source.read()

    def _put(self, path: str, content: bytes) -> None:
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid4().hex}.tmp"
        self._files.create_dir(folder)
        try:
            with self._files.open_output_stream(temp_path) as sink:
                sink.write(content)
            self._files.move(temp_path, path)
        except OSError:
            with suppress(OSError):
                self._files.delete_file(temp_path)
            raise
