"""A log of small commit files that makes several changes count at once.

Parquet folders can be written in any number before they mean anything: only what the
newest commit names is part of a table.  A commit is a numbered JSON file that appears
whole or not at all, so a run that stops leaves the last commit as it was, and of two
runs that finish at the same time the second one builds on the first.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_LOCK = threading.Lock()  # a local file system cannot refuse to overwrite


class CommitLog:
    """The commits in ``folder``, on any storage that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm, self._gateway = spark._jvm, spark.sparkContext._gateway
        self._fs = self._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self.folder = folder

    def _path(self, name: str):
        return self._fs.Path(f"{self.folder}/{name}")

    def latest(self) -> tuple[int, dict]:
        """Number and content of the newest commit; (0, {}) before the first."""
        files = self._path("x").getFileSystem(self._conf)
        found = sorted(f.getPath().getName() for f in files.globStatus(self._path("*.json")) or [])
        if not found:
            return 0, {}
        stream = files.open(self._path(found[-1]))
        try:
            return int(found[-1].removesuffix(".json")), json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _add(self, number: int, content: dict) -> bool:
        """Writes a commit, unless there is one of that number."""
        draft, final = self._path(f"_{uuid.uuid4().hex}"), self._path(f"{number:012d}.json")
        files = draft.getFileSystem(self._conf)
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(content, sort_keys=True), "utf-8"))
        out.close()
        with _LOCK:
            if not files.exists(final):
                kind = getattr(self._fs, "Options$Rename")
                options = self._gateway.new_array(kind, 1)
                options[0] = kind.NONE
                try:
                    self._fs.FileContext.getFileContext(final.toUri(), self._conf).rename(draft, final, options)
                    return True
                except Py4JJavaError as e:
                    if "FileAlreadyExistsException" not in str(e.java_exception):
                        raise
        files.delete(draft, False)
        return False

    def change(self, edit: Callable[[dict], dict]) -> dict:
        """Commits what ``edit`` makes of the newest commit, again from the start when another one came first."""
        while True:
            number, content = self.latest()
            content = edit(content)
            if self._add(number + 1, content):
                return content
