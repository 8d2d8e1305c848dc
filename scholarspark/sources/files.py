"""Small steps on shared storage: existence, atomic naming, and the log of a table's states."""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class NameTaken(RuntimeError):
    """Another run gave this name to a file or folder first."""


def _path(spark: SparkSession, path: str):
    """A Hadoop path and the file system that it is on."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if it doesn't exist."""
    p, fs = _path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def publish(spark: SparkSession, written: str, final: str) -> None:
    """Give a written file or folder its final name in one move, unless that name is taken."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    plain = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    target, fs = _path(spark, final)
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    try:
        context.rename(hadoop.Path(written), target, plain)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in str(error.java_exception):
            raise NameTaken(f"{final} was written by another run in the meantime") from error
        raise


class StateLog:
    """Numbered states of a stored table, each a small JSON file; readers go by the highest number.

    A state names the folders that hold the table's rows. Writers add folders
    first and a state last, so readers see a change whole or not at all, and a run
    that breaks off leaves nothing behind but folders that no state names. Of two
    runs that add the same number, the later one fails.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def numbers(self) -> list[int]:
        return [int(n[:-5]) for n in names(self.spark, self.folder) if n.endswith(".json")]

    def read(self, number: int) -> dict:
        p, fs = _path(self.spark, f"{self.folder}/{number:08d}.json")
        stream = fs.open(p)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def last(self) -> tuple[int, dict] | None:
        found = self.numbers()
        return (found[-1], self.read(found[-1])) if found else None

    def add(self, number: int, state: dict) -> None:
        aside = f"{self.folder}/.{uuid.uuid4().hex}"
        p, fs = _path(self.spark, aside)
        stream = fs.create(p, False)
        try:
            stream.write(bytearray(json.dumps(state).encode()))
        finally:
            stream.close()
        publish(self.spark, aside, f"{self.folder}/{number:08d}.json")
