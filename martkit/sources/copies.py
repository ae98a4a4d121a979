"""Copying a table's files as they are, in parallel tasks."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: The marker of a complete write; it is copied after all other files.
DONE = "_SUCCESS"


def _store(uri: str) -> tuple[fs.FileSystem, str] | None:
    """The store of a file and the file's path there, None if this worker cannot reach such a store."""
    try:
        return fs.FileSystem.from_uri(uri)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, ImportError, OSError):
        return None


def _copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies (source, target) pairs; says of each whether its stores can be reached.

    A copy gets its name once it is whole, so a task that is lost or runs twice does no harm.
    """
    for batch in batches:
        done = []
        for source, target in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            old, new = _store(source), _store(target)
            done.append(old is not None and new is not None)
            if done[-1]:
                folder, name = posixpath.split(new[1])
                part = f"{folder}/.{name}.{uuid.uuid4().hex}"
                new[0].create_dir(folder, recursive=True)
                fs.copy_files(old[1], part, source_filesystem=old[0], destination_filesystem=new[0])
                new[0].move(part, new[1])
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.bool_())], names=["copied"])


def copy_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Copies all files under ``source`` to the new folder ``target``, byte by byte.

    Only names pass through the driver.  Returns False, with ``target`` not complete, if the
    workers cannot reach the store by themselves; the caller then has to copy rows.
    """
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    root, goal = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    store = root.getFileSystem(conf)
    # Paths without their scheme are compared: a store may list as file:///a what was named file:/a.
    start, end = store.makeQualified(root).toUri().getRawPath(), store.makeQualified(goal).toUri().toString()
    files, found = [], store.listFiles(root, True)
    while found.hasNext():
        name = found.next().getPath().toUri()
        if posixpath.basename(name.getRawPath()) != DONE:
            files.append((name.toString(), end + name.getRawPath()[len(start) :]))
    if files:
        tasks = min(len(files), 8 * spark.sparkContext.defaultParallelism)
        pairs = spark.createDataFrame(files, "source string, target string").repartition(tasks)
        if not pairs.mapInArrow(_copy, "copied boolean").agg(F.min("copied")).first()[0]:
            return False
    goal.getFileSystem(conf).create(jvm.org.apache.hadoop.fs.Path(f"{target}/{DONE}"), True).close()
    return True
