"""Files that Spark tasks write and read in a folder that all of them can reach."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import IO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from paysentry.session import scratch_path


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder below the session's shared checkpoint folder."""
    return scratch_path(spark, f"{kind}/{uuid.uuid4().hex}")


@contextmanager
def writing(folder: str, name: str) -> Iterator[IO[bytes]]:
    """A file that appears under its name only once it is whole.

    A repeated or speculative attempt of a task replaces the file by an equal one.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    unfinished = f"{root}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished, compression=None) as out:
        yield out
    store.move(unfinished, f"{root}/{name}")


def reading(folder: str, name: str) -> IO[bytes]:
    store, root = fs.FileSystem.from_uri(folder)
    return store.open_input_stream(os.path.join(root, name), compression=None)


def spread(files: DataFrame) -> DataFrame:
    """Deal a list of files out to tasks: one each, or a few when there are very many."""
    return files.repartition(max(1, min(files.count(), 10_000)))
