"""Derived tables that several jobs read, built once for each state of their input."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from riskweave.session import job_dir
from riskweave.sources.snapshots import file_system


def input_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A tag that changes when a table at ``paths`` is written anew or gains or loses files."""
    seen = []
    for path in paths:
        fs, root = file_system(spark, path)
        content = fs.getContentSummary(root)
        written = fs.getFileStatus(root).getModificationTime()
        seen.append((path.rstrip("/"), written, content.getFileCount(), content.getLength()))
    return hashlib.sha1(repr(seen).encode()).hexdigest()[:12]


def finished_build(spark: SparkSession, base: str, last: str) -> str | None:
    """The folder below ``base`` whose table ``last`` is complete, or None."""
    fs, root = file_system(spark, base)
    if not fs.exists(root):
        return None
    for folder in sorted(f"{base}/{status.getPath().getName()}" for status in fs.listStatus(root)):
        if fs.exists(file_system(spark, f"{folder}/{last}/_SUCCESS")[1]):
            return folder
    return None


def built_once(
    spark: SparkSession, name: str, inputs: Sequence[str], last: str, build: Callable[[str], object]
) -> str:
    """The folder with the tables of ``name`` for the present state of ``inputs``.

    If no run has built them yet, ``build(folder)`` does. It writes the table
    ``last`` after all others, so an interrupted build never passes for a
    finished one. Every build has a folder of its own, so runs at the same
    time do not disturb each other.
    """
    base = job_dir(spark, f"{name}/{input_state(spark, inputs)}")
    folder = finished_build(spark, base, last)
    if folder is None:
        folder = f"{base}/{uuid.uuid4().hex}"
        build(folder)
    return folder
