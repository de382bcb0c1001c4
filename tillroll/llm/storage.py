"""Intermediate results kept in the shared checkpoint folder.

An operator that reads one of its own results several times writes it once as
Parquet and reads it back.  A lost executor then costs a re-read, not a
recomputation, and the lineage stays short however many steps follow.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.catalog import scratch_folder, stored

__all__ = ["mounted_folder", "stored", "unused_name"]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def mounted_folder(spark: SparkSession, purpose: str, folder: str | None = None) -> str:
    """A new folder, as a plain path, that the driver and every worker can open.

    Memory-mapped files need a mounted file system.  ``folder`` names one; by
    default the session's checkpoint folder is used, which must then be a
    ``file:`` path on storage that all machines share.
    """
    location = urlparse(folder or scratch_folder(spark, purpose))
    if location.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need a mounted shared folder, not {location.geturl()}")
    os.makedirs(location.path, exist_ok=True)
    return location.path
