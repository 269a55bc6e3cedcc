"""Tables kept in a folder per business date, replaced day by day under the eyes of their readers.

Every write puts its days into a folder of its own, ``write=<id>/business_date=YYYY-MM-DD``.  A small text
file then names the current folder of each day; files of this kind are numbered in ``_days``, and the
greatest number counts.  It appears by a single rename, so a reader sees all days before a write or all days
after it, and a writer that stops on the way has changed nothing.  Days that a write does not replace keep
their files.  One writer at a time may change a table.

A folder without ``_days`` is read as plain day folders, and its days stay where they are until they are
replaced.  Replaced folders are left in place for readers that still use them; ``superseded`` names them for
the storage's own retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dayledger.sinks.files import FileSystem

DAY = "business_date"
POINTERS = "_days"


def day_folder(day) -> str:
    return f"{DAY}={day.isoformat()}"


def _plain(names: Iterable[str]) -> list[str]:
    return [name for name in names if name.startswith(f"{DAY}=")]


def current_days(spark: SparkSession, root: str) -> dict[str, str]:
    """The current folder of each day, relative to ``root``, by the day's folder name."""
    fs = FileSystem(spark, root)
    pointers = fs.list_files(f"{root}/{POINTERS}")
    numbers = [name for name in pointers if name.isdigit()]
    if not numbers:
        return {name: name for name in _plain(fs.list_dirs(root))}
    folders = fs.read_text(f"{root}/{POINTERS}/{max(numbers)}").splitlines()
    return {folder.rsplit("/", 1)[-1]: folder for folder in folders}


def read_days(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All current rows; a missing or empty table has none."""
    folders = current_days(spark, root).values()
    found = spark.createDataFrame([], schema)
    for level in (0, 1):
        paths = [f"{root}/{folder}" for folder in folders if folder.count("/") == level]
        if paths:
            rows = spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.names)
            found = rows if found.isLocal() else found.unionByName(rows)
    return found


def replace_days(spark: SparkSession, rows: DataFrame, root: str, days: Iterable[str] | None = None) -> None:
    """Replace the named day folders by the rows of ``rows``; days without rows end empty.

    With ``days`` None all days are replaced.  Rows of a day are brought together first, so a day gets few files.
    """
    fs = FileSystem(spark, root)
    before = current_days(spark, root)
    written = f"write=w{uuid.uuid4().hex[:12]}"
    rows.write.mode("overwrite").partitionBy(DAY).parquet(f"{root}/{written}")
    found = {name: f"{written}/{name}" for name in _plain(fs.list_dirs(f"{root}/{written}"))}
    replaced = set(before) if days is None else set(days)
    after = {name: folder for name, folder in before.items() if name not in replaced} | found
    numbers = [int(name) for name in fs.list_files(f"{root}/{POINTERS}") if name.isdigit()]
    staged = f"{root}/{POINTERS}/.{written}"
    fs.write_text(staged, "\n".join(after[name] for name in sorted(after)))
    fs.rename(staged, f"{root}/{POINTERS}/{max(numbers, default=0) + 1:012d}")


def superseded(spark: SparkSession, root: str) -> list[str]:
    """Day folders, relative to ``root``, that no longer hold the current rows of their day."""
    fs = FileSystem(spark, root)
    writes = [name for name in fs.list_dirs(root) if name.startswith("write=")]
    folders = _plain(fs.list_dirs(root)) + [f"{write}/{day}" for write in writes for day in _plain(fs.list_dirs(f"{root}/{write}"))]
    return sorted(set(folders) - set(current_days(spark, root).values()))
