"""Detection of unused output folders that are safe to delete.

Age-based retention is unsafe: an upserted table still references old versions for its unchanged partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from tallywheel.sources.files import Files
from tallywheel.sources.partitioned_table import PARTITION, get_partition_folders
from tallywheel.sources.versions import VERSION_FOLDER_PATTERN, Versions
from tallywheel.sources.workspace import SUPERSEDED


def find_unused_folders(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield folders under ``root`` that no current table references. Releases and model versions are always kept.

    Folders newer than a table's latest commit are excluded, as a running job may still be writing to them.
    """
    fs = Files(spark, root)
    yield from _find_unused_versions(fs, Versions(spark, root))
    yield from (
        f"{root}/{SUPERSEDED}/{name}"
        for name in sorted(fs.names(f"{root}/{SUPERSEDED}"))
    )
    for name in sorted(fs.names(root)):
        if (
            not name.startswith("_")
            and not VERSION_FOLDER_PATTERN.fullmatch(name)
            and fs.is_folder(f"{root}/{name}")
        ):
            yield from find_unused_folders(spark, f"{root}/{name}")


def _find_unused_versions(fs: Files, versions: Versions) -> list[str]:
    latest = versions.latest()
    if latest is None:
        return []
    older_paths = {
        number: versions.path_of(number)
        for number in versions.numbers()
        if number < latest.number
    }
    if "layout" in latest.facts:
        entries = (
            (path, name) for path in older_paths.values() for name in fs.names(path)
        )
        partition_paths = {
            f"{path}/{name}"
            for path, name in entries
            if name.startswith(f"{PARTITION}=")
        }
        return sorted(
            partition_paths.difference(
                get_partition_folders(versions, latest.facts["layout"])
            )
        )
    if "file_format" in latest.facts:
        return list(older_paths.values())
    return [
        path for number, path in older_paths.items() if versions.get(number) is None
    ]
