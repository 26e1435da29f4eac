"""Writing and publishing warehouse tables.

A published table is never overwritten.  Every load writes new files and then
adds one small manifest that names the current files of each table; readers follow
the newest manifest.  A load that stops early leaves the warehouse as it was,
and a merge may read the very tables it replaces.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

MANIFESTS = "_manifests"


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_files(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as new files of table ``name``; readers see them once published."""
    path = f"{folder.rstrip('/')}/_tables/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return path


def write_parts(df: DataFrame, folder: str, name: str, part: str) -> dict[str, str]:
    """Write ``df`` as new files of table ``name`` with one folder for each value of the
    column ``part``, which is left out of the files, and return value -> folder.  A load
    can then keep the folders of the values it does not touch."""
    path = f"{folder.rstrip('/')}/_tables/{name}-{uuid.uuid4().hex[:12]}"
    df.hint("rebalance", part).write.partitionBy(part).parquet(path)
    return {part_value(found): f"{path}/{found}" for found in list_folders(df.sparkSession, path)}


def part_value(path: str) -> str:
    """The value that a folder written by ``write_parts`` holds."""
    return path.rsplit("=", 1)[1]


def read_files(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """A table from its manifest entry: one folder, or the list of its parts."""
    return spark.read.parquet(*([files] if isinstance(files, str) else files))


def _manifest_names(spark: SparkSession, folder: str) -> list[str]:
    root, fs = _path(spark, f"{folder.rstrip('/')}/{MANIFESTS}")
    if not fs.exists(root):
        return []
    return sorted(n for n in (s.getPath().getName() for s in fs.listStatus(root)) if n.endswith(".json") and n[0] != ".")


def current_files(spark: SparkSession, folder: str) -> dict[str, str | list[str]]:
    """The files of each published table; empty for a folder without manifests."""
    names = _manifest_names(spark, folder)
    if not names:
        return {}
    text = spark.read.text(f"{folder.rstrip('/')}/{MANIFESTS}/{names[-1]}", wholetext=True).first()[0]
    return json.loads(text)


def publish(spark: SparkSession, folder: str, files: dict[str, str | list[str] | None]) -> None:
    """Make ``files`` the current ones of their tables, all at once; other tables stay, and
    one given as None is no longer published.
    Two loads that publish at the same moment can't both succeed."""
    names = _manifest_names(spark, folder)
    number = int(names[-1].split(".")[0]) + 1 if names else 1
    root = f"{folder.rstrip('/')}/{MANIFESTS}"
    draft, fs = _path(spark, f"{root}/.draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    merged = {name: found for name, found in (current_files(spark, folder) | files).items() if found is not None}
    out.write(bytearray(json.dumps(merged).encode()))
    out.close()
    final, _ = _path(spark, f"{root}/{number:09d}.json")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another load has published to {folder}; run this one again")


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name``: its published files, or ``{folder}/{name}.parquet`` before the first load."""
    return read_files(spark, current_files(spark, folder).get(name, f"{folder.rstrip('/')}/{name}.parquet"))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    marker, fs = _path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(marker))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    root, fs = _path(spark, path)
    if not fs.exists(root):
        return []
    return [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]


def file_states(spark: SparkSession, uris: list[str]) -> list[tuple[str, int, int]]:
    """Each file, as ``DataFrame.inputFiles`` names it, with its size and time of change."""
    jvm, conf, found = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for uri in sorted(uris):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        state = path.getFileSystem(conf).getFileStatus(path)
        found.append((uri, state.getLen(), state.getModificationTime()))
    return found
