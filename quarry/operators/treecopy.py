"""Distributed directory-tree listing and byte-for-byte copy.

The tree is listed one directory level per round: each round is a Spark job
whose tasks list the directories found by the previous round, so listing a
tree with millions of directories never runs on the driver. Each level is
written to the job's work folder and read back, which cuts the lineage and
keeps a lost executor from forcing earlier levels to be listed again.

Files are copied by tasks that stream bytes from source to target through
``pyarrow.fs`` (local disks, HDFS, S3 and GCS alike). A copy is written under
a temporary name beside its target, read back for its MD5 and renamed only if
its bytes are those of the source, so a task that dies halfway never leaves
half a file under the final name. Every directory, empty ones included, is
created before any file is copied. Each file gets one status row; failures are
recorded, never raised inside a task, so every other file is still copied. The
status rows are saved once; the job then fails if any file failed, unless
errors are ignored.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "rel_path string, is_dir boolean, size bigint"
TIMED_SCHEMA = LISTING_SCHEMA + ", modified bigint"
STATUS_SCHEMA = "rel_path string, size bigint, md5 string, status string, error string"
CHUNK = 8 << 20
ROWS_PER_FRAME = 10_000
COMPARED_BYTES = 64 << 20


class CopyFailedError(RuntimeError):
    """Raised after the status rows are saved when files failed to copy."""

    def __init__(self, failed: int, status_path: str):
        super().__init__(f"{failed} file(s) failed to copy; status rows at {status_path}")
        self.failed = failed
        self.status_path = status_path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and without ``.`` and ``..`` steps, as
    Spark itself resolves it: without a scheme, on the default file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    filesys = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return filesys.makeQualified(hadoop_path).toString()


def filesystem(uri: str):
    """(pyarrow filesystem, path) for a local path or a qualified one."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    scheme, rest = uri.split("://", 1)
    host, _, path = rest.partition("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    # Only the root is read as a URI, so names may hold spaces, % and #.
    filesys, base = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return filesys, f"{base.rstrip('/')}/{path}"


def _join(root: str, rel: str) -> str:
    return f"{root.rstrip('/')}/{rel}" if rel else root.rstrip("/")


def _listed(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["rel_path", "is_dir", "size", "modified"])


def _list_children(root: str, timed: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesys, base = filesystem(root)
        for b in batches:
            rows = []
            for rel in b["rel_path"]:
                sel = pafs.FileSelector(_join(base, rel), recursive=False)
                for info in filesys.get_file_info(sel):
                    child = f"{rel}/{info.base_name}" if rel else info.base_name
                    is_dir = info.type == pafs.FileType.Directory
                    rows.append((child, is_dir, 0 if is_dir else int(info.size), (info.mtime_ns or 0) // 1_000_000))
                    if len(rows) == ROWS_PER_FRAME:
                        yield _listed(rows) if timed else _listed(rows).drop(columns="modified")
                        rows = []
            yield _listed(rows) if timed else _listed(rows).drop(columns="modified")

    return run


def list_tree(spark: SparkSession, root: str, work: str, parallelism: int | None = None, timed: bool = False) -> DataFrame:
    """Every directory and file below ``root`` as (rel_path, is_dir, size),
    listed level by level until a level holds no directories. Levels are
    stored under ``work``. ``timed`` adds ``modified``, the modification time in
    whole milliseconds since 1970."""
    parallelism = parallelism or spark.sparkContext.defaultParallelism
    root = qualified(spark, root)
    frontier = spark.createDataFrame([("",)], "rel_path string")
    level = 0
    while True:
        out = f"{work}/level-{level}"
        frontier.repartition(parallelism).mapInPandas(_list_children(root, timed), TIMED_SCHEMA if timed else LISTING_SCHEMA).write.parquet(out)
        listed = spark.read.parquet(out)
        frontier = listed.where("is_dir").select("rel_path")
        if frontier.isEmpty():
            break
        level += 1
    return spark.read.parquet(*[f"{work}/level-{i}" for i in range(level + 1)])


def _make_dirs(target: str, ignore_errors: bool = False):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesys, base = filesystem(target)
        for b in batches:
            for rel in b["rel_path"]:
                try:
                    filesys.create_dir(_join(base, rel), recursive=True)
                except OSError:
                    if not ignore_errors:
                        raise
            yield pd.DataFrame({"n": [len(b)]})

    return run


def _digest(filesys, path: str) -> tuple[int, str]:
    """(size, MD5) of a stored file."""
    h, n = hashlib.md5(), 0
    with filesys.open_input_stream(path, compression=None) as stored:
        while chunk := stored.read(CHUNK):
            h.update(chunk)
            n += len(chunk)
    return n, h.hexdigest()


def copy_file(src_fs, src: str, dst_fs, dst: str, keep_time: bool = False) -> tuple[int, str]:
    """Copy one file and return (size, MD5) of the stored copy. ``dst`` is
    replaced only by a complete copy. ``keep_time`` gives it the modification time
    of its source, which only mounted file systems allow."""
    folder, _, name = dst.rpartition("/")
    partial = f"{folder}/.{uuid.uuid4().hex}.partial"
    try:
        h = hashlib.md5()
        with src_fs.open_input_stream(src, compression=None) as i, dst_fs.open_output_stream(partial, compression=None) as o:
            while chunk := i.read(CHUNK):
                h.update(chunk)
                o.write(chunk)
        stored = _digest(dst_fs, partial)
        if stored[1] != h.hexdigest():
            raise OSError(f"the stored copy of {name} differs from its source")
        if keep_time:
            modified = src_fs.get_file_info(src).mtime_ns
            os.utime(partial, ns=(modified, modified))
        dst_fs.move(partial, dst)
        return stored
    except Exception:
        try:
            dst_fs.delete_file(partial)
        except OSError:
            pass  # the copy broke off before the file was made
        raise


def _copy_files(source: str, target: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, src_base = filesystem(source)
        dst_fs, dst_base = filesystem(target)
        for b in batches:
            rows = []
            for rel in b["rel_path"]:
                try:
                    n, md5 = copy_file(src_fs, _join(src_base, rel), dst_fs, _join(dst_base, rel))
                    rows.append((rel, n, md5, "copied", None))
                except Exception as e:  # recorded as the file's status
                    rows.append((rel, None, None, "failed", f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(rows, columns=["rel_path", "size", "md5", "status", "error"])

    return run


def _inside(path: str, root: str) -> bool:
    p, r = path.rstrip("/") + "/", root.rstrip("/") + "/"
    return p.startswith(r)


def copy_tree(
    spark: SparkSession,
    source: str,
    target: str,
    work: str,
    max_tasks: int = 1,
    ignore_errors: bool = False,
) -> DataFrame:
    """Copy the tree under ``source`` to ``target`` in at most ``max_tasks``
    tasks and return the saved status rows (rel_path, size, md5, status,
    error), one per file. Raises ``CopyFailedError`` after saving them when
    a file failed, unless ``ignore_errors``."""
    if not isinstance(max_tasks, int) or max_tasks < 1:
        raise ValueError("max_tasks must be a positive integer")
    source, target = qualified(spark, source), qualified(spark, target)
    if _inside(target, source):
        raise ValueError("the target must not lie inside the source")
    listing = list_tree(spark, source, f"{work}/listing", max_tasks)
    dirs = listing.where("is_dir").select("rel_path")
    dirs.repartition(max_tasks).mapInPandas(_make_dirs(target), "n bigint").write.format("noop").mode("overwrite").save()
    files = listing.where(~F.col("is_dir")).select("rel_path")
    status_path = f"{work}/status"
    files.repartition(max_tasks).mapInPandas(_copy_files(source, target), STATUS_SCHEMA).write.parquet(status_path)
    status = spark.read.parquet(status_path)
    failed = status.where(F.col("status") == "failed").count()
    if failed and not ignore_errors:
        raise CopyFailedError(failed, status_path)
    return status


def status_counts(status: DataFrame) -> DataFrame:
    """(status, files): number of files per status."""
    return status.groupBy("status").agg(F.count(F.lit(1)).alias("files"))


def _update_files(source: str, target: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, src_base = filesystem(source)
        dst_fs, dst_base = filesystem(target)
        for b in batches:
            rows = []
            for rel, same in zip(b["rel_path"], b["same"]):
                src, dst = _join(src_base, rel), _join(dst_base, rel)
                try:
                    found = _digest(dst_fs, dst) if same else copy_file(src_fs, src, dst_fs, dst, keep_time=True)
                    rows.append((rel, *found, "skipped" if same else "copied", None))
                except Exception as e:  # recorded as the file's status
                    rows.append((rel, None, None, "failed", f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(rows, columns=["rel_path", "size", "md5", "status", "error"])

    return run


def update_tree(
    spark: SparkSession,
    source: str,
    target: str,
    work: str,
    max_tasks: int = 1,
    ignore_errors: bool = False,
) -> DataFrame:
    """Bring the copy ``target`` of the tree ``source`` up to date, in at most
    ``max_tasks`` tasks.

    A file is copied if the target has none at its path, or one of another size or
    modification time (in whole milliseconds); else it is skipped, even if its bytes
    differ (:func:`compare_trees` finds those). A copy takes its source's time, so a
    second run copies nothing. Missing directories are made, and what only the target
    holds stays. Both trees must lie on mounted file systems, as stores of other
    kinds don't let a writer set the time.

    Returns the saved status rows of :func:`copy_tree`, with the status ``copied``,
    ``skipped`` or ``failed`` for every file of the source. A file fails where the
    target has a directory in its place, or a file in place of its directory. Raises
    ``CopyFailedError`` after saving the rows if a file failed, unless
    ``ignore_errors``."""
    if not isinstance(max_tasks, int) or max_tasks < 1:
        raise ValueError("max_tasks must be a positive integer")
    source, target = qualified(spark, source), qualified(spark, target)
    if _inside(target, source):
        raise ValueError("the target must not lie inside the source")
    if "LocalFileSystem" not in type(filesystem(target)[0]).__name__:
        raise ValueError("the target must lie on a mounted file system, which keeps given modification times")
    root = spark.createDataFrame([("",)], "rel_path string")
    root.mapInPandas(_make_dirs(target), "n bigint").write.format("noop").mode("overwrite").save()
    wanted = list_tree(spark, source, f"{work}/source", max_tasks, timed=True)
    present = list_tree(spark, target, f"{work}/target", max_tasks, timed=True)
    dirs = wanted.where("is_dir").join(present.where("is_dir"), "rel_path", "left_anti").select("rel_path")
    dirs.repartition(max_tasks).mapInPandas(_make_dirs(target, True), "n bigint").write.format("noop").mode("overwrite").save()

    keys = ["rel_path", "size", "modified"]
    kept = present.where(~F.col("is_dir")).select(*keys, F.lit(True).alias("same"))
    files = wanted.where(~F.col("is_dir")).join(kept, keys, "left").select("rel_path", F.coalesce("same", F.lit(False)).alias("same"))
    status_path = f"{work}/status"
    files.repartition(max_tasks).mapInPandas(_update_files(source, target), STATUS_SCHEMA).write.parquet(status_path)
    status = spark.read.parquet(status_path)
    failed = status.where(F.col("status") == "failed").count()
    if failed and not ignore_errors:
        raise CopyFailedError(failed, status_path)
    return status


def _compare_ranges(source: str, target: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides = [filesystem(source), filesystem(target)]
        for b in batches:
            differ = []
            for rel, start in zip(b["rel_path"], b["start"]):
                left, right = (files.open_input_file(_join(base, rel)) for files, base in sides)
                with left, right:
                    left.seek(start)
                    right.seek(start)
                    done = 0
                    while done < COMPARED_BYTES and (a := left.read(CHUNK)) == (c := right.read(CHUNK)) and a:
                        done += len(a)
                    if done < COMPARED_BYTES and a != c:
                        differ.append(rel)
            yield pd.DataFrame({"rel_path": pd.Series(differ, dtype=str)})

    return run


def compare_trees(spark: SparkSession, source: str, target: str, work: str) -> DataFrame:
    """Every path at which two trees differ: ``rel_path``, ``difference``,
    ``source_size`` and ``target_size``.

    ``difference`` is ``missing`` (only in the source), ``extra`` (only in the
    target), ``kind`` (a file here, a directory there) or ``content``. Sizes are 0
    for directories and null where the path is absent. Modification times don't
    matter: files of equal size are read and compared in ranges of 64 MB, so several
    tasks share a large file. Equal trees give no rows. Neither tree is changed."""
    source, target = qualified(spark, source), qualified(spark, target)
    left, right = (
        list_tree(spark, root, f"{work}/{side}").select("rel_path", F.col("is_dir").alias(f"{side}_dir"), F.col("size").alias(f"{side}_size"))
        for root, side in ((source, "source"), (target, "target"))
    )
    both = left.join(right, "rel_path", "full")
    difference = (
        F.when(F.col("target_dir").isNull(), "missing")
        .when(F.col("source_dir").isNull(), "extra")
        .when(F.col("source_dir") != F.col("target_dir"), "kind")
        .when(F.col("source_size") != F.col("target_size"), "content")
    )
    both.withColumn("difference", difference).write.parquet(f"{work}/paths")
    paths = spark.read.parquet(f"{work}/paths")
    alike = paths.where("difference is null and not source_dir and source_size > 0")
    ranges = alike.select("rel_path", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("source_size") - 1, F.lit(COMPARED_BYTES).cast("bigint"))).alias("start"))
    tasks = spark.sparkContext.defaultParallelism
    found = ranges.repartition(tasks, "rel_path", "start").mapInPandas(_compare_ranges(source, target), "rel_path string").distinct()
    content = paths.join(found, "rel_path").withColumn("difference", F.lit("content"))
    return paths.where("difference is not null").unionByName(content).select("rel_path", "difference", "source_size", "target_size")
