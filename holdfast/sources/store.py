"""Versioned storage for result tables.

Each write goes to a new numbered subdirectory of its table and is committed only when Spark adds the ``_SUCCESS``
marker. An interrupted job therefore leaves the last committed version readable, overwrites are atomic, and nothing is
ever deleted. Subdirectories are grouped in hundreds to keep finding the latest commits fast for long-running streams.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import dropwhile, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from holdfast.runtime import (
    in_parallel,
    create_local_dataframe,
    materialize,
    get_checkpoint_dir,
)

# A table with a merge function is compacted after this many appends.
MAX_APPENDS = 16

# Minimum bucket count and target bucket size for upserted tables.
MIN_BUCKETS = 4
ROWS_PER_BUCKET = 1_000_000

# Approximate maximum number of rows that each task merges and writes in a large upsert.
ROWS_PER_TASK = 125_000

# Maximum number of upsert keys to broadcast.
FEW_KEYS = 500_000

_BUCKET_NAME_PATTERN = re.compile(r"bucket_of_(\d+)=\d+")
_WRITE_NAME_PATTERN = re.compile(r"(\d+)-(whole|added|buckets)(?:-(.+))?")
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Supports any Hadoop-compatible file system."""
    hadoop_path, fs = _get_path_and_fs(spark, path)
    return fs.exists(hadoop_path)


def get_path_fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return the modification time, file count and total size of ``path`` for change detection."""
    hadoop_path, fs = _get_path_and_fs(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )


def hash_bucket(key: str, n_buckets: int) -> Column:
    """Return the hash bucket of ``key`` as a column whose name encodes the bucket count."""
    return pmod(xxhash64(key), lit(n_buckets)).alias(f"bucket_of_{n_buckets}")


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]


def _list_dir(spark: SparkSession, path: str) -> list[str]:
    hadoop_path, fs = _get_path_and_fs(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def _get_path_and_fs(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


class _Commit(NamedTuple):
    number: int
    kind: str
    tag: str | None
    folder: str


@dataclass
class StoredTable:
    """A result table consisting of its latest full snapshot plus any later appends and bucket rewrites.

    ``merge`` combines appended rows with existing rows, for example by summing counts.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    merge: Callable[[DataFrame], DataFrame] | None = None
    schema: StructType | str | None = None

    def folders(self) -> list[str]:
        """Return the data directories of the current table version, for use by external readers."""
        folders_by_name = {}
        for commit in self._current_writes():
            buckets = [
                name
                for name in _list_dir(self.spark, commit.folder)
                if _BUCKET_NAME_PATTERN.fullmatch(name)
            ]
            for folder in [f"{commit.folder}/{name}" for name in buckets] or [
                commit.folder
            ]:
                folders_by_name.setdefault(_basename(folder), folder)
        return list(folders_by_name.values())

    def superseded(self) -> list[str]:
        """Return the directories superseded by a later full snapshot, which a retention job may delete."""
        commits = dropwhile(
            lambda commit: commit.kind != "whole" or not self._is_complete(commit),
            self._writes(),
        )
        return [commit.folder for commit in islice(commits, 1, None)]

    def read(self) -> DataFrame:
        """Read the current table version. A table that was never written is empty if it has a declared schema."""
        folders = self.folders()
        if not folders and self.schema is None:
            raise FileNotFoundError(f"No complete table is stored at {self.path}.")
        df = self._load(folders)
        return self.merge(df) if self.merge and len(folders) > 1 else df

    def tags(self) -> Iterator[str]:
        """Return the tags of completed commits, newest first."""
        return (
            commit.tag
            for commit in self._writes()
            if commit.tag and self._is_complete(commit)
        )

    def replace(
        self, rows: DataFrame, tag: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the data read back from storage."""
        return self._load([self._write(rows, "whole", tag, partition_by)])

    def add(self, rows: DataFrame, tag: str, look_back: int | None = None) -> None:
        """Append ``rows`` unless ``tag`` is among the last ``look_back`` committed tags (all tags by default)."""
        if tag in islice(self.tags(), look_back):
            return
        if self.merge and len(folders := self.folders()) % MAX_APPENDS == 0:
            self._write(
                self.merge(rows.unionByName(self._load(folders)) if folders else rows),
                "whole",
                tag,
            )
        else:
            self._write(rows, "added", tag)

    def upsert(
        self,
        rows: DataFrame,
        tag: str,
        key: str,
        newest: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``rows`` into the table, using ``newest`` to deduplicate to one row per ``key``.

        Only the affected hash buckets are rewritten. Unless the update is too large to broadcast its keys, unmatched
        existing rows are copied without a shuffle.
        """
        updates_df = materialize(newest(rows))
        folders = self.folders()
        self.schema = updates_df.schema
        bucket_match = (
            _BUCKET_NAME_PATTERN.fullmatch(_basename(folders[0])) if folders else None
        )
        n_buckets = int(bucket_match[1]) if bucket_match else 1
        bucket_counts = (
            updates_df.groupBy(hash_bucket(key, n_buckets)).count().collect()
        )
        if not bucket_counts:
            return
        affected_buckets = {
            f"bucket_of_{n_buckets}={bucket}" for bucket, _ in bucket_counts
        }
        n_updates = sum(count for _, count in bucket_counts)
        # Periodic full compaction bounds the number of commits a reader must scan and lets the bucket count grow.
        if (
            is_partial_rewrite := bucket_match
            and len(affected_buckets) < n_buckets
            and len(self._current_writes()) < max(n_buckets, MAX_APPENDS)
        ):
            existing_df = self._load(
                [folder for folder in folders if _basename(folder) in affected_buckets]
            )
        else:
            existing_df = self._load(folders)
            n_buckets = max(
                math.ceil((existing_df.count() + n_updates) / ROWS_PER_BUCKET),
                MIN_BUCKETS,
            )

        if n_updates <= FEW_KEYS:
            matched_df, unmatched_df = (
                existing_df.join(broadcast(updates_df.select(key)), key, how)
                for how in ("left_semi", "left_anti")
            )
            merged_df = newest(updates_df.unionByName(matched_df)).unionByName(
                unmatched_df
            )
        else:
            rows_per_bucket = (existing_df.count() + n_updates) / (
                len(affected_buckets) if is_partial_rewrite else n_buckets
            )
            # Use a multiple of the bucket count so that each task holds rows from only one bucket.
            n_tasks = n_buckets * math.ceil(rows_per_bucket / ROWS_PER_TASK)
            merged_df = newest(
                updates_df.unionByName(existing_df).repartition(n_tasks, key)
            )
            merged_df = merged_df.repartitionById(
                n_tasks, hash_bucket(key, n_tasks).cast("int")
            )
        bucketed_df = merged_df.select("*", hash_bucket(key, n_buckets))
        self._write(
            bucketed_df,
            "buckets" if is_partial_rewrite else "whole",
            tag,
            bucketed_df.columns[-1:],
        )
        self.schema = updates_df.schema

    def _writes(self) -> Iterator[_Commit]:
        """Yield all commits, including incomplete ones, newest first."""
        for group in sorted(
            filter(str.isdigit, _list_dir(self.spark, self.path)), key=int, reverse=True
        ):
            matches = filter(
                None,
                map(
                    _WRITE_NAME_PATTERN.fullmatch,
                    _list_dir(self.spark, f"{self.path}/{group}"),
                ),
            )
            commits = (
                _Commit(
                    int(match[1]), match[2], match[3], f"{self.path}/{group}/{match[0]}"
                )
                for match in matches
            )
            yield from sorted(commits, key=lambda commit: -commit.number)

    def _current_writes(self) -> list[_Commit]:
        active_commits = []
        for commit in filter(self._is_complete, self._writes()):
            active_commits.append(commit)
            if commit.kind == "whole":
                break
        return active_commits

    def _is_complete(self, commit: _Commit) -> bool:
        return exists(self.spark, f"{commit.folder}/_SUCCESS")

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        tag: str | None,
        partition_by: Sequence[str] = (),
    ) -> str:
        commit_number = next((commit.number for commit in self._writes()), 0) + 1
        folder = (
            f"{self.path}/{commit_number // 100:04d}/{commit_number:06d}-{kind}"
            + (f"-{tag}" if tag else "")
        )
        options = {
            **_FORMAT_OPTIONS[self.file_format],
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        writer = (rows.coalesce(1) if rows.isLocal() else rows).write
        writer.save(
            folder, self.file_format, partitionBy=list(partition_by) or None, **options
        )
        self.schema = rows.schema
        return folder

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.load(
            folders, self.file_format, self.schema, **_FORMAT_OPTIONS[self.file_format]
        )


class Output:
    """A job's output directory. Defaults to a unique directory per run under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder or f"{get_checkpoint_dir(spark)}/results/{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output directory."""
        return f"{self.folder}/{name}"

    def below(self, name: str) -> "Output":
        """Return an ``Output`` for the subdirectory ``name``."""
        return Output(self.spark, self.path(name))

    def table(self, name: str, file_format: str = "parquet", **settings) -> StoredTable:
        """Return the ``StoredTable`` called ``name`` in the output directory."""
        return StoredTable(self.spark, self.path(name), file_format, **settings)

    def publish(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table and return the data read back from storage."""
        return self.table(name, file_format).replace(rows)

    def publish_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and overwrite several independent tables concurrently."""
        published_dfs = in_parallel(
            self.spark, lambda name: self.publish(name, builders[name]()), builders
        )
        return dict(zip(builders, published_dfs))
