"""Published table snapshots with atomic multi-table commits.

Parquet files cannot be updated in place, so every write goes to a new
folder and a table is the list of folders (segments) its latest commit
names.  Appending adds a segment; replacing names a new one.  A commit is one
small JSON file written last, so readers see all tables of a commit together
or none of them.  Step commits record the progress of
a run, and a run's tables become visible only with its publish commit.

The record of segments is metadata (a few rows per table per commit), so it
is read on the driver; table data is only ever read by Spark.  Input tables
can be named as the first segments without copying them.
"""

from __future__ import annotations

import json
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "commits"
# Marks segments that hold a folder for each value of a column.
_SPLIT = "/split="
# In pieces that hold several runs: the first and last run, by number, that held a row.
FIRST_RUN, LAST_RUN = "_first_run", "_last_run"
_AS_OF = "@run="


def _file_system(spark: SparkSession, path: str):
    """The shared file system that holds ``path``, and the path as it names it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders whose path matches ``pattern``."""
    fs, p = _file_system(spark, pattern)
    return [found.getPath().getName() for found in fs.globStatus(p) or []]


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or folder into ``folder``, which is made if it does not exist."""
    fs, source = _file_system(spark, path)
    _, target = _file_system(spark, f"{folder}/{source.getName()}")
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {path} into {folder}")


def as_of_run(piece: str, number: int) -> str:
    """The path that names a merged piece as one run left it."""
    return f"{piece}{_AS_OF}{number}"


def split_path(path: str) -> tuple[str, int | None]:
    """A segment's folder, and the run it is read as of when it is a merged piece."""
    piece, _, number = path.partition(_AS_OF)
    return piece, int(number) if number else None


class Warehouse:
    """Tables of one deployment, kept under ``root``.

    One writer at a time: an instance reads the commit list once and adds
    its own commits to it as it writes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: list[dict] | None = None

    # Commits ---------------------------------------------------------------

    def _commits(self) -> list[dict]:
        """All commits, oldest first; read once, then kept up to date by this writer."""
        if self._known is None:
            path = f"{self.root}/{COMMITS}"
            if not path_exists(self.spark, path):
                self._known = []
            else:
                lines = self.spark.read.option("pathGlobFilter", "*.json").text(path).collect()
                self._known = sorted((json.loads(r.value) for r in lines), key=lambda c: c["commit_id"])
        return list(self._known)

    def _record(self, run_id: str, step: str, kind: str, state: dict[str, list[str]], **more) -> None:
        """Write a commit under another name first, so that its file is never seen half written."""
        known = self._commits()
        commit = {"commit_id": f"{time.time_ns():020d}", "run_id": run_id, "step": step, "kind": kind, "state": state, **more}
        fs, unfinished = _file_system(self.spark, f"{self.root}/{COMMITS}/{commit['commit_id']}.unfinished")
        out = fs.create(unfinished, False)
        out.write(json.dumps(commit).encode())
        out.close()
        if not fs.rename(unfinished, unfinished.getParent().suffix(f"/{commit['commit_id']}.json")):
            raise OSError(f"commit {commit['commit_id']} of run {run_id} could not be written")
        self._known = [*known, commit]

    def _since_reset(self) -> list[dict]:
        """The commits that still count: the latest reset and those after it."""
        commits = self._commits()
        resets = [i for i, c in enumerate(commits) if c["kind"] == "reset"]
        return commits[resets[-1]:] if resets else commits

    def published(self) -> dict[str, list[str]]:
        """Table name -> segment paths of the latest publish or reset."""
        for c in reversed(self._since_reset()):
            if c["kind"] in ("publish", "reset", "merge"):
                return dict(c["state"])
        return {}

    def published_runs(self) -> list[str]:
        """The runs published since the last reset, in order; a run's number is its place here."""
        return [c["run_id"] for c in self._since_reset() if c["kind"] == "publish"]

    def tables_of(self, run_id: str) -> dict[str, list[str]]:
        """Table name -> segment paths, as a published run left them."""
        for c in reversed(self._since_reset()):
            if c["kind"] == "merge" and run_id in c["runs"]:
                return dict(c["runs"][run_id])
            if c["kind"] == "publish" and c["run_id"] == run_id:
                return dict(c["state"])
        raise KeyError(f"no published run {run_id}")

    def is_merged(self) -> bool:
        """Whether no run was published since the last merge."""
        kinds = [c["kind"] for c in self._since_reset() if c["kind"] in ("publish", "merge")]
        return kinds[-1:] == ["merge"]

    def publish_merged(self, runs: dict[str, dict[str, list[str]]]) -> None:
        """Publish the merged pieces of every run's tables, in the order of the runs."""
        newest = list(runs)[-1]
        self._record(newest, "merge", "merge", runs[newest], runs=runs)

    def run_progress(self, run_id: str) -> tuple[list[str], dict[str, list[str]] | None]:
        """Steps a run has completed, in order, and the tables after the last one."""
        steps = [c for c in self._since_reset() if c["run_id"] == run_id and c["kind"] == "step"]
        if not steps:
            return [], None
        return [c["step"] for c in steps], dict(steps[-1]["state"])

    def is_published(self, run_id: str) -> bool:
        return any(c["run_id"] == run_id and c["kind"] == "publish" for c in self._since_reset())

    def record_step(self, run_id: str, step: str, state: dict[str, list[str]]) -> None:
        self._record(run_id, step, "step", state)

    def publish(self, run_id: str, state: dict[str, list[str]]) -> None:
        self._record(run_id, "publish", "publish", state)

    def reset(self, run_id: str, tables: list[str], drop: bool = False) -> None:
        """Empty the named tables (``drop``: forget them) in one commit.

        Runs recorded before a reset no longer count: their ids can be used
        again and none of their tables can be reached.  Their files stay
        until the storage is cleaned up.
        """
        # Marks such as how far stock moves were applied go with the rows they describe.
        state = {k: v for k, v in self.published().items() if not k.startswith("@")}
        for name in tables:
            if drop:
                state.pop(name, None)
            else:
                state[name] = []
        self._record(run_id, "reset", "reset", state)

    # Data ------------------------------------------------------------------

    def segment_path(self, table: str, run_id: str, step: str) -> str:
        return f"{self.root}/tables/{table}/run={run_id}/step={step}"

    def write(self, df: DataFrame, table: str, run_id: str, step: str, partition_by: str | None = None) -> str:
        """Write one segment into a new attempt folder and return its path.

        A step that is repeated after a failure writes a new attempt; only the
        attempt a commit names is ever read, and nothing is overwritten.
        """
        path = f"{self.segment_path(table, run_id, step)}/attempt={uuid.uuid4().hex}"
        if partition_by:
            path = f"{path}{_SPLIT}{partition_by}"
            df.write.partitionBy(partition_by).parquet(path)
            return path
        df.write.parquet(path)
        return path

    def read(self, paths: list[str], schema: T.StructType | None = None) -> DataFrame:
        """A table from its segments (an empty table of ``schema`` when none).

        With a ``schema`` every segment is read with it, so a segment that a
        load left empty still reads as a table.  Segments are read in one scan,
        or in two where some are split into partition folders, however many
        runs have added to the table.
        """
        if not paths:
            if schema is None:
                raise ValueError("an empty table needs a schema")
            return self.spark.createDataFrame([], schema)
        merged = [p for p in paths if _AS_OF in p]
        split = [p for p in paths if _SPLIT in p]
        whole = [p for p in paths if p not in split and p not in merged]

        def reader():
            return self.spark.read if schema is None else self.spark.read.schema(schema)

        tables = [reader().parquet(*whole)] if whole else []
        if split:
            tables.append(reader().option("basePath", split[0].partition("/run=")[0]).parquet(*split))
        for piece, number in map(split_path, merged):
            tables.append(self.read_merged(piece, schema).where(F.lit(number).between(F.col(FIRST_RUN), F.col(LAST_RUN))))
        columns = tables[0].columns if schema is None else schema.names
        return reduce(DataFrame.unionByName, [t.select(*columns) for t in tables])

    def holds(self, path: str) -> bool:
        """Whether a segment lies in this warehouse; an input table does not."""
        return path.startswith(f"{self.root}/")

    @staticmethod
    def merged_schema(schema: T.StructType) -> T.StructType:
        return T.StructType([*schema.fields, T.StructField(FIRST_RUN, T.IntegerType()), T.StructField(LAST_RUN, T.IntegerType())])

    def read_merged(self, piece: str, schema: T.StructType) -> DataFrame:
        """All rows of a merged piece with the runs that held them."""
        return self.spark.read.schema(self.merged_schema(schema)).parquet(piece)
