"""Parquet folders with a commit log: readers see the files of the last commit and no others.

New files are written beside the old ones. A small list of all current files,
put in place by one rename, then replaces the list before. So a writer that
stops at any point changes nothing for readers, and partitions can be replaced
while they are read. One writer at a time may use a folder.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tripmart.paths import hadoop_path, remove_own_path
from tripmart.sinks.tables import session_conf

LOG = "_log"
PIECE = "piece_of_partition"
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class CommittedFolder:
    """A Parquet folder at ``path``, partitioned by one column or not at all.

    ``schema`` names all columns, so that an empty folder can be read too. A
    folder of plain Parquet files can be taken over: until the first commit,
    all its files count as committed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str,
                 partition_by: str | None = None):
        self.spark, self.path, self.partition_by = spark, path.rstrip("/"), partition_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._root, self._fs = hadoop_path(spark, self.path)
        self._made: set[str] = set()
        self._replaced: set[str] = set()

    def _hadoop(self, path: str):
        """A path below the folder and its file system."""
        return (self._root.suffix(f"/{path}") if path else self._root), self._fs

    def _listed(self, folder: str) -> dict[str, int]:
        """Sizes of all data files below a folder, by their path in it."""
        root, fs = self._hadoop(folder)
        found, sizes = fs.listFiles(root, True) if fs.exists(root) else None, {}
        start = len(fs.makeQualified(root).toString()) + 1
        while found is not None and found.hasNext():
            file = found.next()
            path = file.getPath().toString()[start:]
            if not any(part.startswith(("_", ".")) for part in path.split("/")):
                sizes[path] = file.getLen()
        return sizes

    def _versions(self) -> list[int]:
        root, fs = self._hadoop(LOG)
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        return sorted(int(name.removesuffix(".json")) for name in names if name[0] not in "._")

    def _state(self) -> dict:
        """The last commit: ``files`` with their sizes, and the last ``batches`` of each stream."""
        versions = self._versions()
        if not versions:
            return {"files": self._listed(""), "batches": {}}
        path, fs = self._hadoop(f"{LOG}/{versions[-1]}.json")
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, state: dict) -> None:
        version = ([-1] + self._versions())[-1] + 1
        written, fs = self._hadoop(f"{LOG}/.{uuid.uuid4().hex}")
        stream = fs.create(written)
        stream.write(json.dumps(state).encode())
        stream.close()
        self._rename(f"{LOG}/{written.getName()}", f"{LOG}/{version}.json")

    def _rename(self, source: str, target: str) -> None:
        (source, fs), (target, _) = self._hadoop(source), self._hadoop(target)
        if fs.exists(target):
            raise FileExistsError(f"{target} exists: another writer uses the folder")
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not rename {source} to {target}")

    def _write(self, rows: DataFrame, *piece: str) -> dict[str, int]:
        """Write new files, each ``piece`` value to its own, and return their sizes. Nobody reads them yet."""
        if not self._versions():
            self._commit(self._state())
        staged = f"_staged/{uuid.uuid4().hex}"
        columns = [*filter(None, [self.partition_by]), *piece]
        rows.select(*self.schema.names, *piece).write.partitionBy(*columns).parquet(f"{self.path}/{staged}")
        files = {}
        for path, size in self._listed(staged).items():
            folders, name = path.split("/")[:-1], path.split("/")[-1]
            target = "/".join([*folders[:len(folders) - len(piece)], f"{uuid.uuid4().hex[:8]}-{name}"])
            self._rename(f"{staged}/{path}", target)
            files[target] = size
        remove_own_path(self.spark, f"{self.path}/{staged}")
        self._made |= set(files)
        return files

    def files(self) -> dict[str, int]:
        """Sizes in bytes of the committed files, by their path in the folder."""
        return self._state()["files"]

    def has(self, stream: str, batch: int) -> bool:
        """Whether a stream's batch is committed."""
        return self._state()["batches"].get(stream, -1) >= batch

    def _read(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema)
        # Spark looks the files up at once, by default in a task for each of them.
        tasks = str(self.spark.sparkContext.defaultParallelism)
        with session_conf(self.spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks):
            rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(
                *[f"{self.path}/{file}" for file in files])
        return rows.select(*self.schema.names)

    def read(self) -> DataFrame:
        """The committed rows. They stay readable while later commits replace them once."""
        return self._read(sorted(self.files()))

    def append(self, rows: DataFrame, stream: str = "", batch: int | None = None) -> None:
        """Add rows. A batch that its stream has committed already is left out."""
        self._add(rows, stream, batch, replace=False)

    def replace(self, rows: DataFrame, stream: str = "", batch: int | None = None) -> None:
        """Replace the partitions that ``rows`` has rows of; without partitions, the whole table."""
        self._add(rows, stream, batch, replace=True)

    def drop_before(self, value: str) -> None:
        """Drop the partitions whose value comes before ``value`` as text; the one of NULL stays."""
        state = self._state()
        old = {file for file in state["files"] if (_value(_folder(file)) or value) < value}
        if old:
            self._swap(state, old, {}, {})

    def _add(self, rows: DataFrame, stream: str, batch: int | None, replace: bool) -> None:
        if batch is not None and self.has(stream, batch):
            return
        if self.partition_by:
            # Size write tasks per partition value, so each folder gets few files.
            rows = rows.hint("rebalance", self.partition_by)
        new, state = self._write(rows), self._state()
        folders = {_folder(file) for file in new}
        old = {file for file in state["files"] if replace and _folder(file) in folders}
        self._swap(state, old, new, {} if batch is None else {stream: batch})

    def _swap(self, state: dict, old: set[str], new: dict[str, int], batches: dict[str, int]) -> None:
        """Commit new files in place of old ones, and delete what this object replaced one commit ago."""
        kept = {file: size for file, size in state["files"].items() if file not in old}
        self._commit({"files": kept | new, "batches": state["batches"] | batches})
        for file in self._replaced & self._made:
            remove_own_path(self.spark, f"{self.path}/{file}")
        self._made -= self._replaced
        self._replaced = old

    def uneven(self, target_bytes: int) -> dict[str, list[str]]:
        """Files to rewrite by folder: several under half the target size, or over twice of it."""
        folders: dict[str, list[str]] = {}
        sizes = self.files()
        for file, size in sizes.items():
            if not target_bytes <= 2 * size <= 4 * target_bytes:
                folders.setdefault(_folder(file), []).append(file)
        return {folder: files for folder, files in folders.items()
                if len(files) > 1 or sizes[files[0]] > target_bytes}

    def compact(self, target_bytes: int) -> int:
        """Rewrite small and very large files into files of about the target size; return how many.

        Rows and partitions stay as they are. Rewritten files are often smaller
        than their sources were, so the result is measured and joined again
        where needed. A second run finds nothing to do.
        """
        rewritten, tried = 0, set()
        while True:
            state, folders = self._state(), self.uneven(target_bytes)
            pieces = {folder: max(1, round(sum(state["files"][file] for file in files) / target_bytes))
                      for folder, files in folders.items()}
            # A row larger than a file should be stays as it is.
            pieces = {folder: n for folder, n in pieces.items()
                      if (folder, len(folders[folder]), n) not in tried}
            if not pieces:
                return rewritten
            tried |= {(folder, len(folders[folder]), n) for folder, n in pieces.items()}
            old = [file for folder in pieces for file in folders[folder]]
            rows = self._read(old)
            if self.partition_by:
                counts = self.spark.createDataFrame(
                    [(_value(folder), n) for folder, n in pieces.items()], "_value string, _pieces int")
                rows = rows.join(counts, F.col(self.partition_by).cast("string").eqNullSafe(F.col("_value")))
            else:
                rows = rows.withColumn("_pieces", F.lit(pieces[""]))
            rows = rows.withColumn(PIECE, F.monotonically_increasing_id() % F.col("_pieces"))
            rows = rows.repartition(*filter(None, [self.partition_by]), PIECE)
            self._swap(state, set(old), self._write(rows, PIECE), {})
            rewritten += len(old)


def _folder(file: str) -> str:
    return file.rpartition("/")[0]


def _value(folder: str) -> str | None:
    """The partition value that a folder's name holds."""
    value = unquote(folder.partition("=")[2])
    return None if value == EMPTY_PARTITION else value
