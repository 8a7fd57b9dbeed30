"""Tables in numbered versions, so that readers and loads see whole writes and none twice.

Data files are never changed.  Every write leaves its files in folders of its own
(``dt=<date>/write=<id>``), which no version names yet.  Publishing the next version, a small
JSON file under ``_versions`` that names the folders of the table, makes them visible at once.

A version number is taken by one writer only.  A writer that comes second finds out, looks at
what the other has added, and publishes after it.  This needs a file system on which a rename
either creates the target or fails, such as HDFS or a local disk.

A table can start from stored files elsewhere, which stay where they are.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Lets a few tasks each list a share of many small folders, instead of one task per folder."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(1, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@dataclass(frozen=True)
class Version:
    """What a table consists of.  ``parts`` are folders or files below the table's own.

    ``outside`` are tables it started from, read without the dates in ``hidden``.  ``change``
    tells how it differs from the version before: rows were ``added``, the same rows were
    ``moved`` to other files, or rows were ``replaced``.  ``source`` is the version of another
    table that this one was derived from.
    """

    number: int = 0
    parts: tuple[str, ...] = ()
    outside: tuple[str, ...] = ()
    hidden: tuple[str, ...] = ()
    change: str = "added"
    source: int = 0


class VersionedTable:
    """A Parquet table at ``path``, in folders by the column ``by`` (or none)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: str | None = "dt"):
        self.spark, self.path, self.schema, self.by = spark, path.rstrip("/"), schema, by
        self._jvm = spark.sparkContext._jvm
        self._fs = self._file(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._last = 0

    def _file(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:012d}.json"

    # -- versions -----------------------------------------------------------------
    def exists(self) -> bool:
        return self._last > 0 or self._fs.exists(self._file(self._version_file(1)))

    def version(self, number: int) -> Version:
        stream = self._fs.open(self._file(self._version_file(number)))
        try:
            stored = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        return Version(**{k: tuple(v) if isinstance(v, list) else v for k, v in stored.items()})

    def current(self) -> Version:
        """The newest version; number 0 and no rows for a table that does not exist.

        Numbers have no gaps, so the last one is found by growing steps, then halved ones.
        """
        def there(number: int) -> bool:
            return self._fs.exists(self._file(self._version_file(number)))

        step = 1
        while there(self._last + step):
            self._last, step = self._last + step, 2 * step
        while step > 1:
            step //= 2
            if there(self._last + step):
                self._last += step
        return self.version(self._last) if self._last else Version()

    def publish(self, version: Version) -> bool:
        """Make ``version`` the current one, unless another writer has taken its number."""
        draft = self._file(f"{self.path}/_versions/.{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        stream.write(json.dumps(asdict(version)).encode())
        stream.close()
        target = self._file(self._version_file(version.number))
        uri = self._fs.makeQualified(target).toUri()
        if uri.getScheme() != "file":
            done = not self._fs.exists(target) and self._fs.rename(draft, target)
        else:  # a local rename would overwrite, a link does not
            try:
                os.link(self._fs.makeQualified(draft).toUri().getPath(), uri.getPath())
                done = True
            except FileExistsError:
                done = False
        if self._fs.exists(draft):
            self._fs.delete(draft, False)
        return done

    def create(self, outside: Sequence[str] = ()) -> Version:
        """The current version; a table that does not exist yet starts with the rows stored ``outside``."""
        while not self.exists():
            own = self._fs.globStatus(self._file(f"{self.path}/{self.by}=*")) if self.by and not outside else []
            # Folders written before the table had versions are kept.
            self.publish(Version(1, outside=tuple(outside) or tuple(status.getPath().toString() for status in own or [])))
        return self.current()

    # -- rows -----------------------------------------------------------------------
    def read(self, version: Version | None = None) -> DataFrame:
        """The rows of a version, by default of the current one."""
        version = self.current() if version is None else version
        columns = self.schema.fieldNames()
        frames = []
        if version.parts:
            frames.append(self.read_parts(version.parts).select(*columns))
        folders = [path for path in version.outside if f"/{self.by}=" in path]
        for paths in [folders] + [[path] for path in version.outside if path not in folders]:
            if paths:
                reader = self.spark.read.schema(self.schema)
                rows = (reader.option("basePath", self.path) if paths is folders else reader).parquet(*paths)
                if version.hidden:
                    rows = rows.where(~F.coalesce(F.col(self.by).cast("string").isin(*version.hidden), F.lit(False)))
                frames.append(rows.select(*columns))
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        whole = frames[0]
        for frame in frames[1:]:
            whole = whole.union(frame)
        return whole

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """The rows of some of the table's own folders or files, with the files' metadata."""
        with few_listing_tasks(self.spark):
            return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(
                *(f"{self.path}/{part}" for part in parts))

    def relation(self, version: Version) -> str:
        """SQL text that reads a version written at once, without the column ``by``."""
        if not version.parts:
            columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema)
            return f"(SELECT {columns} WHERE false)"
        return f"parquet.`{self.path}/{'*/' if self.by else ''}{version.parts[0].split('/')[-1]}`"

    def added_since(self, base: Version, now: Version) -> DataFrame:
        """The rows that came with versions after ``base`` up to ``now``, without those only moved to other files."""
        parts, before = [], set(base.parts)
        for number in range(base.number + 1, now.number + 1):
            version = now if number == now.number else self.version(number)
            parts += [part for part in version.parts if part not in before and version.change != "moved"]
            before = set(version.parts)
        return self.read(Version(parts=tuple(parts)))

    def write(self, rows: DataFrame, sort_by: Sequence[str] | None = (), files: int | None = None, prefix: str = "w",
              observation: Observation | None = None, one_file: bool = False) -> tuple[str, ...]:
        """Store rows in new files that no version names yet, in order of ``sort_by`` across the files of a folder.

        Range partitioning spreads a busy date or symbol over several files.  With ``sort_by=None``
        every task stores its rows as they come, without a shuffle.  With ``one_file`` each folder has
        one file, written by one task.  Returns the parts, folders
        whose names begin with ``prefix``.
        """
        write_id = f"{prefix}{uuid.uuid4().hex[:16]}"
        order = [c for c in (self.by, *sort_by) if c] if sort_by is not None else []
        rows = rows.select(*self.schema.fieldNames())
        if one_file:
            rows = rows.repartition(self.by).sortWithinPartitions(*order)
        elif order:
            rows = (rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
                    ).sortWithinPartitions(*order)
        if observation is not None:  # attached last, so that no sampling job sees it
            rows = rows.observe(observation, F.count(F.lit(1)).alias("n"))
        # Spark's writers share a temporary folder per target, so every write has a target of its own
        # and its folders are then moved into the table's layout.
        target = f"{self.path}/_writes/{write_id}"
        rows.withColumn("write", F.lit(write_id)).write.partitionBy(*([self.by] if self.by else []), "write").parquet(target)
        parts = []
        for status in self._fs.globStatus(self._file(f"{target}/{f'{self.by}=*/' if self.by else ''}write={write_id}")) or []:
            folder = status.getPath()
            above = f"{folder.getParent().getName()}/" if self.by else ""
            self._fs.mkdirs(self._file(f"{self.path}/{above}"))
            if not self._fs.rename(folder, self._file(f"{self.path}/{above}write={write_id}")):
                raise OSError(f"cannot move {folder} into {self.path}")
            parts.append(f"{above}write={write_id}")
        self._fs.delete(self._file(target), True)
        return tuple(sorted(parts))

    # -- changes ----------------------------------------------------------------------
    def append(self, rows: DataFrame, sort_by: Sequence[str] = (), observation: Observation | None = None) -> None:
        """Add rows, whatever else has been added meanwhile."""
        self.create()
        parts = self.write(rows, sort_by, observation=observation)
        while parts:
            base = self.current()
            if self.publish(replace(base, number=base.number + 1, parts=base.parts + parts, change="added")):
                return

    def insert(self, rows: DataFrame, missing: Callable[[DataFrame, DataFrame], DataFrame], sort_by: Sequence[str] = (),
               base: Version | None = None, stored: DataFrame | None = None) -> DataFrame:
        """Add the ``rows`` that ``missing(rows, stored)`` finds absent, and return them.

        ``stored`` are the rows to compare with, by default those of ``base``, the version to start
        from (by default the current one).  If another writer was first, the rows already written are
        compared with those it has added, so overlapping loads store a row once.
        """
        base = self.create() if base is None else base
        parts = self.write(missing(rows, self.read(base) if stored is None else stored), sort_by)
        while parts and not self.publish(replace(base, number=base.number + 1, parts=base.parts + parts, change="added")):
            now = self.current()
            parts = self.write(missing(self.read(Version(parts=parts)), self.added_since(base, now)), sort_by)
            base = now
        return self.read(Version(parts=parts))

    def replace(self, build: Callable[[DataFrame], DataFrame], sort_by: Sequence[str] = (),
                days: Sequence[str] | None = None, source: int = 0) -> Version:
        """Put the rows of ``build(table)`` in place of all rows, or of those of some ``days``.

        Readers see either the old or the new rows.  If the table changes meanwhile, the rows are
        built again from what it holds then.
        """
        self.create()
        while True:
            base = self.current()
            new = Version(base.number + 1, self.write(build(self.read(base)), sort_by), change="replaced", source=source)
            if days is not None:
                kept = tuple(p for p in base.parts if p.split("/")[0].removeprefix(f"{self.by}=") not in set(days))
                new = replace(new, parts=kept + new.parts, outside=base.outside,
                              hidden=tuple(sorted({*base.hidden, *days})) if base.outside else ())
            if self.publish(new):
                return new
