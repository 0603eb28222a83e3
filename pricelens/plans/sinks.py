"""Tables that a stream writes in one folder for each micro-batch, merged as the folders grow in number.

After ``every`` micro-batches their folders are merged into one, after as many merges those again, and so on. A table of
n micro-batches so has about ``every`` x log(n) folders to read, and each row is rewritten log(n) times. The name of a merged
folder says which micro-batches it covers; readers take it instead of theirs once it is complete.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EPOCH = re.compile(r"epoch=(\d+)")
MERGED = re.compile(r"epochs=(\d+)-(\d+)-\w+")


def _hadoop(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    found, files = _hadoop(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(found)) if files.exists(found) else []


def merged_folders(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """The complete merged folders of a table with their first and last micro-batch, without those that others cover."""
    pattern, files = _hadoop(spark, f"{path}_merged/*/_SUCCESS")
    found = []
    for status in files.globStatus(pattern) or []:
        name = status.getPath().getParent().getName()
        first, last = map(int, MERGED.fullmatch(name).groups())
        found.append((first, last, f"{path}_merged/{name}"))
    kept = []
    for first, last, folder in sorted(found, key=lambda f: (f[0], -f[1], f[2])):
        if not kept or first > kept[-1][1]:
            kept.append((first, last, folder))
    return kept


def live_folders(spark: SparkSession, path: str) -> list[tuple[int | None, int | None, str]]:
    """What a table consists of: merged folders, and all else in its own folder that they don't cover."""
    merged = merged_folders(spark, path)
    found = list(merged)
    for name in _names(spark, path):
        epoch = EPOCH.fullmatch(name)
        at = int(epoch[1]) if epoch else None
        if name[0] not in "._" and not any(at is not None and first <= at <= last for first, last, _ in merged):
            found.append((at, at, f"{path}/{name}"))
    return found


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all micro-batches; an empty table if there are none yet."""
    if merged_folders(spark, path):
        folders = [folder for *_, folder in live_folders(spark, path)]
    elif _names(spark, path):
        folders = [path]
    else:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders).select(*schema.fieldNames())


@dataclass
class StreamSink:
    """The writer of one such table.

    Merged folders are removed at the next merge, so that readers that still use them can finish. A writer removes only
    folders that it made itself; those of an earlier run stay, unread.
    """

    path: str
    schema: T.StructType
    every: int = 10
    made: set[str] = field(default_factory=set)
    outdated: list[str] = field(default_factory=list)

    def write(self, rows: DataFrame, epoch_id: int) -> None:
        """Stores a micro-batch in place of an earlier attempt at it."""
        folder = f"{self.path}/epoch={epoch_id}"
        found, files = _hadoop(rows.sparkSession, folder)
        new = not files.exists(found)
        rows.write.mode("overwrite").parquet(folder)
        if new:
            self.made.add(folder)

    def covered(self, spark: SparkSession, epoch_id: int) -> bool:
        """Whether a micro-batch is in a merged folder. It was complete then, so it needn't be written again."""
        return any(first <= epoch_id <= last for first, last, _ in merged_folders(spark, self.path))

    def merge(self, spark: SparkSession, epoch_id: int) -> None:
        """Merges folders of micro-batches before ``epoch_id``, all complete, if it is time to."""
        size = self.every
        if epoch_id == 0 or epoch_id % size:
            return
        self.remove(spark, self.outdated)
        self.outdated = []
        while epoch_id % size == 0 and size <= epoch_id:
            first, last = epoch_id - size, epoch_id - 1
            parts = [folder for a, b, folder in live_folders(spark, self.path) if a is not None and first <= a and b <= last]
            if len(parts) > 1:
                folder = f"{self.path}_merged/epochs={first}-{last}-{uuid.uuid4().hex[:12]}"
                spark.read.schema(self.schema).parquet(*parts).hint("rebalance").write.parquet(folder)
                self.made.add(folder)
                self.outdated += parts
            size *= self.every

    def remove(self, spark: SparkSession, folders: list[str]) -> None:
        """Removes those of the folders that this writer made."""
        for folder in self.made.intersection(folders):
            found, files = _hadoop(spark, folder)
            files.delete(found, True)
            self.made.discard(folder)
