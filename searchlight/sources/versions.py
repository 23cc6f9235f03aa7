"""Tables that are replaced without disturbing their readers.

A warehouse folder holds the data of every version of every table in folders of
their own, and a list of releases. A release names the current folders of all
tables. Writing data changes nothing for readers; publishing a release does, for
all its tables at once. Nothing is ever overwritten or deleted, so whoever reads
an older release can finish, and a run that stops half-way leaves only folders
that no release names.

One process at a time should write to a warehouse. If two publish at once, the
second fails and the first one's release stands.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class Warehouse:
    """The versioned tables below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._text = jvm.org.apache.commons.io.IOUtils
        self._fs = self._path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def release(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the current release and the folders of its tables; 0 if there is none."""
        folder = self._path(f"{self.path}/releases")
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        number = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
        if not number:
            return 0, {}
        stream = self._fs.open(self._path(f"{self.path}/releases/{number:08d}.json"))
        try:
            return number, json.loads(self._text.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def holds(self, *tables: str) -> bool:
        return self.release()[1].keys() >= set(tables)

    def read(self, table: str, tables: dict[str, list[str]] | None = None) -> DataFrame:
        """A table of the current release, or of ``tables`` as an earlier call of ``release`` gave them."""
        folders = (self.release()[1] if tables is None else tables)[table]
        return self.spark.read.option("mergeSchema", str(len(folders) > 1).lower()).parquet(*[f"{self.path}/{f}" for f in folders])

    def new_folder(self, table: str) -> str:
        """A folder below the warehouse for one more version of ``table``, not yet in use."""
        return f"data/{table}/{uuid.uuid4().hex[:12]}"

    def write(self, table: str, rows: DataFrame, by: tuple[str, ...] = ()) -> tuple[str, int]:
        """Store ``rows``, parted by the columns ``by``, without publishing them; returns their folder and number."""
        folder, written = self.new_folder(table), Observation()
        rows.observe(written, F.count(F.lit(1)).alias("rows")).write.partitionBy(*by).parquet(f"{self.path}/{folder}")
        count = written.get["rows"]
        log.info("%s: wrote %d rows, %d columns: %s", table, count, len(rows.columns), rows.columns)
        return folder, count

    def publish(self, changed: dict[str, list[str]]) -> int:
        """Make these folders the current ones of their tables, all at the same moment; the other tables stay."""
        number, tables = self.release()
        draft = self._path(f"{self.path}/releases/{uuid.uuid4().hex}.draft")
        stream = self._fs.create(draft, False)
        stream.write(json.dumps({**tables, **changed}, indent=1).encode())
        stream.close()
        target = self._path(f"{self.path}/releases/{number + 1:08d}.json")
        # A release appears whole or not at all, since only its finished file gets the name.
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError(f"another process has published release {number + 1} of {self.path}")
        return number + 1

    def append(self, table: str, rows: DataFrame) -> int:
        """Add ``rows`` to ``table``, which comes into being with the first ones; returns their number."""
        folder, count = self.write(table, rows)
        if count or not self.holds(table):
            self.publish({table: [*self.release()[1].get(table, []), folder]})
        return count

    def replace(self, table: str, rows: DataFrame, by: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
        """Store ``rows``, parted by the columns ``by``, as the new version of ``table``; returns it read back, and its number of rows."""
        folder, count = self.write(table, rows, by)
        self.publish({table: [folder]})
        return self.read(table), count
