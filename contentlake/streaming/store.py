"""Stores for incrementally maintained tables on plain Parquet.

Two layouts keep upserts safe to replay after a failure:

* :class:`MonthPartitionedStore` - a table kept by month; an upsert writes the months it
  touches to new folders and then publishes them in one commit file.
* :class:`DeltaStore` - a table kept as the small results of its batches; a batch writes
  only its own rows, which are combined on reading and merged now and then.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Key and folder name of rows without a month; the name that Spark gives a null partition.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def month_key(month: dt.date | None) -> str:
    return NO_MONTH if month is None else str(month)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (metadata only), sorted."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in ``path``, sorted; hidden and marker files are left out."""
    fs, p = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []
    return sorted(n for n in names if n[0] not in "._")


class MonthPartitionedStore:
    """Parquet table kept by month; each upsert replaces whole months at once.

    New data go to a folder of their own. A small commit file then names every month's
    current folder and all input files merged so far; until it is in place, readers see
    the table as before, and a batch that was cut short is simply merged again. Rows without
    a month are kept like those of one more month, named None.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, month_col: str = "month"):
        self.spark, self.path, self.month_col = spark, path, month_col
        self.schema = T.StructType([*schema.fields, T.StructField(month_col, T.DateType())])

    def _last_commit(self) -> tuple[int, dict]:
        names = list_files(self.spark, f"{self.path}/commits")
        if not names:
            return 0, {"months": {}, "inputs": []}
        text = self.spark.read.text(f"{self.path}/commits/{names[-1]}", wholetext=True).first()[0]
        return int(names[-1].split(".")[0]), json.loads(text)

    def _publish(self, number: int, commit: dict) -> None:
        """Put a commit file in place by renaming it, so it is never seen half-written."""
        fs, final = _fs(self.spark, f"{self.path}/commits/{number:012d}.json")
        _, draft = _fs(self.spark, f"{self.path}/commits/_{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(commit).encode()))
        out.close()
        if not fs.rename(draft, final):
            raise RuntimeError(f"commit {number} of {self.path} was published by another writer")

    def inputs(self) -> set[str]:
        """Names of the input files merged so far."""
        return set(self._last_commit()[1]["inputs"])

    def read(self, months: Iterable[dt.date | None] | None = None) -> DataFrame:
        """The table, or only the folders of ``months`` when given."""
        current = self._last_commit()[1]["months"]
        wanted = current if months is None else current.keys() & {month_key(m) for m in months}
        folders = [f"{self.path}/{current[m]}" for m in sorted(wanted)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace_months(self, rows: DataFrame, months: list[dt.date | None], inputs: Iterable[str] = ()) -> None:
        """Make ``rows`` the whole content of ``months``; a month without rows becomes empty."""
        batch = f"data/{uuid.uuid4().hex}"
        keyed = rows.select(*self.schema.fieldNames(), F.coalesce(F.col(self.month_col).cast("string"), F.lit(NO_MONTH)).alias("folder"))
        keyed.write.partitionBy("folder").parquet(f"{self.path}/{batch}")
        number, commit = self._last_commit()
        current = {m: f for m, f in commit["months"].items() if m not in {month_key(m) for m in months}}
        written = {name.removeprefix("folder="): f"{batch}/{name}" for name in list_dirs(self.spark, f"{self.path}/{batch}") if name.startswith("folder=")}
        self._publish(number + 1, {"months": current | written, "inputs": sorted({*commit["inputs"], *inputs})})


class DeltaStore:
    """Parquet table kept as deltas, ``<path>/delta=<first>-<last>``: the combined rows of these batches.

    ``combine`` merges rows of the same key and may be applied in steps. A batch writes its own
    rows only. When the last ``fan_in`` deltas cover equally many batches, they are merged
    into one, so a row is rewritten once for each such size and a reader meets few deltas.

    A delta counts once it is complete, and takes the place of those it covers. So a batch
    or a merge that was cut short is simply done again, and one that is replayed changes nothing.
    Covered deltas stay on disk, for readers that still use them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame], fan_in: int = 8):
        self.spark, self.path, self.schema, self.combine, self.fan_in = spark, path, schema, combine, fan_in

    def deltas(self) -> list[tuple[int, int]]:
        """First and last batch of the deltas that make up the table."""
        ranges = [tuple(map(int, name.removeprefix("delta=").split("-"))) for name in list_dirs(self.spark, self.path) if name.startswith("delta=")]
        current: list[tuple[int, int]] = []
        for first, last in sorted(ranges, key=lambda r: (r[0], -r[1])):
            if (not current or first > current[-1][1]) and path_exists(self.spark, f"{self.path}/delta={first}-{last}/_SUCCESS"):
                current.append((first, last))
        return current

    def _combined(self, deltas: list[tuple[int, int]]) -> DataFrame:
        if not deltas:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*[f"{self.path}/delta={first}-{last}" for first, last in deltas])
        return self.combine(rows) if len(deltas) > 1 else rows

    def read(self) -> DataFrame:
        return self._combined(self.deltas())

    def write(self, rows: DataFrame, batch: int, inputs: Iterable[str] = ()) -> None:
        """Add a batch's combined rows; the input files behind it count once they are in place."""
        if any(first <= batch <= last and first < last for first, last in self.deltas()):
            return
        names = self.spark.createDataFrame([(i,) for i in inputs], "input string")
        names.write.mode("overwrite").parquet(f"{self.path}/inputs/{batch}")
        rows.write.mode("overwrite").parquet(f"{self.path}/delta={batch}-{batch}")
        while len(last := self.deltas()[-self.fan_in :]) == self.fan_in and len({b - a for a, b in last}) == 1:
            self._combined(last).write.mode("overwrite").parquet(f"{self.path}/delta={last[0][0]}-{last[-1][1]}")

    def inputs(self) -> set[str]:
        """Names of the input files merged into the table."""
        deltas = self.deltas()
        batches = [n for n in map(int, list_dirs(self.spark, f"{self.path}/inputs")) if any(first <= n <= last for first, last in deltas)]
        folders = [f"{self.path}/inputs/{n}" for n in batches]
        return {r[0] for r in self.spark.read.schema("input string").parquet(*folders).collect()} if folders else set()


def month_of(col: str) -> F.Column:
    return F.trunc(F.col(col), "month")
