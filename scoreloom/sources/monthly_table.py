"""A month-partitioned table that is loaded incrementally and tracks which months are complete."""

import json
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.storage import (
    list_dir,
    read_file,
    staging_folder,
    replace_with_backup,
    write_file,
)


@dataclass(frozen=True)
class MonthlyTable:
    """A table at `<folder>/<name>`, partitioned by the date column `month`, with a commit log of completed months.

    `source` identifies what produced the rows. An existing table created with a different source is rejected,
    because resuming would mix data from both.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str
    month: str
    source: str

    def finished_months(self) -> set[date]:
        versions = self._versions()
        if not versions:
            return set()
        entry = json.loads(read_file(self.spark, f"{self._ledger}/{versions[-1]}"))
        if entry["source"] != self.source:
            raise ValueError(
                f"{self._path} was begun with {entry['source']!r}, not with {self.source!r}"
            )
        return set(map(date.fromisoformat, entry["finished"]))

    def write_months(self, df: DataFrame, months: Collection[date]) -> None:
        """Overwrite the partitions for `months` with rows from `df`, leaving other partitions untouched.

        Existing data stays readable until the new data is fully staged. The months are marked incomplete during the
        swap, so after a failure at any point each month is either complete or pending reprocessing.
        """
        other_months = self.finished_months() - set(months)
        with staging_folder(self.spark, self.folder) as staging_dir:
            df.hint("rebalance", self.month).write.partitionBy(self.month).parquet(
                staging_dir
            )
            self._record(other_months)
            for partition in (f"{self.month}={month.isoformat()}" for month in months):
                replace_with_backup(
                    self.spark, f"{staging_dir}/{partition}", self._path, partition
                )
        self._record({*other_months, *months})

    def read(self) -> DataFrame:
        paths = [self._path] if list_dir(self.spark, self._path) else []
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(StructType.fromDDL(self.schema).names)
        )

    def _record(self, finished_months: set[date]) -> None:
        version = max(map(int, self._versions()), default=0) + 1
        entry = {
            "source": self.source,
            "finished": sorted(month.isoformat() for month in finished_months),
        }
        write_file(
            self.spark, f"{self._ledger}/{version:010d}", json.dumps(entry).encode()
        )

    def _versions(self) -> list[str]:
        return [name for name in list_dir(self.spark, self._ledger) if name.isdigit()]

    @property
    def _path(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def _ledger(self) -> str:
        return f"{self._path}_finished_months"
