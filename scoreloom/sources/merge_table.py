"""A keyed Parquet table with atomic batch upserts, for any file system Spark can write to."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.frames import deduplicate_by_order
from scoreloom.operators.shares import repartition_by_size
from scoreloom.storage import (
    TempDirManager,
    list_dir,
    read_file,
    write_file,
    write_table,
)

_MANIFEST_NAME = "_manifest"


class MergeTable:
    """A merge-on-read table that keeps the highest-ranked row per key, ordered by `precedence` with nulls lowest.

    Merges are therefore idempotent and order-independent. Each merge writes only its batch to a new directory, then
    commits a manifest listing the active directories, so an interrupted merge leaves the table unchanged. Once a tier
    has `fold_at` directories, they are compacted into one directory in the next tier, so write amplification is
    logarithmic in the number of batches. Concurrent writers are not supported.

    Superseded directories written by this instance are deleted at the following compaction, giving readers time to
    finish. Directories from earlier runs are never deleted.

    `cluster_by` is a subset of the keys. In large tables, rows with the same values in these columns are shuffled and
    stored together, which compresses much better than partitioning by all keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str],
        fold_at: int = 16,
        cluster_by: Sequence[str] = (),
    ):
        if fold_at < 2:
            raise ValueError("it takes at least two folders to fold them")
        self.spark = spark
        self.path = path
        self.keys = keys
        self.precedence = precedence
        self.fold_at = fold_at
        self.cluster_by = cluster_by
        self._own = TempDirManager(spark, path)

    def exists(self) -> bool:
        return bool(self._manifests())

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        tiers = self._tiers()
        if not tiers:
            raise FileNotFoundError(f"nothing has been merged into {self.path} yet")
        return self._current(tiers)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch: insert new keys and update existing ones where the incoming row has higher precedence."""
        tiers = self._commit(self._greatest(batch_df), 0, self._tiers())
        pre_compaction_dirs, tier = set(tiers), 0
        while (
            len(tier_dirs := [name for name in tiers if tiers[name] == tier])
            >= self.fold_at
        ):
            tier += 1
            tiers = self._commit(
                self._current(tier_dirs),
                tier,
                {name: tiers[name] for name in tiers.keys() - tier_dirs},
            )
        if tier:
            self._own.remove_all_but(
                {*pre_compaction_dirs, *tiers, *self._manifests()[-1 - tier :]}
            )

    def compact(self) -> None:
        """Compact the table into one directory, so reads need no deduplication."""
        tiers = self._tiers()
        if len(tiers) > 1:
            self._commit(self._current(tiers), max(tiers.values()) + 1, {})

    def _commit(
        self, df: DataFrame, tier: int, retained_tiers: dict[str, int]
    ) -> dict[str, int]:
        version = (
            max((int(name.split("-")[1]) for name in self._manifests()), default=0) + 1
        )
        dir_name = self._own.new_name(f"{version:010d}")
        manifest = self._own.new_name(f"{_MANIFEST_NAME}-{version:010d}")
        write_table(df, self.path, dir_name)
        tiers = retained_tiers | {dir_name: tier}
        write_file(self.spark, f"{self.path}/{manifest}", json.dumps(tiers).encode())
        return tiers

    def _manifests(self) -> list[str]:
        return [
            name
            for name in list_dir(self.spark, self.path)
            if name.startswith(_MANIFEST_NAME)
        ]

    def _tiers(self) -> dict[str, int]:
        """Return the compaction tier of each active directory, from the latest manifest."""
        manifests = self._manifests()
        return (
            json.loads(read_file(self.spark, f"{self.path}/{manifests[-1]}"))
            if manifests
            else {}
        )

    def _current(self, dir_names: Collection[str]) -> DataFrame:
        df = self.spark.read.parquet(*(f"{self.path}/{name}" for name in dir_names))
        return df if len(dir_names) == 1 else self._greatest(df)

    def _greatest(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_order(
            repartition_by_size(df, self.cluster_by) if self.cluster_by else df,
            self.keys,
            self.precedence,
        )
