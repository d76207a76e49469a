"""A merge-on-read Parquet table that supports upserts without rewriting unchanged rows.

The table is a snapshot plus later patches, each in a versioned folder. A patch replaces all rows
for the keys it contains, and stores a delete marker for each replaced row. A folder becomes visible
only once its write completes, and is immutable after that. An interrupted write therefore leaves
the previous version readable, and write cost scales with the size of the change rather than the
table. Concurrent writers are not supported.

This module never deletes files. Folders older than a snapshot may be expired once no reader or
downstream mart is still at a version before that snapshot.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, StructType

from wardlens.errors import MissingInput
from wardlens.functions.columns import is_in_null_safe
from wardlens.operators.frames import cast_to_schema, create_small_df, union
from wardlens.operators.joins import estimated_bytes, null_safe_join, filter_by_keys
from wardlens.operators.ranking import SOURCE_PARTITION, with_source_partition
from wardlens.operators.sieves import sift
from wardlens.schema import BIGINT, struct
from wardlens.sources import files
from wardlens.sources.tables import write_table
from wardlens.sources.workspace import cached

# At this many live patches, the newer ones are merged into one. Full compaction runs only if the
# patches also reach this fraction of the snapshot size, so small changes never cause a large rewrite.
MAX_LIVE_PATCHES = 16
COMPACTION_THRESHOLD = 0.2

# A patch is identified by the first and last version it covers, inclusive.
Patch = tuple[int, int]


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored in `folder`. Keys need not be unique, and null is a valid key.

    Delete markers retain a replaced row's key, `partition` column and `remembered` columns. The
    `indexed` columns get Bloom filters, so point lookups can skip most row groups.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: str
    partition: str | None = None
    remembered: Sequence[str] = ()
    indexed: Sequence[str] = ()

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been written."""
        return max(
            [*self._snapshots(), *(last for _, last in self._patches())], default=None
        )

    def read(self, version: int | None = None, where: str = "true") -> DataFrame:
        """Read the table as of a version (default: latest), pushing `where` down to the snapshot.

        A row is joined with the patched keys only if its partition has a delete marker and a
        Bloom filter reports a possible match for its key.
        """
        snapshot_version, patches = self._parts(version)
        snapshot_df = self._read_snapshot(snapshot_version).filter(where)
        if not patches:
            return snapshot_df
        patches_df = self._read_patches(patches)
        partition_filter = "true"
        if self.partition:
            affected_partitions = (
                patches_df.filter("is_marker")
                .select(self.partition)
                .distinct()
                .collect()
            )
            partition_filter = is_in_null_safe(
                self.partition, [value for (value,) in affected_partitions]
            )
        keys_df = patches_df.select(self.key)
        candidates_df, unmatched_df = sift(
            snapshot_df.filter(partition_filter), keys_df, [self.key]
        )
        retained_df = null_safe_join(candidates_df, keys_df, [self.key], "left_anti")
        unaffected_df = snapshot_df.filter(f"{partition_filter} IS NOT TRUE")
        return union(
            [
                unaffected_df,
                unmatched_df,
                retained_df,
                self._rows(self._newest(patches)).filter(where),
            ]
        )

    def read_unmerged(self, keys: DataFrame) -> DataFrame:
        """Read current rows for `keys` in one scan. May also return superseded or unrelated rows."""
        snapshot_version, patches = self._parts(None)
        unmerged_df = self._read_snapshot(snapshot_version).union(
            self._rows(self._read_patches(patches))
        )
        return filter_by_keys(unmerged_df, keys, self.key, exact=False)

    def changes(self, since: int = 0, until: float = float("inf")) -> DataFrame:
        """Return rows and delete markers written in (since, until], with `is_marker` and `version`."""
        single_version_patches = [
            (first, last) for first, last in self._patches() if first == last
        ]
        return self._read_patches(
            [patch for patch in single_version_patches if since < patch[0] <= until]
        )

    def upsert(
        self,
        rows: DataFrame,
        also_remove: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Insert or replace all rows for the keys in `rows`, and delete the keys in `also_remove`.

        The first write creates the table. `version` must increase and defaults to the next number.
        """
        latest_version = self.latest_version()
        if latest_version is None:
            self._write_snapshot(rows, version or 0)
            return
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            raise ValueError(
                f"Version {version} does not follow version {latest_version} of {self.folder}"
            )
        delete_key_dfs = [] if also_remove is None else [also_remove.select(self.key)]
        if self.partition or self.remembered:
            with self._replaced(
                union([rows.select(self.key), *delete_key_dfs])
            ) as replaced_df:
                self._write_patch(rows, [replaced_df], version)
        else:
            self._write_patch(rows, delete_key_dfs, version)
        self._keep_patches_few()

    def compact(self) -> None:
        """Compact the patches into a new snapshot. Earlier versions stay readable."""
        if self._parts(None)[1]:
            self._write_snapshot(self.read(), self.latest_version())

    def _keep_patches_few(self) -> None:
        snapshot_version, patches = self._parts(None)
        if len(patches) < MAX_LIVE_PATCHES:
            return
        sizes = [estimated_bytes(self._read_patches([patch])) for patch in patches]
        if sum(sizes) >= COMPACTION_THRESHOLD * estimated_bytes(
            self._read_snapshot(snapshot_version)
        ):
            self.compact()
            return
        # Skip leading patches larger than all later ones combined, to limit write amplification.
        start_indices = (
            i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])
        )
        patches_to_merge = patches[next(start_indices, -2) :]
        merged_df = self._newest(patches_to_merge).union(
            self._read_patches(patches_to_merge).filter("is_marker")
        )
        path = self._patch_path((patches_to_merge[0][0], patches_to_merge[-1][1]))
        write_table(merged_df.hint("rebalance"), path, indexed=self.indexed)

    @contextmanager
    def _replaced(self, keys: DataFrame) -> Iterator[DataFrame]:
        """Yield the current rows for `keys`, projected to the delete marker columns.

        The table is scanned once. Only candidate rows for the keys reach the joins, and their
        projected columns are cached until the context exits.
        """
        snapshot_version, patches = self._parts(None)
        marker_columns = [self.key, *filter(None, [self.partition]), *self.remembered]
        snapshot_df = self._read_snapshot(snapshot_version).selectExpr(
            "*", "false is_marker", "-1L version"
        )
        history_df = snapshot_df.union(self._read_patches(patches)).select(
            *marker_columns, "is_marker", "version"
        )
        with cached(
            filter_by_keys(history_df, keys, self.key, exact=False)
        ) as candidates_df:
            if patches:
                yield self._last_of_each_key(candidates_df, keys).select(
                    *marker_columns
                )
            else:
                yield null_safe_join(
                    candidates_df, keys, [self.key], "left_semi"
                ).select(*marker_columns)

    def _newest(self, patches: Sequence[Patch]) -> DataFrame:
        """Return each key's rows from the latest patch that contains the key."""
        patches_df = self._read_patches(patches)
        return (
            self._last_of_each_key(patches_df)
            if len(patches) > 1
            else patches_df.filter("NOT is_marker")
        )

    def _last_of_each_key(
        self, rows: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        latest_versions_df = rows.groupBy(self.key).agg(
            F.max("version").alias("version")
        )
        if keys is not None:
            latest_versions_df = null_safe_join(
                latest_versions_df, keys, [self.key], "left_semi", unique_facts=True
            )
        return null_safe_join(
            rows.filter("NOT is_marker"),
            latest_versions_df,
            [self.key, "version"],
            "left_semi",
        )

    def _rows(self, patches_df: DataFrame) -> DataFrame:
        return patches_df.filter("NOT is_marker").selectExpr(*self.schema.names)

    def _snapshots(self) -> list[int]:
        names = files.complete_subfolders(self.spark, f"{self.folder}/snapshots")
        return [int(name.removeprefix("version=")) for name in names]

    def _patches(self) -> list[Patch]:
        names = files.complete_subfolders(self.spark, f"{self.folder}/patches")
        return [tuple(map(int, name.split("-"))) for name in names]

    def _parts(self, version: int | None) -> tuple[int, list[Patch]]:
        """Return the snapshot version and the fewest patches needed to reconstruct `version`."""
        target_version = float("inf") if version is None else version
        snapshot_version = max(
            (v for v in self._snapshots() if v <= target_version), default=None
        )
        if snapshot_version is None:
            raise MissingInput(f"No stored table in {self.folder}")
        live_patches = []
        covered_version = snapshot_version
        for first, last in sorted(
            self._patches(), key=lambda patch: (patch[0], -patch[1])
        ):
            if covered_version < first and last <= target_version:
                live_patches.append((first, last))
                covered_version = last
        return snapshot_version, live_patches

    def _snapshot_path(self, version: int) -> str:
        return f"{self.folder}/snapshots/version={version}"

    def _patch_path(self, patch: Patch) -> str:
        return f"{self.folder}/patches/{patch[0]}-{patch[1]}"

    def _write_snapshot(self, rows: DataFrame, version: int) -> None:
        rows = cast_to_schema(rows, self.schema)
        partition_by = list(filter(None, [self.partition]))
        if self.partition:
            # Range partitioning limits files per partition while splitting large ones across tasks.
            repartitioned_df = with_source_partition(rows).repartitionByRange(
                self.partition, self.key, SOURCE_PARTITION
            )
            rows = repartitioned_df.drop(SOURCE_PARTITION)
        write_table(
            rows, self._snapshot_path(version), partition_by, indexed=self.indexed
        )

    def _write_patch(
        self, rows: DataFrame, marker_dfs: Sequence[DataFrame], version: int
    ) -> None:
        dfs = [
            cast_to_schema(rows, self.schema).withColumn("is_marker", lit(False)),
            *(marker_df.withColumn("is_marker", lit(True)) for marker_df in marker_dfs),
        ]
        patch_df = union(dfs).selectExpr("*", f"{version}L AS version")
        write_table(
            patch_df, self._patch_path((version, version)), indexed=self.indexed
        )

    def _read_snapshot(self, version: int) -> DataFrame:
        snapshot_df = self.spark.read.schema(self.schema).parquet(
            self._snapshot_path(version)
        )
        return snapshot_df.selectExpr(*self.schema.names)

    def _read_patches(self, patches: Sequence[Patch]) -> DataFrame:
        metadata_schema = struct(is_marker=BooleanType(), version=BIGINT)
        schema = StructType(self.schema.fields + metadata_schema.fields)
        if not patches:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._patch_path, patches))
