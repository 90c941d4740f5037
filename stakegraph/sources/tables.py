"""Versioned Parquet tables whose overwrites, appends and upserts each commit one complete version."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakegraph.functions.grouping import summarize
from stakegraph.plans.joins import can_broadcast, lookup_join
from stakegraph.plans.sized import Sized, measure, save
from stakegraph.sources.files import literal_path
from stakegraph.sources.outputs import VERSION_COLUMN, Output, Version

# Stores the schema, table type and options that a reader needs to merge the versions.
METADATA_FILE = "_table.json"
# A table used for key lookups is compacted into a single version once it has this many.
VERSIONS_PER_COMPACTION = 32
# Each version of a bucketed table has a power-of-two bucket count, sized for up to BUCKET_ROWS rows per bucket.
BUCKET_COLUMN = "bucket"
BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 1 << 16


class Table(Output):
    """A table whose content is the union of all its versions.

    A write's ``label`` identifies its input, such as a micro-batch. A write with the latest version's
    label is a no-op, which makes replays idempotent. With ``bucket_by``, each version is hash-partitioned
    on those columns, and a lookup reads only the buckets that its keys hash to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._bucket_by = list(bucket_by)
        self._stored = self.schema
        self._options = {
            "partition_by": self._partition_by,
            "bucket_by": self._bucket_by,
        }

    def replace(self, df: DataFrame, label: str = "") -> Version:
        return (
            self.latest()
            if label and self.is_at(label)
            else self._write(df, True, label)
        )

    def append(self, df: DataFrame, label: str = "") -> Version:
        return (
            self.latest()
            if label and self.is_at(label)
            else self._write(df, False, label)
        )

    def compact(self) -> None:
        """Rewrite the table as a single version, after which the older ones can be archived."""
        latest = self.latest()
        if latest is not None and not latest.whole:
            self._write(self.read(), True, latest.label)

    def compact_if_due(self) -> None:
        if len(self.versions()) >= VERSIONS_PER_COMPACTION:
            self.compact()

    def read(self) -> DataFrame:
        return self.rows(self.versions()).drop(VERSION_COLUMN)

    def matching(self, scope: Sized) -> DataFrame:
        """Semi-join the table with ``scope``, using all of the columns of ``scope`` as join keys."""
        return self._matching_rows(scope).select(*self.schema.names)

    def rows(self, versions: Sequence[Version]) -> DataFrame:
        """Return the stored rows of ``versions``, with an ``output_version`` column that sorts in commit order."""
        return self._scan([version.path for version in versions])

    def _matching_rows(
        self, scope: Sized, key_filter: Column | None = None
    ) -> DataFrame:
        paths = [version.path for version in self.versions()]
        if self._bucket_by and set(self._bucket_by) <= set(scope.df.columns):
            paths = self._buckets_of(scope, paths)
        rows = self._scan(paths)
        return lookup_join(
            rows if key_filter is None else rows.where(key_filter),
            scope,
            scope.df.columns,
            "semi",
        )

    def _buckets_of(self, scope: Sized, version_paths: Sequence[str]) -> list[str]:
        """Return the bucket directories, such as ``bucket=3of8``, that the keys in ``scope`` hash to."""
        buckets_by_path = {
            f"{version_path}/{entry.name}": tuple(
                map(int, entry.name.removeprefix(f"{BUCKET_COLUMN}=").split("of"))
            )
            for version_path in version_paths
            for entry in self.files.entries(version_path)
            if entry.name.startswith(f"{BUCKET_COLUMN}=")
        }
        bucket_counts = {count for _, count in buckets_by_path.values()}
        if bucket_counts <= {1}:
            return list(buckets_by_path)
        bucket_ids = [
            row[0]
            for row in scope.df.selectExpr(self._bucket_number(max(bucket_counts)))
            .distinct()
            .collect()
        ]
        matched_buckets = {
            (bucket_id % count, count)
            for bucket_id in bucket_ids
            for count in bucket_counts
        }
        return [
            path
            for path, bucket in buckets_by_path.items()
            if bucket in matched_buckets
        ]

    def _bucket_number(self, count: int) -> str:
        return f"pmod(xxhash64({', '.join(self._bucket_by)}), {count})"

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(list(self._stored)).add(VERSION_COLUMN, "string")
        if not paths:
            return self.spark.range(0).select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in schema
                )
            )
        stored_df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(literal_path, paths))
        )
        # Spark stores an empty partition value as null; the partition columns here are never null.
        return stored_df.fillna("", self._partition_by).select(*schema.names)

    def _write(
        self, df: DataFrame, whole: bool, label: str, since: int | None = None
    ) -> Version:
        rows = df.select(*self._stored.names)
        if not self._bucket_by:
            return self._write_folders(rows, self._partition_by, whole, label, since)
        saved = save(rows)
        count = min(1 << (saved.rows // BUCKET_ROWS).bit_length(), MAX_BUCKETS)
        bucketed_df = saved.df.selectExpr(
            "*", f"concat({self._bucket_number(count)}, 'of{count}') AS {BUCKET_COLUMN}"
        )
        version = self._write_folders(
            bucketed_df, [BUCKET_COLUMN, *self._partition_by], whole, label, since
        )
        saved.discard()
        return version

    def _write_folders(
        self,
        rows: DataFrame,
        partition_columns: Sequence[str],
        whole: bool,
        label: str,
        since: int | None,
    ) -> Version:
        if partition_columns:
            # Rebalancing writes one file per small partition while still splitting large ones across tasks.
            rows = rows.hint("rebalance", *partition_columns)
        metadata = {
            "kind": type(self).__name__,
            "schema": self.schema.jsonValue(),
            "options": self._options,
        }

        def write_version(version_path: str) -> None:
            rows.write.partitionBy(*partition_columns).parquet(version_path)
            self.files.write_text(
                f"{version_path}/{METADATA_FILE}", json.dumps(metadata)
            )

        return self.publish(write_version, whole=whole, label=label, since=since)


class Journal(Table):
    """An append-only table with size-tiered compaction.

    The latest versions are merged once there are enough of similar size. Both the number of versions and the
    number of times a row is rewritten therefore stay logarithmic in the number of batches.
    """

    def append(self, df: DataFrame, label: str = "") -> Version:
        appended = super().append(df, label)
        recent = self.versions()[-VERSIONS_PER_COMPACTION:]
        oldest = recent[0]
        if (
            len(recent) < VERSIONS_PER_COMPACTION
            or oldest.number - oldest.since >= appended.number - oldest.number
        ):
            return appended
        return self._write(
            self.rows(recent).hint("rebalance"), oldest.whole, label, oldest.since
        )


class PartitionReplacingTable(Table):
    """A table with dynamic partition overwrite: an appended version replaces only the partitions it contains."""

    def read(self) -> DataFrame:
        return self.read_partitions(F.lit(True), self.versions())

    def read_partitions(
        self, partition_filter: Column, versions: Sequence[Version]
    ) -> DataFrame:
        """Return the partitions that match ``partition_filter`` as of ``versions``. All others are pruned."""
        rows = self.rows(versions).where(partition_filter)
        if len(versions) > 1:
            # max() on a string column uses a sort-based aggregate, so deduplicate first.
            partitions_df = rows.select(*self._partition_by, VERSION_COLUMN).distinct()
            latest = save(
                partitions_df.groupBy(*self._partition_by).agg(
                    F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
                )
            )
            rows = lookup_join(rows, latest, latest.df.columns, "semi")
        return rows.select(*self.schema.names)


class KeyedTable(Table):
    """A merge-on-read table with one row per ``key``, so an upsert only writes the changed rows.

    Reads return the row with the greatest ``order`` for each key, by default the latest. If that row is a
    tombstone (``deleted`` is true), the key is omitted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        order: Sequence[str] = (VERSION_COLUMN,),
        bucket_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, bucket_by=bucket_by)
        self._key = list(key)
        self._order = list(order)
        self._values = [name for name in self.schema.names if name not in key]
        self._stored = StructType(list(self.schema)).add("deleted", "boolean")
        self._options = {
            "key": self._key,
            "order": self._order,
            "bucket_by": self._bucket_by,
        }

    def upsert(self, df: DataFrame, label: str = "") -> None:
        self.append(df, label)
        self.compact_if_due()

    def sync(self, scope: Sized, df: DataFrame, label: str = "") -> None:
        """Replace the rows that match ``scope`` with ``df``, writing only the inserts, updates and deletes."""
        values_struct = f"struct({', '.join(self._values)})"
        existing_df = self.matching(scope).selectExpr(
            *self._key, f"{values_struct} AS old"
        )
        joined_df = df.selectExpr(*self._key, f"{values_struct} AS new").join(
            existing_df, self._key, "full"
        )
        # A tombstone keeps its old values so that later scopes still match it.
        changes_df = joined_df.where("new IS DISTINCT FROM old").selectExpr(
            "*", "coalesce(new, old) AS kept"
        )
        self.upsert(
            changes_df.selectExpr(*self._key, "kept.*", "new IS NULL AS deleted"), label
        )

    def read(self) -> DataFrame:
        """Return the current rows. Unchanged rows are not shuffled if the updated keys can be broadcast."""
        versions = self.versions()
        if versions and versions[0].whole:
            updated_keys = measure(self.rows(versions[1:]).select(*self._key))
            if can_broadcast(updated_keys):
                unchanged_df = lookup_join(
                    self.rows(versions[:1]), updated_keys, self._key, "anti"
                )
                changed_df = self._current(
                    lookup_join(self.rows(versions), updated_keys, self._key, "semi")
                )
                return unchanged_df.select(*self.schema.names).union(changed_df)
        return self._current(self.rows(versions))

    def matching(self, scope: Sized, key_filter: Column | None = None) -> DataFrame:
        """Return the current rows that match ``scope``, whose columns must be immutable for a given key.

        ``key_filter`` is a predicate on the key columns. Rows that fail it are neither copied nor shuffled.
        """
        return self._current(self._matching_rows(scope, key_filter))

    def _current(self, rows: DataFrame) -> DataFrame:
        latest_expr = f"max_by(struct({', '.join(self._values)}, deleted), struct({', '.join(self._order)}))"
        latest_df = summarize(rows, self._key, winner=latest_expr).select(
            *self._key, "winner.*"
        )
        return latest_df.where("NOT deleted").select(*self.schema.names)

    def _write(
        self, df: DataFrame, whole: bool, label: str, since: int | None = None
    ) -> Version:
        flagged_df = (
            df if "deleted" in df.columns else df.selectExpr("*", "false AS deleted")
        )
        return super()._write(flagged_df, whole, label, since)


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads the new version."""
    table = Table(df.sparkSession, path, df.schema, partition_by)
    return table.rows([table.replace(df)]).drop(VERSION_COLUMN)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a published table of any type, falling back to plain Parquet."""
    output = Output(spark, path)
    latest = output.latest()
    if latest is None:
        if any(
            entry.name.startswith(f"{VERSION_COLUMN}=")
            for entry in output.files.entries(path)
        ):
            raise FileNotFoundError(f"the table at {path} has no complete version yet")
        return spark.read.parquet(path)
    metadata = json.loads(output.files.read_text(f"{latest.path}/{METADATA_FILE}"))
    table_cls = {
        cls.__name__: cls
        for cls in (Table, Journal, PartitionReplacingTable, KeyedTable)
    }[metadata["kind"]]
    return table_cls(
        spark, path, StructType.fromJson(metadata["schema"]), **metadata["options"]
    ).read()
