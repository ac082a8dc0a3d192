"""Merge-on-read upserts on plain Parquet."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, struct
from pyspark.sql.types import StructType

from riskloom.operators.key_filter import BloomKeyFilter, anti_join, bloom_prefilter
from riskloom.schemas import LONG, record
from riskloom.sources.folders import (
    join_path,
    exists,
    hadoop_path,
    list_names,
    get_size_bytes,
)
from riskloom.sources.scratch import stage

_WRITE_NUMBER_COLUMN = "_write_no"


class _Layer(NamedTuple):
    """A folder covering write numbers ``first`` to ``last``, inclusive."""

    last: int
    first: int
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A layered table with one row per non-null ``key``, where newer rows supersede older ones.

    Each write goes to a new folder and becomes visible only once Spark commits it. The cost of an
    upsert is therefore proportional to its own rows, and a failed job leaves the table unchanged.
    Compaction runs when there are too many layers or the delta layers outgrow the base layer; a
    large old layer is skipped until the newer ones approach its size. A completed compaction
    deletes the layers it supersedes if this instance wrote them. Superseded layers from earlier
    runs, whose write numbers fall within another folder's range, are never read and can be expired
    by a retention policy. Concurrent writers are not supported.

    Compacted layers are clustered by ``cluster_by``, so filters on those columns skip most files.

    ``replaced_together`` lists columns that group the rows. The caller guarantees that an upsert
    replacing one stored row of a group replaces all of them. Reads can then drop whole groups
    without shuffling the rows, regardless of how many were replaced.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    cluster_by: Sequence[str] = ()
    max_layers: int = 24
    replaced_together: Sequence[str] = ()
    _written: set[str] = field(default_factory=set, init=False, compare=False)

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._live_layers())

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the latest row for each key.

        ``where`` is pushed down to the file scan, before versions are merged. It must only
        reference columns whose values are the same in all versions of a key.
        """
        if layers := self._live_layers():
            return self._newest_rows(layers, where)
        null_columns = (
            lit(None).cast(column.dataType).alias(column.name) for column in self.schema
        )
        return self.spark.range(1).select(*null_columns).limit(0)

    def upsert(self, df: DataFrame) -> None:
        """Insert ``df``, replacing stored rows with the same key. The operation is idempotent."""
        self._write(df if self.exists() else self._clustered(df))
        layers = self._live_layers()
        sizes = [get_size_bytes(self.spark, layer.folder) for layer in layers]
        if sum(sizes[1:]) > 2 * sizes[0]:
            self._merge(layers)
        elif len(layers) > self.max_layers:
            start = len(layers) - 2
            while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            self._merge(layers[start:])

    def _merge(self, layers: Sequence[_Layer]) -> None:
        self._write(self._clustered(self._newest_rows(layers)), layers[0].first)
        for folder in self._written & {layer.folder for layer in layers}:
            fs, fs_path = hadoop_path(self.spark, folder)
            fs.delete(fs_path, True)
            self._written.remove(folder)

    def _newest_rows(
        self, layers: Sequence[_Layer], where: Column | None = None
    ) -> DataFrame:
        def scan(*selected_layers: _Layer) -> DataFrame:
            reader = self.spark.read.schema(
                record(self.schema, **{_WRITE_NUMBER_COLUMN: LONG})
            )
            df = reader.parquet(*(layer.folder for layer in selected_layers))
            return df if where is None else df.filter(where)

        df = scan(layers[0])
        if len(layers) > 1 and self.replaced_together:
            # The newest layer cannot be superseded, and the oldest cannot supersede anything.
            retained_df = self._newest_groups(scan(*layers[:-1]), scan(*layers[1:]))
            df = retained_df.unionByName(scan(layers[-1]))
        elif len(layers) > 1:
            updates_df = scan(*layers[1:])
            unchanged_df = anti_join(df, updates_df, self.key)
            if len(layers) > 2:
                version_rank = row_number().over(
                    Window.partitionBy(*self.key).orderBy(desc(_WRITE_NUMBER_COLUMN))
                )
                updates_df = (
                    updates_df.withColumn("_age", version_rank)
                    .filter("_age = 1")
                    .drop("_age")
                )
            df = unchanged_df.unionByName(updates_df)
        return df.select(*self.schema.names)

    def _newest_groups(
        self, versions_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        """Drop groups in ``versions_df`` superseded by ``updates_df``, probing one key per group."""
        key_cols = list(self.key)
        group_cols = [*self.replaced_together, _WRITE_NUMBER_COLUMN]
        group_struct = struct(*group_cols).alias("_group")
        probe_keys_df = stage(
            versions_df.dropDuplicates(group_cols).select(group_struct, *key_cols),
            "witnesses",
        )
        # Semi-join first: the keys may be small enough to broadcast only without their groups.
        matched_df = bloom_prefilter(updates_df, probe_keys_df, key_cols).join(
            probe_keys_df, key_cols, "left_semi"
        )
        newer_df = matched_df.join(probe_keys_df, key_cols).filter(
            col(_WRITE_NUMBER_COLUMN) > col("_group")[_WRITE_NUMBER_COLUMN]
        )
        superseded_filter = BloomKeyFilter(
            stage(newer_df.select("_group"), "groups"), ["_group"]
        )

        false_positives_df = superseded_filter.passing(probe_keys_df).join(
            superseded_filter.sought, "_group", "left_anti"
        )
        false_positives_df = stage(false_positives_df.select("_group"), "mistaken")
        return superseded_filter.unsought(
            versions_df.select("*", group_struct), false_positives_df
        ).drop("_group")

    def _clustered(self, df: DataFrame) -> DataFrame:
        if not self.cluster_by:
            return df
        return df.hint("rebalance", *self.cluster_by).sortWithinPartitions(
            *self.cluster_by
        )

    def _write(self, df: DataFrame, first_write_no: int | None = None) -> None:
        write_no = 1 + max((layer.last for layer in self._all_layers()), default=0)
        versioned_df = df.select(
            *self.schema.names, lit(write_no).cast(LONG).alias(_WRITE_NUMBER_COLUMN)
        )
        writer = versioned_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        folder = join_path(self.path, f"writes-{first_write_no or write_no}-{write_no}")
        writer.parquet(folder, compression="zstd")
        self._written.add(folder)

    def _all_layers(self) -> list[_Layer]:
        """List all layers, including uncommitted ones."""
        return [
            _Layer(int(match[2]), int(match[1]), join_path(self.path, name))
            for name in list_names(self.spark, self.path)
            if (match := re.fullmatch(r"writes-(\d+)-(\d+)", name))
        ]

    def _live_layers(self) -> list[_Layer]:
        """List the committed layers not superseded by a compaction, oldest first."""
        live_layers: list[_Layer] = []
        for layer in sorted(self._all_layers(), reverse=True):
            is_superseded = bool(live_layers) and layer.last >= live_layers[-1].first
            if not is_superseded and exists(
                self.spark, join_path(layer.folder, "_SUCCESS")
            ):
                live_layers.append(layer)
        return live_layers[::-1]
