"""Upserts on plain Parquet, for clusters that have no table format with ``MERGE``."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fadeout.session import create_local_df
from fadeout.storage import (
    get_dir_size_bytes,
    escape_glob,
    glob_paths,
    create_overwrite_writer,
)

_LOAD_NAME_PATTERN = r"[\w.-]+"
_FOLDER_NAME_PATTERN = re.compile(
    rf".*/(?P<number>\d+)-(?:(?P<full>full)|changes|since(?P<since>\d+))-(?P<name>{_LOAD_NAME_PATTERN})"
)


class _Load(NamedTuple):
    """A directory containing the changes from loads ``since`` through ``number``."""

    number: int
    since: int
    name: str
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. Each load adds one directory.

    A directory contains only the rows changed by its load, and is committed once Spark writes its
    ``_SUCCESS`` marker. An interrupted load therefore leaves the previous snapshot readable, and
    loads are idempotent by name. Once ``compact_after`` directories are active, a load compacts the
    latest ones, skipping older ones while they are larger than all later ones combined.
    Compacted directories are no longer read, and can be expired by a storage lifecycle policy.

    ``partition_by`` names a key column, such as the date, to use for partition pruning.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    compact_after: int = 8
    nullable_keys: Sequence[str] = ()
    partition_by: str | None = None

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later loads."""
        load_dfs = [self._rows(load) for load in self._live(self._loads())]
        if not load_dfs:
            return create_local_df(self.spark, [], self.schema)
        return self._merged(load_dfs).filter("NOT deleted").drop("deleted")

    def has_load(self, load_name: str) -> bool:
        return any(load.name == load_name for load in self._loads())

    def is_new(self) -> bool:
        return not self._loads()

    def upsert(self, df: DataFrame, load_name: str) -> None:
        """Upsert ``df``, whose keys must be unique, as the load ``load_name``.

        If ``df`` has a ``deleted`` column, the keys for which it is true are deleted instead.
        """
        if not re.fullmatch(_LOAD_NAME_PATTERN, load_name):
            raise ValueError(
                f"a load name may hold letters, digits and '_.-' only, not {load_name!r}"
            )
        loads = self._loads()
        if any(load.name == load_name for load in loads):
            return
        is_deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
        loads_to_compact = self._due_for_merging(self._live(loads))
        merged_df = self._merged(
            [*map(self._rows, loads_to_compact), self._typed(df, is_deleted)]
        )
        load_type = (
            f"since{loads_to_compact[0].since}" if loads_to_compact else "changes"
        )
        if not loads or load_type == "since0":
            merged_df = merged_df.filter("NOT deleted").drop("deleted")
            load_type = "full"
        if self.partition_by:
            merged_df = merged_df.hint("rebalance", self.partition_by)
        load_dir = f"{self.folder}/{loads[-1].number + 1 if loads else 0:08d}-{load_type}-{load_name}"
        writer = create_overwrite_writer(merged_df, load_dir).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(load_dir, partitionBy=self.partition_by)

    def add(
        self,
        df: DataFrame,
        load_name: str,
        columns: Sequence[str],
        among: Column | None = None,
    ) -> None:
        """Upsert ``df``, incrementing the stored values of ``columns`` instead of replacing them.

        ``among`` is a key predicate that limits the scan; every row in ``df`` must satisfy it.
        """
        if not self.is_new():
            stored_df = self.read() if among is None else self.read().filter(among)
            prefixed_df = stored_df.selectExpr(
                *(f"{c} AS stored_{c}" for c in (*self.keys, *columns))
            )
            df = df.join(prefixed_df, self._same_key("stored_"), "left").withColumns(
                {c: F.expr(f"{c} + coalesce(stored_{c}, 0)") for c in columns}
            )
        self.upsert(df, load_name)

    def _due_for_merging(self, active_loads: list[_Load]) -> list[_Load]:
        if len(active_loads) < self.compact_after:
            return []
        sizes = [get_dir_size_bytes(self.spark, load.folder) for load in active_loads]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return active_loads[next(candidate_indices, -1) :]

    def _merged(self, load_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row per key. The base load, usually the largest, is only anti-joined."""
        base_df, *delta_dfs = load_dfs
        if not delta_dfs:
            return base_df
        versioned_dfs = (
            df.withColumn("number", F.lit(i)) for i, df in enumerate(delta_dfs)
        )
        latest_df = changes_df = reduce(DataFrame.union, versioned_dfs)
        if len(delta_dfs) > 1:
            newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("number"))
            latest_df = changes_df.withColumn(
                "age", F.row_number().over(newest_first)
            ).filter("age = 1")
        changed_keys_df = changes_df.selectExpr(
            *(f"{key} AS changed_{key}" for key in self.keys)
        )
        unchanged_df = base_df.join(
            changed_keys_df, self._same_key("changed_"), "left_anti"
        )
        return unchanged_df.union(latest_df.select(*base_df.columns))

    def _same_key(self, prefix: str) -> Column:
        # Unlike null-safe equality, '=' lets a join reuse the partitioning from aggregating by key.
        conditions = (
            f"{k} {'<=>' if k in self.nullable_keys else '='} {prefix}{k}"
            for k in self.keys
        )
        return F.expr(" AND ".join(conditions))

    def _typed(self, df: DataFrame, is_deleted: Column) -> DataFrame:
        columns = (
            F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(self.schema)
        )
        return df.select(*columns, is_deleted.alias("deleted"))

    def _rows(self, load: _Load) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, deleted boolean")
        is_deleted = F.col("deleted") if load.since else F.lit(False)
        return self._typed(reader.parquet(escape_glob(load.folder)), is_deleted)

    def _loads(self) -> list[_Load]:
        success_markers = glob_paths(
            self.spark, f"{escape_glob(self.folder)}/*/_SUCCESS"
        )
        loads = []
        for marker in success_markers:
            if match := _FOLDER_NAME_PATTERN.fullmatch(
                marker.removesuffix("/_SUCCESS")
            ):
                since = 0 if match["full"] else int(match["since"] or match["number"])
                loads.append(
                    _Load(int(match["number"]), since, match["name"], match.string)
                )
        return sorted(loads)

    @staticmethod
    def _live(loads: list[_Load]) -> list[_Load]:
        active_loads = []
        for load in loads:
            active_loads = [
                *(earlier for earlier in active_loads if earlier.number < load.since),
                load,
            ]
        return active_loads
