"""Named, versioned tables with atomic writes. Each table supports one writer at a time."""

import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.session import new_scratch_path
from litsieve.sources.files import resolve_hadoop_path
from litsieve.sources.journal import Journal
from litsieve.sources.series import FolderSeries

log = logging.getLogger("litsieve")

# Appended to a table's name to get the name of its vector table.
VECTORS_SUFFIX = "_embed_abstracts"

# Patches are compacted into one when there are MAX_PATCHES of them, and merged into the base
# version if the compacted patch exceeds MAX_PATCHED_SHARE of its row count.
MAX_PATCHES = 8
MAX_PATCHED_SHARE = 0.25


class Store:
    """A collection of named tables under a root folder.

    A table's current state is its latest `<name>/version=<n>` folder, which holds either a full
    snapshot or a patch to earlier versions. Tables maintained by streams are also read by name.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store under the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark))

    def folder(self, name: str) -> str:
        """Validate a table name and return the table's root folder."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
            raise ValueError(f"not a table name: {name!r}")
        return f"{self.root}/{name}"

    def versions(self, name: str) -> FolderSeries:
        """Return all versions of a table."""
        return FolderSeries(self.spark, self.folder(name), "version")

    def version(self, name: str) -> int | None:
        """Return a table's latest version number, or None if it has never been written."""
        return max(self.versions(name).numbers(), default=None)

    def exists(self, name: str) -> bool:
        """Return whether any version of the table has been written."""
        return self.version(name) is not None

    def read(self, name: str, default: DataFrame | None = None) -> DataFrame:
        """Read a table, falling back to `default`, if given, when it has never been written."""
        df = read_table(self.spark, self.folder(name))
        if df is None and default is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder(name)}")
        return default if df is None else df

    def properties(self, name: str) -> dict:
        """Return the properties that record how the table was built, or an empty dict."""
        if (version := self.version(name)) is not None:
            return self.versions(name).properties(version)
        journal = Journal(self.spark, self.folder(name).removesuffix(VECTORS_SUFFIX))
        return journal.recipe() if journal.exists() else {}

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        options: dict | None = None,
        properties: dict | None = None,
    ) -> DataFrame:
        """Create or replace a table and read it back. `df` may be derived from the same table."""
        if Journal(self.spark, self.folder(name)).exists():
            raise ValueError(f"{name} is kept by a stream and cannot be replaced")
        versions = self.versions(name)
        version = versions.write(
            df, partition_by=partition_by, options=options, properties=properties
        )
        return versions.read([version])

    def patch(
        self,
        name: str,
        updates_df: DataFrame,
        key: str,
        *,
        options: dict | None = None,
        properties: dict | None = None,
    ) -> DataFrame:
        """Upsert into an existing table, replacing all rows that match on `key`, and return it.

        Apart from compaction, only the updates are written. They may add new columns, which are
        null in the remaining rows.
        """
        versions = self.versions(name)
        base, patches = _resolve_patch_chain(versions, self.version(name))
        if len(patches) >= MAX_PATCHES:
            (first, _), *rest = patches
            compacted_df = _apply_patch(
                _read_with_patches(versions, first, rest), updates_df, key
            )
            if {patch_key for _, patch_key in patches} != {key} or (
                compacted_df.count() > MAX_PATCHED_SHARE * versions.read([base]).count()
            ):
                snapshot_df = _apply_patch(self.read(name), updates_df, key)
                return self.replace(
                    name, snapshot_df, options=options, properties=properties
                )
            updates_df, patches = compacted_df, []
        metadata = {"base": base, "patches": patches, "key": key}
        versions.write(
            updates_df, options=options, properties=properties, notes=metadata
        )
        return self.read(name)

    def superseded(self, name: str) -> list[str]:
        """List a table's obsolete folders, which are safe to delete once no job reads them."""
        versions = self.versions(name)
        if not (version_numbers := versions.numbers()):
            return Journal(self.spark, self.folder(name)).superseded()
        base, patches = _resolve_patch_chain(versions, version_numbers[-1])
        return [
            versions.path(n)
            for n in version_numbers
            if n != base and n not in dict(patches)
        ]

    def ensure(
        self, name: str, build_config: dict, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a table, rebuilding it first unless its properties match `build_config`."""
        if self.properties(name) == build_config:
            return self.read(name)
        return self.replace(name, build(), properties=build_config)

    def report(self, name: str, skipped_df: DataFrame) -> DataFrame:
        """Replace a report table of skipped files, and log a warning if it is not empty."""
        report_df = self.replace(name, skipped_df)
        warn_skipped_files(report_df, self.folder(name))
        return report_df

    def register(self, *names: str) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for name in names:
            self.read(name).createOrReplaceTempView(f"`{name}`")

    def publish(self, name: str, view: str | None = None) -> None:
        """Publish a table's current snapshot as a catalog view for other sessions to query.

        The view reads a single folder, so a patched table is compacted into a full snapshot first.
        """
        if _resolve_patch_chain(self.versions(name), self.version(name))[1]:
            self.replace(name, self.read(name), properties=self.properties(name))
        location = resolve_hadoop_path(
            self.spark, self.versions(name).path(self.version(name))
        )[1]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view or f'`{name}`'} AS "
            f"SELECT * FROM parquet.`{location.toString().replace('`', '``')}`"
        )


def read_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the current rows of the store table in `folder`, or return None if there is no table."""
    versions = FolderSeries(spark, folder, "version")
    if version_numbers := versions.numbers():
        return _read_with_patches(
            versions, *_resolve_patch_chain(versions, version_numbers[-1])
        )

    # A streaming corpus stores each paper and its vector in the same row.
    is_vector_table = versions.root.endswith(VECTORS_SUFFIX)
    journal = Journal(spark, versions.root.removesuffix(VECTORS_SUFFIX))
    if not journal.exists():
        return None
    if "paper" not in (df := journal.read()).columns:
        return None if is_vector_table else df
    columns = (
        [F.col("paper.uuid").alias("id"), "embeddings"]
        if is_vector_table
        else ["paper.*"]
    )
    return df.filter(F.col("paper").isNotNull()).select(columns)


def warn_skipped_files(skipped_df: DataFrame, report_path: str) -> None:
    """Log the first few skipped file paths and the location of the full report."""
    if sample_paths := [row.path for row in skipped_df.select("path").take(5)]:
        log.warning(
            "passed over files such as %s; all are listed in %s",
            sample_paths,
            report_path,
        )


def _resolve_patch_chain(
    versions: FolderSeries, version: int
) -> tuple[int, list[list]]:
    """Return the base snapshot of `version` and the [version, key] of each patch on top of it."""
    meta = versions.notes(version)
    return (
        (meta["base"], [*meta["patches"], [version, meta["key"]]])
        if meta
        else (version, [])
    )


def _read_with_patches(
    versions: FolderSeries, base: int, patches: list[list]
) -> DataFrame:
    df = versions.read([base])
    for version, key in patches:
        df = _apply_patch(df, versions.read([version]), key)
    return df


def _apply_patch(df: DataFrame, patch_df: DataFrame, key: str) -> DataFrame:
    patch_keys_df = broadcast_if_small(patch_df.select(key), patch_df.count())
    unchanged_df = skew_join(df, patch_keys_df, key, "left_anti").select(df.columns)
    return unchanged_df.unionByName(patch_df, allowMissingColumns=True)
