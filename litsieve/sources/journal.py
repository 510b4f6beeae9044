"""Tables that support streaming appends and upserts without a full rewrite per batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litsieve.operators.updates import get_latest_per_doi
from litsieve.primitives.joins import broadcast_if_small
from litsieve.sources.series import FolderSeries

BATCHES_PER_SNAPSHOT = 32


class Journal:
    """A merge-on-read table made up of the latest snapshot and the batches written since.

    Each batch writes only its own rows, which are periodically compacted into a new snapshot.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ):
        self._snapshots = FolderSeries(spark, f"{folder}/snapshots", "through_batch")
        self._changes = FolderSeries(spark, f"{folder}/changes", "batch", schema)

    def exists(self) -> bool:
        """Check whether any batch has been committed."""
        return bool(self._changes.numbers())

    def recipe(self) -> dict:
        """Return the configuration used to produce the rows. The journal must exist."""
        return self._changes.properties(self._changes.numbers()[-1])

    def require(self, recipe: dict) -> None:
        """Raise ValueError if the table was written with a configuration other than `recipe`."""
        self._changes.require(recipe)

    def add(self, df: DataFrame, batch_id: int, recipe: dict | None = None) -> None:
        """Write a batch idempotently: replaying a committed batch leaves the data unchanged."""
        self._changes.write(df, batch_id, properties=recipe)
        if len(self._state()[1]) >= BATCHES_PER_SNAPSHOT:
            self._snapshots.write(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Return all rows, or only the latest record per DOI if the table is versioned."""
        snapshot_ids, new_batch_ids = self._state()
        if snapshot_ids and not new_batch_ids:
            return self._snapshots.read(snapshot_ids)
        changes_df = self._changes.read(new_batch_ids)
        is_versioned = "modified_at" in changes_df.columns
        if not snapshot_ids:
            return get_latest_records(changes_df) if is_versioned else changes_df
        snapshot_df = self._snapshots.read(snapshot_ids)
        if not is_versioned:
            return snapshot_df.unionByName(changes_df)
        # Merge only the DOIs that changed since the snapshot.
        changed_dois = broadcast_if_small(changes_df.select("doi"), changes_df.count())
        merged_df = get_latest_records(
            snapshot_df.join(changed_dois, "doi", "left_semi").unionByName(changes_df)
        )
        return snapshot_df.join(changed_dois, "doi", "left_anti").unionByName(merged_df)

    def superseded(self) -> list[str]:
        """Return the directories made obsolete by the latest snapshot."""
        *older_ids, latest_id = self._snapshots.numbers() or [-1]
        compacted_ids = [
            batch_id for batch_id in self._changes.numbers() if batch_id < latest_id
        ]
        return [
            *map(self._snapshots.path, older_ids),
            *map(self._changes.path, compacted_ids),
        ]

    def _state(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.numbers()[-1:]
        last_compacted_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.numbers()
            if batch_id > last_compacted_id
        ]


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per DOI, summing `n_received` over its versions if present."""
    aggregations = (
        {"n_received": F.sum("n_received")} if "n_received" in records.columns else {}
    )
    return get_latest_per_doi(records, **aggregations)
