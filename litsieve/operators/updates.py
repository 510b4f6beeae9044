"""Deduplication and upserts of records and papers, keyed by DOI."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.operators.layouts import (
    FLAT_COLUMN_TYPES,
    AUTHOR_SLOT_TYPES,
    WIDE_COLUMN_TYPES,
    conform,
    get_extra_columns,
    project_fields,
)
from litsieve.operators.reshape import union_batches
from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.schemas import PROVENANCE
from litsieve.session import checkpoint


def get_latest_per_doi(records: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the entire latest record per DOI, plus `aggregates` computed over all its records.

    Records with a null DOI are dropped. Each task shuffles at most one record per DOI.
    """
    fields = [
        name for name in records.columns if name != "doi" and name not in aggregates
    ]
    latest = F.max_by(F.struct(*fields), F.struct(*PROVENANCE)).alias("latest")
    return (
        records.filter(F.col("doi").isNotNull())
        .groupBy("doi")
        .agg(latest, *[expr.alias(name) for name, expr in aggregates.items()])
        .select("doi", "latest.*", *aggregates)
    )


class Upsert:
    """An upsert by DOI, in which incoming rows replace all target rows with the same DOI.

    If the incoming batch is small enough, its DOIs are broadcast to avoid shuffling the target.
    """

    def __init__(self, incoming: DataFrame):
        self._incoming = checkpoint(incoming)
        self._count = self._incoming.count()
        self._dois = self._incoming.select("doi").distinct()

    def in_layout_of(self, target: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return (target, incoming) in the target's layout, keeping the target's extra columns."""
        extra_columns = get_extra_columns(target)
        if "year" not in target.columns:
            return project_fields(target, keep=extra_columns), project_fields(
                self._incoming
            )
        layout = (
            FLAT_COLUMN_TYPES
            if AUTHOR_SLOT_TYPES.keys().isdisjoint(target.columns)
            else WIDE_COLUMN_TYPES
        )
        return conform(target, *layout, keep=extra_columns), conform(
            self._incoming, *layout
        )

    def into_works(self, target: DataFrame) -> DataFrame:
        """Upsert nested records into a works table, preserving its layout and extra columns."""
        existing, incoming = self.in_layout_of(target)
        return union_batches(self._matched(existing, "left_anti"), incoming)

    def into_corpus(self, target: DataFrame) -> DataFrame:
        """Upsert papers into a corpus, dropping exact duplicates among its existing rows."""
        return union_batches(
            self._matched(target, "left_anti").distinct(), self._incoming
        )

    def with_actions(self, merged: DataFrame, original: DataFrame) -> DataFrame:
        """Add an `action` column marking each merged row as 'inserted', 'updated' or 'kept'."""
        updated_dois = self._matched(original.select("doi"), "left_semi").distinct()
        actions = self._dois.join(
            updated_dois.withColumn("action", F.lit("updated")), "doi", "left"
        )
        actions = broadcast_if_small(
            actions.fillna({"action": "inserted"}), self._count
        )
        action = F.coalesce("action", F.lit("kept")).alias("action")
        return skew_join(merged, actions, "doi").select(*merged.columns, action)

    def _matched(self, target: DataFrame, how: str) -> DataFrame:
        dois = broadcast_if_small(self._dois, self._count)
        return skew_join(target, dois, "doi", how).select(target.columns)
