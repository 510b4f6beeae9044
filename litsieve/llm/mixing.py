"""Sample a corpus to match target token shares using iterative proportional fitting (raking).

Documents are aggregated into cells, one per combination of dimension values such as source,
language and topic. Each sweep rescales the cells' sampling probabilities one dimension at a time,
until the expected token counts meet all marginal targets. Documents are then sampled by a hash of
their id. Only DataFrame operations are used, and document text is not shuffled as long as the
cell table is small enough to broadcast.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.session import checkpoint

# With at most this many cells, the sweeps between convergence checks run as a single task.
CELLS_IN_ONE_TASK = 100_000
SWEEPS_PER_TEST = 4

# Upper limit on a cell's raw weight. A cell at this limit is already sampled in full.
_SATURATED = 1e12

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class MarginalTarget:
    """Target distribution of sampled tokens over the values of one dimension.

    `weights` maps values to relative weights; unlisted values are excluded, and listed values
    missing from the data are ignored. Without `weights`, shares are proportional to the observed
    token counts raised to `exponent`: 1 preserves the distribution and 0 makes it uniform. Null is
    treated as a regular value.
    """

    value: Column | str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf") for weight in (self.weights or {}).values()
        ):
            raise ValueError("target weights must be finite and not negative")

    def weight_of(self, value: Column, observed_tokens: Column) -> Column:
        """Return the unnormalised target weight of a value, given its observed token count."""
        if self.weights is None:
            return F.pow(observed_tokens, self.exponent)
        pairs = [
            (str(key), float(w)) for key, w in self.weights.items() if key is not None
        ]
        lookup = F.create_map(*map(F.lit, chain.from_iterable(pairs))).cast(
            "map<string, double>"
        )
        null_weight = F.when(value.isNull(), float(self.weights.get(None, 0)))
        return F.coalesce(null_weight, F.try_element_at(lookup, value), F.lit(0.0))


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words as a proxy for tokens. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def topic_by_keywords(
    text: Column, keywords: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first topic with a keyword that occurs in the text, or `default` if none does."""
    matches = [
        F.when(reduce(or_, map(text.contains, terms)), topic)
        for topic, terms in keywords.items()
    ]
    return F.coalesce(*matches, F.lit(default))


@dataclass(frozen=True, eq=False)
class Mixture:
    """A data mixture: named marginal targets, a token count column and a share of tokens to keep.

    Sampling is without replacement, so a value with too few tokens is kept in full and falls short
    of its target. Null and negative token counts are treated as 0; such documents add no weight
    and are sampled at their cell's rate, or never if the cell has no tokens. Rows with the same id,
    including null ids, share one random draw. Empty input gives empty results.
    """

    marginals: Mapping[str, MarginalTarget]
    tokens: Column
    token_share: float = 0.5
    seed: int = 0
    id_col: str = "doc_id"
    tolerance: float = 1e-6
    max_sweeps: int = 60

    def __post_init__(self):
        if not self.marginals or not 0 < self.token_share <= 1:
            raise ValueError("need at least one marginal and a token share in (0, 1]")

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows, preserving all input columns regardless of their names."""
        return self._drawn(docs).filter("selected").select("row.*")

    def decisions(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, each dimension, n_tokens, probability, selected) for every row."""
        doc_id = F.col("row")[self.id_col].alias("doc_id")
        return self._drawn(docs).select(
            doc_id, "cell.*", "n_tokens", "probability", "selected"
        )

    def calibrate(self, docs: DataFrame) -> DataFrame:
        """Fit sampling probabilities; return (cell, tokens, probability) for cells with tokens."""
        cells = checkpoint(
            self._described(docs)
            .groupBy("cell")
            .agg(F.sum("n_tokens").alias("tokens"))
            .filter("tokens > 0")
        )
        n_cells, n_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
        single_task = n_cells <= CELLS_IN_ONE_TASK
        cells = self._with_goals(cells, self.token_share * (n_tokens or 0), single_task)
        cells = cells.withColumn("weight", F.lit(float(self.token_share)))
        probability = F.least("weight", F.lit(1.0))

        for _ in range(0, self.max_sweeps, SWEEPS_PER_TEST):
            for _ in range(SWEEPS_PER_TEST):
                cells = cells.withColumn("before", probability)
                for name in self.marginals:
                    cells = _with_marginal_total(
                        cells, name, F.col("tokens") * probability, single_task
                    )
                    factor = F.try_divide(F.col("goal")[name], F.col("total"))
                    scaled_weight = F.col("weight") * F.coalesce(factor, F.lit(0.0))
                    cells = cells.withColumn(
                        "weight", F.least(scaled_weight, F.lit(_SATURATED))
                    )
            cells = checkpoint(cells)
            max_delta = (
                cells.agg(F.max(F.abs(probability - F.col("before")))).first()[0] or 0
            )
            if max_delta <= self.tolerance:
                break
        else:
            log.warning(
                "the targets may conflict: probabilities still move by %.2g", max_delta
            )
        return cells.select(
            "cell", "tokens", F.round(probability, 9).alias("probability")
        )

    def _described(self, docs: DataFrame) -> DataFrame:
        dimension_cols = (
            (F.col(m.value) if isinstance(m.value, str) else m.value)
            .cast("string")
            .alias(name)
            for name, m in self.marginals.items()
        )
        return docs.select(
            F.struct("*").alias("row"),
            F.struct(*dimension_cols).alias("cell"),
            F.greatest(self.tokens.cast("long"), F.lit(0)).alias("n_tokens"),
        )

    def _with_goals(
        self, cells: DataFrame, budget: float, single_task: bool
    ) -> DataFrame:
        """Add a `goal` struct with the marginal token target for the cell's value per dimension."""
        cells = cells.withColumn("goal", F.struct())
        for name, marginal in self.marginals.items():
            cells = _with_marginal_total(cells, name, F.col("tokens"), single_task)
            weight = marginal.weight_of(F.col("cell")[name], F.col("total"))
            total_weight = cells.agg(
                F.sum(weight * F.col("tokens") / F.col("total"))
            ).first()[0]
            target_tokens = weight * (budget / total_weight if total_weight else 0.0)
            cells = cells.withColumn(
                "goal", F.col("goal").withField(f"`{name}`", target_tokens)
            )
        return checkpoint(cells)

    def _drawn(self, docs: DataFrame) -> DataFrame:
        cells = self.calibrate(docs).select("cell", "probability")
        rows = skew_join(
            self._described(docs), broadcast_if_small(cells, cells.count()), "cell"
        )
        id_hash = F.xxhash64(F.lit(self.seed), F.col("row")[self.id_col])
        uniform_draw = F.shiftrightunsigned(id_hash, 11) / float(1 << 53)
        rows = rows.fillna({"probability": 0.0})
        return rows.withColumn("selected", uniform_draw < F.col("probability"))


def _with_marginal_total(
    cells: DataFrame, dimension: str, measure: Column, single_task: bool
) -> DataFrame:
    """Set `total` to the sum of `measure` over all cells with the same value of `dimension`."""
    value = F.col("cell")[dimension]
    if single_task:
        return cells.coalesce(1).withColumn(
            "total", F.sum(measure).over(Window.partitionBy(value))
        )
    # Wrap the join key in a struct to make the join null-safe.
    cells = checkpoint(
        cells.drop("total").withColumn("margin", F.struct(value.alias("value")))
    )
    totals = cells.groupBy("margin").agg(F.sum(measure).alias("total"))
    return skew_join(cells, totals, "margin").drop("margin")
