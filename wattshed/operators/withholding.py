"""Secondary suppression by Gaussian elimination.

Candidate figures are evaluated in order of preference. Each is published unless that would put a
sensitive cell in the linear span of the published figures (Langsrud, "Secondary cell suppression by
Gaussian elimination", 2024). Minimising the number of suppressions is NP-hard; this greedy approach
guarantees only that no suppression is redundant.

Bounds can also disclose a sensitive cell: if three suppressed cells sum to 3 meters, each has exactly
one. This requires a published sum made up entirely of sensitive cells at a bound, so such sums are also suppressed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.operators.ranking import top_n_per_group
from wattshed.session import register_pickle_by_value
from wattshed.workspace import checkpoint

register_pickle_by_value(__name__)

# Figure roles: sensitive, sensitive with its count at a bound, publication candidate, or per-block subtotal.
SECRET = "secret"
EXTREME = "extreme"
OFFERED = "offered"
SUBTOTAL = "subtotal"
# Arithmetic is done modulo this prime to keep it exact and to bound coefficient size.
PRIME = 2**61 - 1

Terms = dict[int, int]


def select_publishable(
    figures: DataFrame, group: Sequence[str], preference: Sequence[Column | str]
) -> DataFrame:
    """Return the figures and totals that are safe to publish, dropping ``block``, ``role`` and ``terms``.

    A figure is a linear combination given by ``terms``, an array of (piece, weight) where ``piece`` is a
    variable ID. Blocks within a group share no variables, so they are processed in parallel. Totals are
    evaluated last. Each must be supplied as one subtotal per block, identical in all other columns, and
    each block passes only a few terms per total to that final stage.
    """
    output_cols = [
        name for name in figures.columns if name not in ("block", "role", "terms")
    ]
    blocks = checkpoint(
        _apply_suppression(
            figures.withColumn("inner_terms", F.col("terms")),
            [*group, "block"],
            preference,
        )
    )
    is_at_risk = F.col("role").isin(SECRET, EXTREME) & (F.size("terms") > 0)
    residuals = _limit_equivalent_blocks(
        blocks.filter((F.col("role") == SUBTOTAL) | is_at_risk), group, output_cols
    )
    totals = (
        residuals.filter(F.col("role") == SUBTOTAL)
        .groupBy(*output_cols)
        .agg(
            *[
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("terms", "inner_terms")
            ]
        )
    )
    at_risk = residuals.filter(is_at_risk).select(*totals.columns)
    final_input = totals.withColumn("role", F.lit(OFFERED)).union(
        at_risk.withColumn("role", F.lit(SECRET))
    )
    decisions = blocks.unionByName(
        _apply_suppression(final_input, group, preference), allowMissingColumns=True
    )
    return decisions.filter("published").select(*output_cols)


def _limit_equivalent_blocks(
    residuals: DataFrame, group: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Keep at most two of any blocks with identical residuals, and rehash variable IDs to be unique per block.

    Totals that cancel in one such block cancel in all of them, so two blocks already protect each other's
    sensitive cells and a third has no effect. The input to the final task therefore scales with the number
    of distinct block signatures, not the number of regions.
    """
    total_key = F.when(F.col("role") == SUBTOTAL, F.struct(*output_cols))
    signature = F.sort_array(F.collect_set(F.struct(total_key, "terms", "inner_terms")))
    signatures = residuals.groupBy(*group, "block").agg(signature.alias("kind"))
    retained = residuals.join(
        top_n_per_group(signatures, [*group, "kind"], [F.col("block")], 2),
        [*group, "block"],
        "left_semi",
    )
    rehash = (
        "term -> struct(xxhash64(block, term.piece) AS piece, term.weight AS weight)"
    )
    return retained.withColumns(
        {
            name: F.expr(f"transform({name}, {rehash})")
            for name in ("terms", "inner_terms")
        }
    )


def _apply_suppression(
    figures: DataFrame, group: Sequence[str], preference: Sequence[Column | str]
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*preference))
    # The data is small but compute-heavy, so fix the partition count instead of letting data size determine it.
    repartitioned = figures.repartition(
        figures.sparkSession.sparkContext.defaultParallelism, *group
    )
    ranked = repartitioned.withColumns({"published": F.lit(False), "turn": rank})
    return (
        ranked.groupBy(*group)
        .applyInArrow(_suppress_within_group, ranked.schema.toNullable())
        .drop("turn")
    )


class _ResidualSystem:
    """Sparse linear system that tracks each figure's residual as known figures are eliminated."""

    def __init__(self, figure_terms: pa.ChunkedArray) -> None:
        self.left: list[Terms] = []
        self._occurs_in = defaultdict(set)
        for figure, terms in enumerate(figure_terms.to_pylist()):
            weights = Counter()
            for term in terms:
                weights[term["piece"]] += term["weight"]
            self.left.append(
                {
                    variable: weight % PRIME
                    for variable, weight in weights.items()
                    if weight
                }
            )
            for variable in self.left[-1]:
                self._occurs_in[variable].add(figure)

    def pivot(self, figure: int) -> int | None:
        """Return the figure's pivot: its variable that occurs in the fewest rows."""
        return min(
            self.left[figure],
            key=lambda variable: len(self._occurs_in[variable]),
            default=None,
        )

    def given_away_by(self, figure: int) -> list[int]:
        """Return the rows that publishing ``figure`` would disclose: those whose residual is a multiple of its own."""
        pivot_row = self.left[figure]
        pivot = self.pivot(figure)
        same_support = (
            other
            for other in self._occurs_in[pivot]
            if self.left[other].keys() == pivot_row.keys()
        )
        return [
            other
            for other in same_support
            if not _eliminate(dict(self.left[other]), pivot_row, pivot)
        ]

    def learn(self, figure: int) -> int | None:
        """Mark a figure as known by eliminating its pivot from every row, and return the pivot."""
        pivot_row = dict(self.left[figure])
        pivot = self.pivot(figure)
        for other in list(self._occurs_in[pivot]):
            residual = _eliminate(self.left[other], pivot_row, pivot)
            for variable in pivot_row:
                if variable in residual:
                    self._occurs_in[variable].add(other)
                else:
                    self._occurs_in[variable].discard(other)
        return pivot

    def as_seen_by(self, figures: Iterable[int]) -> list[list[tuple[int, int]]]:
        """Eliminate ``figures`` and project each row in their span onto their pivots, preserving linear relations.

        Pivots are numbered in the order of ``figures``. Rows outside the span map to an empty list.
        """
        original_rows = [dict(terms) for terms in self.left]
        pivots = [self.learn(figure) for figure in figures]
        return [
            (
                []
                if residual
                else [
                    (index, terms[pivot])
                    for index, pivot in enumerate(pivots)
                    if pivot in terms
                ]
            )
            for terms, residual in zip(original_rows, self.left)
        ]


def _suppress_within_group(figures: pa.Table) -> pa.Table:
    """Evaluate candidates in preference order. ``inner_system`` tracks residuals assuming all extremes are known."""
    figures = figures.sort_by("turn")
    roles = figures["role"].to_pylist()
    by_role = {
        role: [i for i, value in enumerate(roles) if value == role]
        for role in (EXTREME, OFFERED, SUBTOTAL)
    }
    system = _ResidualSystem(figures["terms"])
    inner_system = _ResidualSystem(figures["inner_terms"])
    for figure in by_role[EXTREME]:
        inner_system.learn(figure)

    published = [False] * len(roles)
    for figure in by_role[OFFERED]:
        is_sum_of_extremes = system.left[figure] and not inner_system.left[figure]
        if is_sum_of_extremes or any(
            roles[other] in (SECRET, EXTREME) for other in system.given_away_by(figure)
        ):
            continue
        published[figure] = True
        system.learn(figure)
        inner_system.learn(figure)

    results = {"published": published}
    for name, residual_system in (("terms", system), ("inner_terms", inner_system)):
        term_type = pa.struct({"piece": pa.int64(), "weight": pa.int64()})
        results[name] = pa.array(
            residual_system.as_seen_by(by_role[SUBTOTAL]), pa.list_(term_type)
        )
    return pa.table(
        {name: results.get(name, figures[name]) for name in figures.column_names}
    )


def _eliminate(terms: Terms, pivot_row: Terms, pivot: int) -> Terms:
    """Eliminate ``pivot`` from ``terms`` in place by subtracting a multiple of ``pivot_row``."""
    factor = terms[pivot] * pow(pivot_row[pivot], -1, PRIME)
    for variable, weight in pivot_row.items():
        terms[variable] = (terms.get(variable, 0) - factor * weight) % PRIME
        if not terms[variable]:
            del terms[variable]
    return terms
