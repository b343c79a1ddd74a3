"""Compute sampling rates that match a corpus to target mixture weights, using only Spark SQL.

A document has membership 1 in its source, and in each domain a membership equal to its posterior.
At rate r and with n tokens, it adds r * n * membership to each group's expected token count.
Projected gradient descent on the rates minimizes the sum of (expected - target)^2 / available over
all groups. Rates and per-source totals stay in DataFrames, so the number of sources can be web
scale. Each step aggregates documents by source and collects only per-domain totals to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    nullifzero,
    struct,
    try_element_at,
    when,
    zip_with,
)

from prorrata.llm.corpus import deduplicate_by_id, uniform_hash
from prorrata.llm.domain_classifier import DomainClassifier, predict_domain_posteriors
from prorrata.operators.joins import fits_broadcast
from prorrata.sources.scratch import keeps_only_result, materialize

log = logging.getLogger(__name__)

CHECKPOINT_INTERVAL = 8
# Every step materializes the per-source totals, in as few files as this limit allows.
SOURCES_PER_FILE = 100_000
# Each token counts in one source and in one domain, so the gradient's Lipschitz constant is 2.
SAFE_STEP_SIZE = 0.5
MAX_STEP_SIZE = 1_000.0
# Lower bound on a group's token count, to avoid division by zero for empty groups.
MIN_TOKENS = 1e-9


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and solver settings. Tokens are whitespace-separated words.

    `domains` and `sources` give relative weights; unlisted groups get weight 0. If omitted, a
    group's weight is its token count to the power `smoothing`, which upweights small groups.
    `max_rate` caps a document's expected number of copies. A group too small to meet its target is
    sampled at that cap, and the shortfall is redistributed to the other groups by weight.

    `tokens` is the token budget. It defaults to the corpus size, capped at `fill` * `max_rate`
    times that size, since weights have no effect when every document is sampled at `max_rate`.
    Optimization stops when every group is within `tolerance` of its target, or after `max_steps`.
    """

    domains: Mapping[str, float] | None = None
    sources: Mapping[str, float] | None = None
    smoothing: float = 0.7
    max_rate: float = 4.0
    tokens: float | None = None
    tolerance: float = 0.002
    max_steps: int = 60
    seed: int = 0
    fill: float = 0.75

    def __post_init__(self) -> None:
        for weights in (self.domains, self.sources):
            if weights is not None and not (
                any(weights.values()) and min(weights.values()) >= 0
            ):
                raise ValueError(
                    "weights must not be negative, and one must be positive"
                )
        if self.max_rate <= 0:
            raise ValueError("max_rate must be positive")
        if not 0 < self.fill <= 1:
            raise ValueError("fill must be above 0 and at most 1")


def compute_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Return each document's `doc_id`, `source`, `n_tokens`, domain `posteriors`, `rate` and `copies`.

    `copies` is the rate stochastically rounded using a hash of the id, so its expected value equals
    the rate. Infeasible targets produce the least-squares solution and a logged warning. Groups
    without tokens get no target. A warning also reports how many groups are too small for their weight.

    Each source, including null, is a separate group. Null texts and texts without words have no
    tokens and rate 0. Rows with a null id are dropped, rows are deduplicated by id (see
    `deduplicate_by_id`), other columns are ignored, and empty input gives empty output.
    """
    return _rates(deduplicate_by_id(docs), classifier, mixture)


def resample_corpus(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Return each document `copies` times (see `compute_mixing_rates`), with columns unchanged."""
    docs = deduplicate_by_id(docs)
    copy_overrides = (
        _rates(docs, classifier, mixture)
        .select("doc_id", "copies")
        .where("copies != 1")
    )
    packed_docs = docs.select("doc_id", struct("*").alias("row"))
    docs_with_copies = packed_docs.join(
        broadcast(copy_overrides) if fits_broadcast(copy_overrides) else copy_overrides,
        "doc_id",
        "left",
    )
    exploded_copies = explode(array_repeat(lit(0), coalesce("copies", lit(1))))
    return docs_with_copies.select("row", exploded_copies).select("row.*")


@keeps_only_result
def _rates(
    docs: DataFrame, classifier: DomainClassifier, mixture: MixtureConfig
) -> DataFrame:
    doc_sources = docs.select("doc_id", col("source").cast("string"))
    memberships = materialize(
        predict_domain_posteriors(docs, classifier).join(doc_sources, "doc_id")
    )
    targets = _compute_token_targets(memberships, classifier.domains, mixture)
    initial_state = _RateState.even(
        memberships, min(targets.mean_rate, mixture.max_rate), mixture.max_rate
    )

    rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
    rounding_offset = uniform_hash(lit("mixing"), lit(mixture.seed), col("doc_id"))
    return _optimize_rates(initial_state, targets, mixture).select(
        "doc_id",
        "source",
        "n_tokens",
        map_from_arrays(lit(classifier.domains), "posteriors").alias("posteriors"),
        rate.alias("rate"),
        floor(rate + rounding_offset).cast("int").alias("copies"),
    )


@dataclass(frozen=True)
class _RateState:
    """The last checkpointed rates and the gradient steps taken since.

    Each step has one rate update per group. Source updates are kept in a DataFrame with a `pulls`
    array per source, so all pending steps are applied in a single join and the documents are
    rewritten only at checkpoints.
    """

    stored: DataFrame
    highest: float
    source_pulls: DataFrame | None = None
    domain_pulls: tuple[Column, ...] = ()

    @classmethod
    def even(cls, memberships: DataFrame, rate: float, max_rate: float) -> _RateState:
        uniform_rate = lit(float(rate))
        return cls(
            memberships.withColumns({"rate": uniform_rate, "before": uniform_rate}),
            max_rate,
        )

    def documents(self) -> DataFrame:
        """Return the documents with their current `rate` and previous rate (`before`)."""
        if self.source_pulls is None:
            return self.stored.withColumn("pulls", array().cast("array<double>"))

        def apply_step(rates: Column, step: Column) -> Column:
            domain_updates = zip_with(
                "posteriors", step["of_domains"], lambda p, x: p * x
            )
            rate = rates[0] + aggregate(
                domain_updates, step["pulls"], lambda acc, x: acc + x
            )
            return array(least(greatest(rate, lit(0.0)), lit(self.highest)), rates[0])

        steps = arrays_zip("pulls", array(*self.domain_pulls).alias("of_domains"))
        return (
            self.stored.join(self.source_pulls, col("source").eqNullSafe(col("pulled")))
            .withColumn(
                "last_two", aggregate(steps, array("rate", "before"), apply_step)
            )
            .withColumns({"rate": col("last_two")[0], "before": col("last_two")[1]})
        )

    def by_source(self, n_domains: int) -> DataFrame:
        """Aggregate each source's `available` tokens and its `expected` tokens, total and `by_domain`.

        `shift` is the last step's change in expected tokens, and `moved` is that step's
        token-weighted squared norm.
        """
        expected_tokens = col("rate") * col("n_tokens")
        rate_delta = col("rate") - col("before")
        domain_tokens = (
            F.sum(expected_tokens * col("posteriors")[k]) for k in range(n_domains)
        )
        source_groups = self.documents().groupBy("source", "pulls")
        return source_groups.agg(
            F.sum("n_tokens").alias("available"),
            F.sum(expected_tokens).alias("expected"),
            array(*domain_tokens).alias("by_domain"),
            F.sum(col("n_tokens") * rate_delta).alias("shift"),
            F.sum(col("n_tokens") * rate_delta**2).alias("moved"),
        )

    def step(
        self, source_totals: DataFrame, source_update: Column, domain_updates: Column
    ) -> _RateState:
        """Return the state after one step. `source_update` is an expression over `source_totals`."""
        pending_updates = source_totals.select(
            "source", array_append("pulls", source_update)
        ).toDF("pulled", "pulls")
        next_state = replace(
            self,
            source_pulls=pending_updates,
            domain_pulls=(*self.domain_pulls, domain_updates),
        )
        if len(next_state.domain_pulls) < CHECKPOINT_INTERVAL:
            return next_state
        return _RateState(
            materialize(next_state.documents().select(self.stored.columns)),
            self.highest,
        )


@dataclass(frozen=True)
class _TokenTargets:
    """Target token counts per source (as an expression over `by_source`) and per domain."""

    of_source: Column
    of_domains: np.ndarray
    in_domains: np.ndarray
    mean_rate: float
    n_sources: int


def _compute_token_targets(
    memberships: DataFrame, domains: Sequence[str], mixture: MixtureConfig
) -> _TokenTargets:
    """Allocate the token budget by weight, separately across sources and across domains."""
    source_weight = _source_weight(mixture)
    source_capacity = when(
        source_weight > 0, col("available") * float(mixture.max_rate)
    ).otherwise(0.0)
    source_totals = materialize(
        _RateState.even(memberships, 1.0, 1.0).by_source(len(domains))
    )
    domain_tokens, total_source_capacity, n_sources = source_totals.agg(
        _domain_totals(len(domains)), _sum_or_zero(source_capacity), count("*")
    ).first()
    domain_tokens = np.array(domain_tokens)
    domain_weights = _domain_weights(domains, domain_tokens, mixture)
    domain_capacities = np.where(
        domain_weights > 0, domain_tokens * mixture.max_rate, 0.0
    )
    corpus_tokens = float(domain_tokens.sum())
    budget = _compute_token_budget(
        corpus_tokens,
        min(total_source_capacity, float(domain_capacities.sum())),
        mixture,
    )

    def split_sources(tokens_per_weight: float) -> tuple[int, float, float]:
        is_capped = source_weight * tokens_per_weight > source_capacity
        capped_tokens = _sum_or_zero(when(is_capped, source_capacity))
        uncapped_weight = _sum_or_zero(when(~is_capped, source_weight))
        return source_totals.agg(
            count_if(is_capped), capped_tokens, uncapped_weight
        ).first()

    def split_domains(tokens_per_weight: float) -> tuple[int, float, float]:
        is_capped = domain_weights * tokens_per_weight > domain_capacities
        return (
            int(is_capped.sum()),
            float(domain_capacities[is_capped].sum()),
            float(domain_weights[~is_capped].sum()),
        )

    source_target = least(
        source_weight * _solve_tokens_per_weight(budget, split_sources, "sources"),
        source_capacity,
    )
    domain_targets = np.minimum(
        domain_weights * _solve_tokens_per_weight(budget, split_domains, "domains"),
        domain_capacities,
    )
    return _TokenTargets(
        source_target,
        domain_targets,
        domain_tokens,
        budget / max(corpus_tokens, 1),
        n_sources,
    )


def _compute_token_budget(
    corpus_tokens: float, capacity: float, mixture: MixtureConfig
) -> float:
    """Return the token budget, capped at the total `capacity` of groups with positive weight."""
    requested = mixture.tokens
    if requested is None:
        requested = corpus_tokens * min(1.0, mixture.fill * mixture.max_rate)
    if capacity < requested * (1 - mixture.tolerance):
        log.warning(
            "the mixture's size was not met: %.0f of %.0f tokens can be had",
            capacity,
            requested,
        )
    return min(requested, capacity)


def _solve_tokens_per_weight(
    budget: float,
    split_groups: Callable[[float], tuple[int, float, float]],
    group_type: str,
) -> float:
    """Find the tokens per unit weight that meet the budget within each group's capacity.

    Given a candidate value, `split_groups` returns the number of capped groups, their total
    capacity, and the total weight of the uncapped groups. The value is increased until no more
    groups become capped (water-filling).
    """
    tokens_per_weight, prev_n_capped = 0.0, -1
    n_capped, capped_tokens, uncapped_weight = split_groups(tokens_per_weight)
    while uncapped_weight and n_capped > prev_n_capped:
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped
        n_capped, capped_tokens, uncapped_weight = split_groups(tokens_per_weight)
    if n_capped:
        log.warning(
            "%d of the %s cannot fill their part and aim at max_rate",
            n_capped,
            group_type,
        )
    return tokens_per_weight


def _optimize_rates(
    state: _RateState, targets: _TokenTargets, mixture: MixtureConfig
) -> DataFrame:
    """Return the best rates found. Uses Barzilai-Borwein step sizes, so the loss is not monotonic."""
    domain_scale = np.maximum(targets.in_domains, MIN_TOKENS)
    domain_tolerance = mixture.tolerance * np.where(
        targets.of_domains > 0, targets.of_domains, domain_scale
    )
    source_scale = greatest("available", lit(MIN_TOKENS))
    source_residual = targets.of_source - col("expected")
    source_tolerance = mixture.tolerance * coalesce(
        nullifzero(targets.of_source), source_scale
    )
    summary_aggs = (
        _domain_totals(len(domain_scale)).alias("by_domain"),
        count_if(F.abs(source_residual) > source_tolerance).alias("unmet"),
        _sum_or_zero(source_residual**2 / source_scale).alias("loss"),
        _sum_or_zero(col("shift") ** 2 / source_scale).alias("curvature"),
        _sum_or_zero(col("moved")).alias("moved"),
    )
    n_files = targets.n_sources // SOURCES_PER_FILE + 1
    best_state = state
    best_loss = np.inf
    prev_expected = None
    for _ in range(mixture.max_steps):
        source_totals = materialize(
            state.by_source(len(domain_scale)).repartition(n_files)
        )
        summary = source_totals.agg(*summary_aggs).first()
        expected = np.array(summary.by_domain)
        domain_residual = targets.of_domains - expected
        if not summary.unmet and (np.abs(domain_residual) <= domain_tolerance).all():
            return state.documents()
        if (
            loss := summary.loss + (domain_residual**2 / domain_scale).sum()
        ) < best_loss:
            best_state, best_loss = state, loss
        step_size = SAFE_STEP_SIZE
        if prev_expected is not None:
            curvature = summary.curvature + float(
                ((expected - prev_expected) ** 2 / domain_scale).sum()
            )
            if curvature <= 1e-9 * loss:
                break
            step_size = min(summary.moved / curvature, MAX_STEP_SIZE)
        source_update = step_size * source_residual / source_scale
        domain_updates = lit(step_size * domain_residual / domain_scale)
        state = state.step(source_totals, source_update, domain_updates)
        prev_expected = expected
    log.warning("the mixture's targets were not met; using the closest rates found")
    return best_state.documents()


def _source_weight(mixture: MixtureConfig) -> Column:
    """Return a source's weight, by name or from its `available` tokens; 0 if unlisted or empty."""
    weight = col("available") ** mixture.smoothing
    if mixture.sources is not None:
        names = [*mixture.sources]
        values = [*map(float, mixture.sources.values())]
        weight_map = map_from_arrays(lit(names), lit(values))
        weight = try_element_at(weight_map, col("source"))
    return coalesce(when(col("available") > 0, weight), lit(0.0))


def _domain_weights(
    domains: Sequence[str], available: np.ndarray, mixture: MixtureConfig
) -> np.ndarray:
    """Return each domain's weight, by name or from its `available` tokens; 0 if unlisted or empty."""
    if mixture.domains is None:
        weights = available**mixture.smoothing
    else:
        weights = np.array([mixture.domains.get(name, 0.0) for name in domains], float)
    return np.where(available > 0, weights, 0.0)


def _domain_totals(n_domains: int) -> Column:
    return array(*(_sum_or_zero(col("by_domain")[k]) for k in range(n_domains)))


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0.0))
