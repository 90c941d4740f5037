"""Temperature sampling: smooths the token distribution across sources and samples a training mixture from it.

Implemented entirely in Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.llm.corpus import KEY, join_by_document_key, document_key, text_or_empty
from stakegraph.plans.joins import lookup_join
from stakegraph.plans.sized import Sized, save
from stakegraph.plans.windows import SkewAwareWindow

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Each job evaluates every possible midpoint for its bisection steps. Together they find the exponent to 2 ** -20.
BISECTION_STEPS_PER_JOB = 5
BISECTION_JOBS = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for sampling a training mixture.

    ``target_entropy`` is the entropy of the source weights as a fraction of the entropy of uniform weights.
    ``max_epochs`` caps how often a source is repeated and takes precedence. ``token_budget`` defaults to the
    corpus size. Documents are sampled in blocks of about ``block_documents``.
    """

    target_entropy: float = 0.999
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_documents: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if (
            self.max_epochs <= 0
            or self.block_documents <= 0
            or (self.token_budget or 0) < 0
        ):
            raise ValueError(
                "max_epochs and block_documents must be positive, and token_budget not negative"
            )


def mix_sources(
    documents: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Sample documents so that each ``source`` fills its token quota, returning one row per document per epoch.

    Adds ``n_tokens`` (word count plus an end-of-document token), a zero-based ``epoch``, the source's ``weight``,
    the ``exponent`` used to compute it, and a ``position`` between 0 and 1. Sorting by ``position`` interleaves
    the sources evenly. Each source is within half a document of its quota.

    A null source is treated as a separate source, and null or empty text counts as one token. Rows with the same
    id, text and source are sampled together, as one long document. The sample is deterministic for given rows
    and seed.
    """
    key_columns = document_key("source")
    token_count = (F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) + 1).cast(
        "bigint"
    )
    source_key = F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    )
    token_counts_df = documents.select(
        *key_columns, source_key.alias("pool"), token_count.alias("n_tokens")
    )
    document_tokens = save(
        summarize(token_counts_df, [*KEY, "pool", "n_tokens"], tokens="sum(n_tokens)")
    )
    source_weights = save(
        compute_source_weights(
            summarize(
                document_tokens.df, ["pool"], tokens="sum(tokens)", entries="count(*)"
            ),
            config,
        )
    )
    return join_by_document_key(
        documents,
        _sample_to_quota(document_tokens, source_weights, config),
        "inner",
        key_columns,
    )


def compute_source_weights(sources_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``quota`` to a table of per-source ``tokens``, which must be positive."""
    source_tokens = save(sources_df, total="nvl(sum(tokens), 0)")
    total_tokens = source_tokens.totals["total"]
    budget = total_tokens if config.token_budget is None else config.token_budget
    if total_tokens and budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens take more than {config.max_epochs} epochs of a corpus of {total_tokens}"
        )
    exponent, normaliser = (
        _bisect_exponent(source_tokens, budget, config) if total_tokens else (1.0, 1.0)
    )
    weighted_df = source_tokens.df.withColumns(
        {"weight": F.pow("tokens", exponent) / normaliser, "exponent": F.lit(exponent)}
    )
    return weighted_df.withColumn(
        "quota", F.round(F.col("weight") * budget).cast("bigint")
    )


def _bisect_exponent(
    source_tokens: Sized, budget: int, config: MixtureConfig
) -> tuple[float, float]:
    """Bisect for the exponent in (0, 1] at which the entropy target or the epoch cap is first reached.

    Returns the exponent and its normaliser, ``sum(tokens ** exponent)``. Entropy and the smallest source's epochs
    both increase as the exponent decreases. The number of sources is unbounded, so Spark computes the sums.
    """
    target_entropy = config.target_entropy * math.log(source_tokens.rows)
    low, high, normaliser = 0.0, 1.0, float(source_tokens.totals["total"])
    for _ in range(BISECTION_JOBS):
        midpoints = [
            low + (high - low) * step / 2**BISECTION_STEPS_PER_JOB
            for step in range(1, 2**BISECTION_STEPS_PER_JOB)
        ]
        candidates_df = source_tokens.df.select(
            "tokens", F.explode(F.lit(midpoints)).alias("exponent")
        )
        stats_df = summarize(
            candidates_df.withColumn("power", F.pow("tokens", "exponent")),
            ["exponent"],
            normaliser="sum(power)",
            entropy="ln(sum(power)) - sum(power * ln(power)) / sum(power)",
            epochs=f"{budget} * max(power / tokens) / sum(power)",
        )
        stats_by_exponent = {row.exponent: row for row in stats_df.collect()}
        for _ in range(BISECTION_STEPS_PER_JOB):
            stats = stats_by_exponent[(low + high) / 2]
            if (
                source_tokens.rows > 1
                and stats.entropy < target_entropy
                and stats.epochs <= config.max_epochs
            ):
                high, normaliser = stats.exponent, stats.normaliser
            else:
                low = stats.exponent
    return high, normaliser


def _sample_to_quota(
    document_tokens: Sized, source_weights: Sized, config: MixtureConfig
) -> DataFrame:
    """Treat each source as a token stream and select the documents whose midpoint falls within its quota.

    Documents are hashed into blocks, and each epoch orders the blocks by a new seeded permutation. Offsets are
    running sums within each block and then across blocks, so a large source is never sorted in a single task.
    """
    source_plans = source_weights.select(
        "*", f"ceil(entries / {config.block_documents}) AS blocks"
    )
    seeded_hash = F.xxhash64(F.lit(config.seed), *KEY)
    block_id = F.pmod(seeded_hash, "blocks")
    bucketed_df = lookup_join(
        document_tokens, source_plans.select("pool", "blocks"), ["pool"], "left"
    ).withColumn("block", block_id)
    block_window = Window.partitionBy("pool", "block").orderBy(seeded_hash, *KEY)
    midpoints_df = bucketed_df.withColumn(
        "middle", F.sum("tokens").over(block_window) - F.col("tokens") / 2
    )

    blocks_df = lookup_join(
        summarize(bucketed_df, ["pool", "block"], block_tokens="sum(tokens)"),
        source_plans,
        ["pool"],
    )
    epoch_expr = "explode(sequence(0, int((quota - 1) div tokens))) AS epoch"
    block_epochs_df = blocks_df.selectExpr(
        "pool", "block", "block_tokens", "quota", "weight", "exponent", epoch_expr
    )
    permuted_blocks = save(
        block_epochs_df.withColumn(
            "turn", F.xxhash64(F.lit(config.seed), "pool", "epoch", "block")
        )
    )
    source_window = SkewAwareWindow(
        permuted_blocks, ["pool"], ["epoch", "turn", "block"]
    )
    block_offsets_df = source_window.running_sum(
        source_window.df, "block_tokens", "end"
    ).selectExpr("*", "end - block_tokens AS start")

    sampled_df = midpoints_df.join(
        block_offsets_df.where("start < quota"), ["pool", "block"]
    ).where("start + middle < quota")
    return sampled_df.selectExpr(
        *KEY,
        "n_tokens",
        "epoch",
        "weight",
        "exponent",
        "(start + middle) / quota AS position",
    )
