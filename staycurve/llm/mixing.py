"""Temperature-based sampling of corpus sources.

A source's weight is its share of all tokens raised to an exponent and normalised: 1 keeps the
original distribution, and 0 weights all sources equally. Each source is then sampled up to its
share of a token budget. Its documents are hashed into blocks, the block order is reshuffled every
epoch, and sampling stops at the document boundary closest to the budget.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from staycurve.functions.arrays import columns_to_numpy
from staycurve.llm.rows import (
    IDENTITY_COLUMNS,
    identity_columns,
    flatten_row_struct,
    row_struct,
)
from staycurve.operators.joins import join_dimension
from staycurve.operators.ordered import OrderedFrame, exclusive_prefix_sum
from staycurve.runtime import materialize

_DOCUMENT_KEY = ["source_key", *IDENTITY_COLUMNS]


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing."""

    target_entropy: float | None = None
    """Target entropy of the weights, in bits. Derived from ``evenness`` if None."""
    evenness: float = 0.75
    """Interpolation factor between the entropy of the original (0) and uniform (1) weights."""
    max_epochs: float = 2.0
    """Maximum number of passes over any source. Takes precedence over the target entropy."""
    budget_share: float = 1.0
    """Token budget of the mixture, as a multiple of the corpus token count."""
    block_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError("budget_share must be positive and at most max_epochs.")


def mix_sources(
    docs: DataFrame, token_count: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return one row for each time a document is sampled, using ``token_count`` as its size.

    Adds ``n_tokens``, ``source_weight``, ``epoch`` (0-based), ``block`` and ``position``. Sorting
    by ``position`` (0 to 1) interleaves the sources so any contiguous range has the target mix.

    A null ``source`` is treated as a separate source. Each document counts as at least one token,
    even if its size is null. Duplicates on source, id and text are all counted and are sampled
    together. Empty input gives empty output. The sample depends only on the seed and the data, not
    on partitioning or row order.
    """
    key_columns = [xxhash64("source").alias("source_key"), *identity_columns()]
    doc_sizes = docs.select(
        *key_columns, greatest(token_count.cast("bigint"), lit(1)).alias("n_tokens")
    )
    documents = materialize(
        doc_sizes.groupBy(_DOCUMENT_KEY).agg(
            F.max("n_tokens").alias("n_tokens"), F.sum("n_tokens").alias("tokens")
        )
    )
    samples = _sample_documents(
        join_dimension(
            documents, _compute_token_budgets(documents, settings), "source_key", "id"
        ),
        settings,
    )
    sampled_docs = docs.select(row_struct(docs), *key_columns).join(
        samples, _DOCUMENT_KEY
    )
    return flatten_row_struct(
        sampled_docs, "n_tokens", "source_weight", "epoch", "block", "position"
    )


def choose_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, settings: MixSettings
) -> float:
    """Return the largest exponent meeting the target entropy, increased to respect ``max_epochs``.

    ``n_sources[i]`` sources have ``sizes[i]`` tokens each.
    """
    shares = sizes / (sizes @ n_sources)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ n_sources)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ n_sources

    def max_source_epochs(exponent: float) -> float:
        return settings.budget_share * (weights(exponent) / shares).max()

    target = settings.target_entropy
    if target is None:
        target = entropy(1) + settings.evenness * (entropy(0) - entropy(1))
    return max(
        _bisect(entropy, target), _bisect(max_source_epochs, settings.max_epochs)
    )


def _bisect(decreasing_fn: Callable[[float], float], target: float) -> float:
    """Solve ``decreasing_fn(x) == target`` on [0, 1], falling back to the nearest endpoint."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if decreasing_fn(middle) > target else (low, middle)
    return high


def _compute_token_budgets(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the size, weight and token budget of each source."""
    sources = materialize(
        documents.groupBy("source_key").agg(F.sum("tokens").alias("size"))
    )
    # Safe to collect for any number of sources: fewer than sqrt(2 * total tokens) distinct sizes.
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    sizes, n_sources = (
        column.astype(float) for column in columns_to_numpy(histogram, "size", "count")
    )
    exponent = choose_exponent(sizes, n_sources, settings) if len(sizes) else 1.0
    weight = F.pow("size", exponent) / float(sizes**exponent @ n_sources)
    budget = F.round(weight * float(settings.budget_share * (sizes @ n_sources))).cast(
        "bigint"
    )
    return sources.withColumns({"source_weight": weight, "budget": budget})


def _sample_documents(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the (document, epoch) pairs whose token midpoint is within the source's budget."""
    seed = lit(settings.seed)
    block_key = ["source_key", "block"]
    n_blocks = ceil(col("size") / settings.block_tokens)
    n_epochs = ceil(col("budget") / col("size")).cast("int")
    documents = documents.filter("budget > 0").withColumn(
        "block", pmod(xxhash64(seed, *IDENTITY_COLUMNS), n_blocks)
    )
    block_epochs = (
        documents.groupBy(*block_key, n_epochs.alias("n_epochs"))
        .agg(F.sum("tokens").alias("block_size"))
        .withColumn("epoch", explode(sequence(lit(0), col("n_epochs") - 1)))
        .withColumn("turn", xxhash64(seed, "epoch", *block_key))
    )
    schedule = OrderedFrame.of(
        block_epochs, ["epoch", "turn", "block"], by=["source_key"]
    )
    schedule = schedule.scan(block_start=exclusive_prefix_sum(col("block_size"))).frame

    block_window = Window.partitionBy(*block_key, "epoch").orderBy(
        xxhash64("turn", *IDENTITY_COLUMNS), *IDENTITY_COLUMNS
    )
    midpoint = (
        col("block_start") + F.sum("tokens").over(block_window) - col("tokens") / 2
    )
    return (
        documents.join(schedule, block_key)
        .filter("block_start < budget")
        .withColumn("position", midpoint / col("budget"))
        .filter("position < 1")
    )
