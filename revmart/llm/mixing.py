"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.llm.ordering import with_prefix_sums
from revmart.llm.selection import row_key, take
from revmart.operators.frames import join_groups, create_literal_df, materialize
from revmart.operators.skew import skew_join

Weights = Mapping[str | None, float] | Sequence[float]

WORD = r"[^\x20\x09-\x0D]+"
# Copies are summed as decimals, which, unlike doubles, give the same total regardless of partitioning. A precision
# of 15 keeps the sums within Spark's maximum of 38 digits, beyond which it rounds.
_DECIMAL_SCALE = 10
_COPIES_TYPE = f"decimal(15,{_DECIMAL_SCALE})"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``docs`` (doc_id, source, text) is sampled into the mix.

    A budget of ``share`` times the total word count is allocated to the sources by weight. Each target is capped at
    ``max_epochs`` times the source's word count, and the excess is redistributed to the other sources by weight.

    A document's expected number of copies is ``target / source_size``. Within a source these values are accumulated
    from a single random offset, and a document is sampled once for each integer its interval of the sum crosses.
    Documents are ordered by size, so a source misses its target by less than the size of its longest document.

    A null source is treated like any other. Null or blank texts have size 0, and long texts are never truncated.
    Nothing is sampled from a source with no words or zero weight. Every row counts as a document, including
    duplicates and rows with a null id. Empty input yields an empty plan, and the plan is deterministic regardless of
    partitioning.

    Args:
        weights: A mapping from source to weight, where omitted sources get 0, or a sequence assigned round-robin to
            the sources in code point order, nulls last.

    Returns:
        One row per document: doc_id, size (word count), source_size, target (the source's word budget), taken
        (sampled words, including repeats), copies, source, and key (the join key used by ``mix``).
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select(_document_key().alias("key"), "source", word_count.alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(
        materialize(_with_weights(sources, weights)), share, max_epochs
    )

    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("origin")
    expected_copies = (
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
        .cast(_COPIES_TYPE)
        .alias("expected")
    )
    sampling_rates = targets.select(join_key, "source_size", "target", expected_copies)
    hashed_docs = doc_sizes.select(
        "*", join_key, F.xxhash64(F.lit(seed), "key").alias("draw")
    )
    cumulative = with_prefix_sums(
        skew_join(hashed_docs, sampling_rates, "origin"),
        ["size", "draw", "key"],
        ["source"],
        before=F.col("expected"),
    )

    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**_DECIMAL_SCALE))
        / 10**_DECIMAL_SCALE
    ).cast(_COPIES_TYPE)
    start = offset + F.col("before")
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("long")
    sampled_words = (copies * F.col("size")).alias("taken")
    return cumulative.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
        "key",
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: each document, with its id and all columns, repeated as specified by ``plan_mix``."""
    return take(docs, _document_key(), plan_mix(docs, weights, share, max_epochs, seed))


def _document_key() -> Column:
    return row_key("source", "text")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        weight_rows = [
            {"source": source, "weight": weight}
            for source, weight in zip(weights, values)
        ]
        weights_df = create_literal_df(
            sources.sparkSession, weight_rows, "source string, weight double"
        )
        return join_groups(sources, weights_df, ["source"]).fillna({"weight": 0.0})
    ranked = with_prefix_sums(
        sources.withColumn("last", F.isnull("source")),
        ["last", "source"],
        rank=F.lit(1),
    )
    weight = F.get(F.lit(values), (F.col("rank") % len(values)).cast("int"))
    return ranked.select("source", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: find the words per unit of weight at which the capped targets sum to the budget.

    Sources reach their caps in ascending order of cap per weight. Assuming that only the first k are capped gives a
    lower bound on this rate, which is exact for the correct k. The true rate is therefore the maximum over all k.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    weighted = sources.where(weight > 0).withColumn("room", cap / weight)
    cumulative = with_prefix_sums(
        weighted, ["room", "source"], capped_words=cap, capped_weight=weight
    )
    remaining_budget = share * (total_words or 0) - F.col("capped_words")
    (words_per_weight,) = cumulative.agg(
        F.max(
            F.try_divide(remaining_budget, (total_weight or 0) - F.col("capped_weight"))
        )
    ).first()
    return sources.withColumn(
        "target", F.least(cap.cast("double"), weight * (words_per_weight or 0.0))
    )
