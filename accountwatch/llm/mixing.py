"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Sampling depends only on each document's source, size and random draw. These are aggregated into a few parameters per
source, which are then applied map-side to avoid shuffling the document text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwatch.llm.frames import document_key, pack_rows, unpack_rows
from accountwatch.operators.lookup import Lookup
from accountwatch.operators.ordering import rank_summary, running_totals, top_rows
from accountwatch.sources.workspace import checkpoint

WORD = r"[^\x20\x09-\x0D]+"

_INCLUSION_PROBABILITY = "least(1D, scale * appeal)"
_IS_NON_CERTAINTY = f"{_INCLUSION_PROBABILITY} > 0 AND {_INCLUSION_PROBABILITY} < 1"
_UNIFORM = f"((shiftrightunsigned(xxhash64(draw, attempt), 12) + 0.5D) / {2**52}D)"
_PARETO_RANK = f"{_UNIFORM} / (1 - {_UNIFORM}) / ({_INCLUSION_PROBABILITY} / (1 - {_INCLUSION_PROBABILITY}))"


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    size_bias: float = 1.0,
    attempts: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    The word budget, ``volume`` times the total word count, is allocated to sources in proportion to ``weights``
    (``source``, ``weight``). Each ``target`` is capped at ``max_copies`` times its ``source_size``, and the excess is
    redistributed to the other sources by weight. Every document first gets ``floor(target / source_size)`` copies.
    The remainder is filled with one extra copy of a fixed-size sample, in which a document's inclusion probability is
    proportional to its word count (``size``) raised to ``size_bias``: at 1 the longest documents are always included,
    and at 0 sampling is uniform. The word count of a fixed-size sample varies, so each source draws ``attempts``
    independent samples and keeps the one whose total words (``taken``) are closest to its target.

    A null source is treated like any other. Sources without a positive weight get no copies, and a source with several
    weights uses the maximum. Null and blank texts have size 0 and are never sampled for the extra copy. Rows with the
    same ID and text are sampled together. The result depends on the seed but not on the partitioning. Empty input
    gives empty output, and output columns overwrite existing columns of the same name.
    """
    if not (volume >= 0 and size_bias >= 0 and min(max_copies, attempts) >= 1):
        raise ValueError(
            "volume and size_bias must not be negative, and max_copies and attempts must be at least 1"
        )
    packed = pack_rows(
        documents,
        origin=_source_join_key(),
        size=word_count("text"),
        draw=F.xxhash64(F.lit(seed), document_key()),
    )
    packed = packed.withColumn(
        "appeal",
        F.when(F.col("size") > 0, F.pow("size", F.lit(size_bias))).otherwise(0.0),
    )
    metadata = checkpoint(packed.drop("row"))

    size_counts = Lookup.of(metadata.groupBy("origin", "size", "appeal").count()).frame
    designs = Lookup.of(
        _sampling_designs(
            size_counts,
            _allocate_source_targets(size_counts, weights, volume, max_copies),
        )
    )
    sampling_params = Lookup.of(
        designs.frame.join(_best_samples(metadata, designs, attempts), "origin", "left")
    )

    is_sampled = f"CASE WHEN {_IS_NON_CERTAINTY} THEN nvl({_PARETO_RANK} <= last_rank, false) ELSE {_INCLUSION_PROBABILITY} = 1 END"
    mixed = sampling_params.join_to(packed, ["origin"]).withColumn(
        "copies", F.expr(f"int(whole) + int({is_sampled})")
    )
    mixed = mixed.withColumn("taken", F.expr("copies * size"))
    return unpack_rows(mixed, "size", "source_size", "target", "taken", "copies")


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered from 1 in ``copy_no``."""
    return mixed.withColumn(
        "copy_no", F.expr("explode(if(copies > 0, sequence(1, copies), array()))")
    )


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = rank_summary(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("place") - 1) % len(cycle)
    ]
    return sources.select("source", weight.alias("weight"))


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col("source").alias("source"))


def _allocate_source_targets(
    size_counts: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by water-filling: each source's target is ``min(ceiling, level * weight)``.

    Sources saturate in order of ``ceiling / weight``. For each source, assuming that only the preceding sources are
    saturated gives a lower bound on the level. The bound is exact for one source, so the level is the maximum bound.
    """
    valid_weights = weights.where("weight > 0 AND weight < double('inf')")
    max_weights = valid_weights.groupBy(_source_join_key().alias("origin")).agg(
        F.expr("double(max(weight)) AS weight")
    )
    source_sizes = size_counts.groupBy("origin").agg(
        F.expr("sum(size * count) AS source_size")
    )
    ceiling = F.col("source_size") * max_copies
    sources = Lookup.of(
        source_sizes.join(max_weights, "origin", "left").withColumn("ceiling", ceiling)
    ).frame

    word_budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted = sources.where("weight IS NOT NULL").withColumn(
        "reach", F.expr("ceiling / weight")
    )
    cumulative = running_totals(
        weighted, [], ["reach", "origin"], {"ceilings": "ceiling", "weights": "weight"}
    )
    level_bound = (word_budget - F.expr("ceilings - ceiling")) / F.expr(
        "greatest(weights_total - weights, 0) + weight"
    )
    level = cumulative.agg(F.max(level_bound)).first()[0] or 0.0
    target = F.least(F.col("ceiling").cast("double"), level * F.expr("nvl(weight, 0)"))
    return sources.select("origin", "source_size", target.alias("target"))


def _sampling_designs(size_counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's base copy count (``whole``), probability ``scale``, sample size and sample word target.

    The scale converts sampling weights (``appeal``) to inclusion probabilities, capped at 1, such that the expected
    word count equals the remainder of the target. Like the targets, it is solved by water-filling. Each source has one
    row per distinct document size, which is at most ``sqrt(2 * source_size)`` rows.
    """
    joined = size_counts.join(
        targets.withColumn(
            "whole", F.expr("floor(nvl(try_divide(target, source_size), 0))")
        ),
        "origin",
    )
    longer_doc_words = (
        "source_size - sum(size * count) OVER (PARTITION BY origin ORDER BY size)"
    )
    cumulative_weighted_words = (
        "sum(size * count * appeal) OVER (PARTITION BY origin ORDER BY size)"
    )
    bound = F.expr(
        f"try_divide(target - whole * source_size - ({longer_doc_words}), {cumulative_weighted_words})"
    )
    scale = F.expr("greatest(max(bound) OVER (PARTITION BY origin), 0)")
    scaled = joined.withColumn("bound", bound).withColumn("scale", scale)
    sample_size = F.expr(
        f"bigint(round(sum(if({_IS_NON_CERTAINTY}, count * {_INCLUSION_PROBABILITY}, 0)))) AS sample_size"
    )
    sample_words = F.expr(
        f"target - whole * source_size - sum(if({_INCLUSION_PROBABILITY} = 1, count * size, 0)) AS sample_words"
    )
    return scaled.groupBy("origin", "source_size", "target", "whole", "scale").agg(
        sample_size, sample_words
    )


def _best_samples(metadata: DataFrame, designs: Lookup, attempts: int) -> DataFrame:
    """Return each source's best ``attempt`` and the Pareto rank of the last document in that sample.

    A document's rank is its random odds divided by its inclusion odds. Large sources are ranked in slices.
    """
    candidates = designs.join_to(metadata, ["origin"]).where(_IS_NON_CERTAINTY)
    trials = candidates.withColumn(
        "attempt", F.expr(f"explode(sequence(1, {attempts:d}))")
    )
    ranked = trials.selectExpr(
        "origin",
        "attempt",
        "size",
        "sample_size",
        "sample_words",
        f"{_PARETO_RANK} AS rank",
    )
    cumulative = running_totals(
        ranked, ["origin", "attempt"], ["rank"], {"place": "1", "words": "size"}
    )
    samples = cumulative.where("place = sample_size")
    best = top_rows(
        samples, ["origin"], [F.expr("abs(words - sample_words)"), "attempt"], 1
    )
    return best.selectExpr("origin", "attempt", "rank AS last_rank")
