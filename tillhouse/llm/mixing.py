"""Mix sources to target weights with Poisson resampling, using only built-in DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import lookup_join, packed, unpack_rows
from tillhouse.llm.scratch import stored
from tillhouse.session import configure


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, target ``share`` of the mix and required sampling ``rate`` for each ``source``.

    A document's size is its character count plus one for the trailing separator, and the mix is ``epochs``
    times the size of the corpus. Shares are proportional to ``weights``, normalized over the sources that
    have documents; a source without a weight gets a share of zero. Without ``weights``, shares are proportional
    to ``size ** (1 / temperature)``, which upsamples small sources. Null is treated as a separate source.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights finite and not negative"
        )
    configure(docs.sparkSession)
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _weight_by_source(weights)
    )
    sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size")
    )
    sources = stored(sizes.withColumn("weight", weight))
    total_size, total_weight = sources.select(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / F.col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document by a Poisson-distributed count with its source's rate as the mean, then shuffle.

    See ``compute_sampling_rates`` for the rates. The result has the input columns plus ``copy`` (1-based)
    and ``shuffle_key`` (in [0, 1)), and is sorted by that key across and within partitions. Counts and keys
    are derived from hashes of ``seed`` and ``doc_id``, so reruns and task retries produce the same mix.

    Rows with a null ID are hashed by their text instead. Rows that share an ID get the same counts and keys,
    so they are adjacent in unspecified order. Null and empty texts are sampled like any other, empty input
    produces empty output, and existing ``copy`` or ``shuffle_key`` columns are replaced.
    """
    cdfs = stored(
        _build_poisson_cdfs(compute_sampling_rates(docs, weights, temperature, epochs))
    )
    doc_key = F.coalesce(F.col("doc_id").cast("string"), F.md5("text"), F.lit(""))
    rows = packed(docs, key=F.struct("source"), identity=doc_key)
    with_cdf = lookup_join(
        rows,
        cdfs,
        "key",
        F.size("cdf") * 8 + F.coalesce(F.octet_length("key.source"), F.lit(0)),
    )
    with_draw = with_cdf.withColumn(
        "draw", _hash_to_uniform(F.lit(seed), F.col("identity"))
    )
    num_copies = F.col("least") + F.size(
        F.filter("cdf", lambda cumulative_prob: cumulative_prob <= F.col("draw"))
    )
    copies = with_draw.select(
        "row", "identity", F.explode(F.sequence(F.lit(0), num_copies)).alias("copy")
    ).filter("copy > 0")
    mixed = unpack_rows(
        copies,
        copy=F.col("copy"),
        shuffle_key=_hash_to_uniform(F.lit(seed), F.col("identity"), F.col("copy")),
    )
    # The keys are uniform, so equal-width ranges balance the partitions without the sampling pass of a global sort.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.floor(F.col("shuffle_key") * num_partitions).cast("int")
    return mixed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a Poisson ``cdf`` lookup table for each source, starting at count ``least``.

    The table covers ten standard deviations on each side of the mean; no 52-bit draw can fall outside it.
    """
    rate = F.col("rate")
    half_width = 10 * F.sqrt(rate) + 10
    min_count = F.greatest(F.lit(0), F.floor(rate - half_width))
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    # Use the recurrence P(count) = P(count - 1) * rate / count in log space to avoid factorial overflow.
    log_ratio = F.when(
        F.col("count") > min_count, F.log(rate / F.col("count"))
    ).otherwise(0.0)
    return (
        rates.filter(rate > 0)
        .select(
            "source",
            "rate",
            F.explode(F.sequence(min_count, F.ceil(rate + half_width))).alias("count"),
        )
        .withColumn("mass", F.exp(F.sum(log_ratio).over(cumulative_window)))
        .withColumn(
            "cumulative",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.min("count").alias("least"),
            F.sort_array(F.collect_list("cumulative")).alias("cdf"),
        )
        .select(F.struct("source").alias("key"), "least", "cdf")
    )


def _weight_by_source(weights: Mapping[str | None, float]) -> Column:
    weight_exprs = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*weight_exprs, F.lit(0.0))


def _hash_to_uniform(*columns: Column) -> Column:
    """Map ``columns`` to a uniform value in [0, 1) using the first 52 bits of their hash."""
    return F.conv(F.substring(F.md5(F.concat_ws(":", *columns)), 1, 13), 16, 10).cast(
        "long"
    ) / float(1 << 52)
