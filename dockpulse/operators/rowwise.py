"""Helpers for expensive per-row work (JSON parsing and validation)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add columns computed exactly once per row.

    Projections referencing a parsed value many times (or a filter pushed
    below them) would otherwise get the parse expression inlined at every
    reference. Passing the row through a one-element ``inline`` generator
    makes the new columns plain attributes for everything above it.
    """
    packed = F.struct(*[F.col(c) for c in df.columns], *[e.alias(n) for n, e in cols.items()])
    return df.select(F.inline(F.array(packed)))


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy per-row work.

    A large table arrives in many file splits and is left as it is; a small
    one (fewer splits than cores) is redistributed round-robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def json_object(text: Column) -> Column:
    """The JSON object that makes up the whole text as a VARIANT, else NULL.

    The parser ignores what follows the first value. The text is therefore
    parsed as an array element with its own hash after it: anything but white
    space around the object moves the hash or hides it.
    """
    seal = F.xxhash64(text)
    parsed = F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    return F.transform(F.array(parsed), lambda p: F.when(
        F.call_function("try_variant_get", p, F.lit("$[0]"), F.lit("map<string,variant>")).isNotNull()
        & F.coalesce(F.call_function("try_variant_get", p, F.lit("$[1]"), F.lit("bigint")) == seal, F.lit(False))
        & F.call_function("variant_get", p, F.lit("$[2]")).isNull(),
        F.call_function("variant_get", p, F.lit("$[0]"))))[0]
