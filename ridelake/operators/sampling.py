"""Stratified Bernoulli sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, fraction: float | dict, row_id: list[Column], seed: int = 42) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fraction`` is one probability for every stratum or a mapping from
    stratum value to probability (NULL strata use the ``None`` entry, other
    missing strata keep nothing). Each row's draw is a hash of the seed and
    ``row_id``, which must tell all rows apart: the same input and seed give the
    same sample however the input is split into tasks, and identical repeated
    rows are drawn independently.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *row_id), F.lit(1 << 52)) / F.lit(float(1 << 52))
    if isinstance(fraction, dict):
        p = F.lit(fraction.get(None, 0.0))
        for value, frac in fraction.items():
            if value is not None:
                p = F.when(F.col(stratum) == value, F.lit(frac)).otherwise(p)
        p = F.when(F.col(stratum).isNull(), F.lit(fraction.get(None, 0.0))).otherwise(p)
    else:
        p = F.lit(float(fraction))
    return df.where(draw < p)
