"""Net Promoter Score arithmetic and the banding rules used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_flag(classification: Column | str, word: str) -> Column:
    """1 when the class is exactly ``word`` (case-sensitive), else 0."""
    return F.when(_col(classification) == F.lit(word), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def nps_ratio(promoters: Column | str, neutrals: Column | str, detractors: Column | str) -> Column:
    """Unrounded NPS in percent; NULL when nobody answered.

    The division happens before the scaling by 100, so rounding sees the same
    value as the dashboard did (23/40 x 100 rounds to 57).
    """
    p, n, d = _col(promoters), _col(neutrals), _col(detractors)
    return F.try_divide((p - d).cast("double"), (p + n + d).cast("double")) * F.lit(100.0)


def round_score(ratio: Column, places: int = 0) -> Column:
    """Half-away-from-zero rounding; ``-0.0`` becomes ``0.0``."""
    return F.round(ratio, places) + F.lit(0.0)


def nps_band(ratio: Column, null_band: str | None = None) -> Column:
    """Critical below 0, Quality up to 50, Excellence above.

    A NULL ratio gets ``null_band``: the row-level consolidated table keeps
    ``Excellence`` there, reports keep NULL.
    """
    band = (
        F.when(ratio < 0, F.lit("Critical"))
        .when(ratio <= 50, F.lit("Quality"))
        .when(ratio.isNotNull(), F.lit("Excellence"))
    )
    return band.otherwise(F.lit(null_band)) if null_band is not None else band


def nps_band_order(ratio: Column) -> Column:
    return F.when(ratio < 0, F.lit(1)).when(ratio <= 50, F.lit(2)).otherwise(F.lit(3)).cast("bigint")


def age_band(age: Column | str) -> Column:
    """Age bands of the dashboard; minors fall in the youngest band."""
    a = _col(age)
    return (
        F.when(a.between(0, 24), F.lit("18-24"))
        .when(a.between(25, 34), F.lit("25-34"))
        .when(a.between(35, 44), F.lit("35-44"))
        .when(a.between(45, 54), F.lit("45-54"))
        .when(a.between(55, 64), F.lit("55-64"))
        .when(a > 64, F.lit("65+"))
        .otherwise(F.lit("N/A"))
    )


# Every age band, plus the day total used by the dense grid.
AGE_BANDS = ("18-24", "25-34", "35-44", "45-54", "55-64", "65+", "N/A")
ALL_BANDS = "ALL"


def frequency_band(order_count: Column | str, zero_label: str | None = None) -> Column:
    """Purchase-frequency band; zero orders fall in the top band by default."""
    n = _col(order_count)
    band = F.when(n == 1, F.lit("1x")).when(n.between(2, 3), F.lit("2-3x")).when(n.between(4, 6), F.lit("4-6x"))
    if zero_label is not None:
        band = band.when(n == 0, F.lit(zero_label))
    return band.otherwise(F.lit("7x or more"))
