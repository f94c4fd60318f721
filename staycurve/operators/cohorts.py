"""Definitions of the restaurant cohorts that the studies compare."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat_ws, expr, inline, lit, struct, when

from staycurve.schemas import SEGMENT_FLAGS


@dataclass(frozen=True)
class Cohort:
    """A group of restaurants defined by a SQL predicate. Cohorts may overlap."""

    name: str
    condition: str


@dataclass(frozen=True)
class Comparison:
    """A comparison between two cohorts (arms). Restaurants in neither arm are excluded."""

    name: str
    a: Cohort
    b: Cohort


COMPARISONS = (
    Comparison(
        "club", Cohort("club", "has_club = 1"), Cohort("no_club", "has_club = 0")
    ),
    Comparison(
        "ifood", Cohort("ifood", "has_ifood = 1"), Cohort("no_ifood", "has_ifood = 0")
    ),
    Comparison(
        "club_multistore",
        Cohort("club_multistore", "has_club = 1 AND is_multistore_related = 1"),
        Cohort("no_club_no_multistore", "has_club = 0 AND is_multistore_related = 0"),
    ),
    Comparison(
        "delivery_ifood",
        Cohort("delivery_ifood", "only_delivery = 1 AND has_ifood = 1"),
        Cohort("delivery_no_ifood", "only_delivery = 1 AND has_ifood = 0"),
    ),
)
COHORTS = {
    arm.name: arm for comparison in COMPARISONS for arm in (comparison.a, comparison.b)
}


def tag_cohorts(
    df: DataFrame, comparisons: Sequence[Comparison] = COMPARISONS
) -> DataFrame:
    """Emit each row once per matching arm, adding ``comparison``, ``cohort`` and ``in_a``."""
    tags = [
        when(
            expr(arm.condition), struct(lit(comparison.name), lit(arm.name), lit(in_a))
        )
        for comparison in comparisons
        for arm, in_a in ((comparison.a, True), (comparison.b, False))
    ]
    tag_array = array(*tags).cast(
        "array<struct<comparison: string, cohort: string, in_a: boolean>>"
    )
    return df.select("*", inline(tag_array)).filter("cohort IS NOT NULL")


def with_segment(df: DataFrame) -> DataFrame:
    """Add ``segment``, the restaurant's five product flags concatenated, such as ``01001``."""
    return df.withColumn("segment", concat_ws("", *SEGMENT_FLAGS))
