"""Price-band assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.policy import DEFAULT_POLICY, Policy


def price_band(price: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Band code of a price: lower edges inclusive, NULL price in the top band.

    With the default edges 25, 50 and 100: below 25 is ``low``, below 50
    ``mid``, below 100 ``mid_high``, anything else (NULL included) ``high``.
    """
    p = F.col(price) if isinstance(price, str) else price
    labels = policy.band_labels
    expr = F.when(p < F.lit(policy.band_edges[0]), F.lit(labels[0]))
    for edge, label in zip(policy.band_edges[1:], labels[1:-1]):
        expr = expr.when(p < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_rank(band: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Position of a band code in price order (0 = cheapest); NULL if unknown."""
    b = F.col(band) if isinstance(band, str) else band
    return F.array_position(F.array(*[F.lit(x) for x in policy.band_labels]), b) - 1
