"""shelfwise: retail category-management analytics on Spark.

From marketplace order, product and review tables the library builds an
item-level sales fact and derives price-band supply gaps, SKU scorecards with
delisting and seller-onboarding lists, pricing and what-if scenarios and a
promotion review, then reconciles revenue across them before anything is
written.  Every operator is a DataFrame -> DataFrame transformation made of
native Spark expressions, so one job can serve one category or a catalogue.
"""

from shelfwise.policy import Policy

__all__ = ["Policy"]
