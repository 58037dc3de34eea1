"""Column expressions for event types, category levels and price tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, element_at, get, lit, split, to_date, when

VIEW, CART, PURCHASE = "view", "cart", "purchase"

CATEGORY_LEVELS = ("category_level1", "category_level2")

# Dashboard labels for price tiers 1 to 5.
TIER_LABELS = (
    "1. Budget (<$50)",
    "2. Entry ($50-$150)",
    "3. Mid-Range ($150-$500)",
    "4. Premium ($500-$1000)",
    "5. Luxury ($1000+)",
)


def is_event_type(*event_types: str) -> Column:
    """Check whether the event has one of the given types. Case- and whitespace-sensitive."""
    return col("event_type").isin(*event_types)


def purchase_price() -> Column:
    """Return the price for purchases and null for other events, so that it sums to revenue."""
    return when(is_event_type(PURCHASE), col("price"))


def event_date() -> Column:
    return to_date("event_time").alias("event_date")


def category_levels() -> dict[str, Column]:
    """Extract the first two dot-separated category levels: null if missing, empty if empty."""
    segments = split("category_code", r"\.", len(CATEGORY_LEVELS) + 1)
    return {level: get(segments, index) for index, level in enumerate(CATEGORY_LEVELS)}


def in_categories(categories: Sequence[str] | None) -> Column:
    """Check whether the top-level category is in ``categories``; ``None`` matches any non-null."""
    category = col("category_level1")
    return (
        category.isNotNull() if categories is None else category.isin(list(categories))
    )


def price_tier() -> Column:
    """Return the price tier from 1 to 5. A null price falls through to the top tier."""
    price = col("price")
    return (
        when(price < 50, 1)
        .when(price <= 150, 2)
        .when(price <= 500, 3)
        .when(price <= 1000, 4)
        .otherwise(5)
    )


def tier_label(tier: Column) -> Column:
    return element_at(lit(list(TIER_LABELS)), tier)
