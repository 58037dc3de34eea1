"""Label and unscaled feature engineering for cart events.

History features are point-in-time: they count only events that came strictly before the cart.
Lookup features are cheaper approximations, read from stored counters at serving time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count_if,
    date_trunc,
    greatest,
    hour,
    isnotnull,
    isnull,
    lit,
    nullif,
    to_date,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from shoptrail.functions.events import CART, CATEGORY_LEVELS, PURCHASE, is_event_type
from shoptrail.operators.asof import counts_before
from shoptrail.operators.joins import salted_lookup, lookup_small_table
from shoptrail.session import checkpoint_to_shared_folder

# Columns that identify a cart in reports. They aren't unique: the fact table has no primary key.
CART_KEY = ("user_session", "event_time", "product_id")
CART_COLUMNS = (*CART_KEY, "price", "event_weekday", "category_code", *CATEGORY_LEVELS)

# Message fields that affect the score.
SCORED_FIELDS = ("event_time", "event_type", "category_code", "price", "user_session")

# Weekdays that saved models were trained to treat as is_weekend. With Sunday as 1, these are
# Thursday and Friday; changing them requires retraining.
WEEKEND_DAYS = (5, 6)

# Partition keys per history feature: a prior event counts only if it matches the cart on these.
HISTORY_KEYS = {
    "user_activity_count": ("user_session",),
    "category_popularity": ("_day", "category_code"),
}

UNSERVED_FEATURES = ("hour", "is_weekend", "price_vs_category_avg")


def get_cart_events(events: DataFrame) -> DataFrame:
    return events.where(is_event_type(CART)).select(*CART_COLUMNS)


def with_label(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the row's session has a purchase at any time, else 0.

    All null sessions are treated as a single session.
    """
    purchase_sessions = (
        events.where(is_event_type(PURCHASE)).select("user_session").distinct()
    )
    labelled = salted_lookup(
        df, purchase_sessions.withColumn("label", lit(1)), ["user_session"]
    )
    return labelled.fillna(0, "label")


def get_carts_with_prior_counts(
    events: DataFrame,
    columns: Sequence[str] = CART_COLUMNS,
    count_columns: Sequence[str] = tuple(HISTORY_KEYS),
    labelled: bool = False,
) -> DataFrame:
    """Return ``columns`` for every cart, plus the prior event counts named in ``count_columns``.

    ``user_activity_count`` counts prior events in the same session, and ``category_popularity``
    those with the same category code on the same day. A count is 0 if the cart's partition key or
    event time is null. ``labelled`` adds the same label as ``with_label`` and requires
    ``user_activity_count`` to be first in ``count_columns``.
    """
    time_columns = to_date("event_time").alias("_day"), unix_seconds(
        "event_time"
    ).alias("_second")
    label = is_event_type(PURCHASE).eqNullSafe(True).cast("int").alias("label")
    key_sets = {name: HISTORY_KEYS[name] for name in count_columns}
    df = events.select("*", *time_columns, label)
    flag_columns = ["label"] if labelled else []
    return counts_before(
        df, is_event_type(CART), columns, "_second", key_sets, flag_columns
    )


def with_time_features(
    carts: DataFrame, weekend_days: Sequence[int] = WEEKEND_DAYS
) -> DataFrame:
    is_weekend = when(col("event_weekday").isin(*weekend_days), 1).otherwise(0)
    return carts.withColumns({"hour": hour("event_time"), "is_weekend": is_weekend})


def category_means(carts: DataFrame) -> DataFrame:
    """Compute and checkpoint the mean cart price per category code, as ``category_avg``."""
    categorised = carts.where(col("category_code").isNotNull())
    return checkpoint_to_shared_folder(
        categorised.groupBy("category_code").agg(avg("price").alias("category_avg"))
    )


def with_relative_price(carts: DataFrame, mean_prices: DataFrame) -> DataFrame:
    """Add ``category_avg`` and the ratio ``price_vs_category_avg``.

    The ratio is null if the price or mean is null, or if the mean is zero.
    """
    joined = lookup_small_table(carts, mean_prices, ["category_code"])
    return joined.withColumn(
        "price_vs_category_avg", try_divide("price", "category_avg")
    )


def build_labelled_examples(events: DataFrame) -> DataFrame:
    """Return every cart with its label and all features that require no fitting."""
    return with_time_features(get_carts_with_prior_counts(events, labelled=True))


def build_examples_since(events: DataFrame, start: Column) -> DataFrame:
    """Return the ``build_labelled_examples`` rows for carts at or after ``start``.

    Events from earlier days, or with a null event time, affect those carts only through the
    session count and label, so they are pre-aggregated per session and excluded from the sort.
    """
    is_recent = col("event_time") >= date_trunc("day", start)
    recent_events = events.where(is_recent)
    other_events = events.where(~is_recent | isnull("event_time"))
    session_stats = other_events.groupBy("user_session").agg(
        count_if(isnotnull("user_session") & isnotnull("event_time")).alias("_earlier"),
        F.max(is_event_type(PURCHASE).cast("int")).alias("_bought"),
    )
    carts = build_labelled_examples(recent_events).where(col("event_time") >= start)
    return (
        salted_lookup(
            carts, session_stats, ["user_session"], like=get_cart_events(recent_events)
        )
        .withColumn(
            "user_activity_count", col("user_activity_count") + zeroifnull("_earlier")
        )
        .withColumn("label", greatest("label", "_bought"))
        .select(*carts.columns)
    )


def complete_examples(events: DataFrame) -> DataFrame:
    """Build labelled examples and add prices relative to their own category means."""
    examples = checkpoint_to_shared_folder(build_labelled_examples(events))
    return with_relative_price(examples, category_means(examples))


def with_stored_counts(
    carts: DataFrame, session_counts: DataFrame, category_counts: DataFrame
) -> DataFrame:
    """Join both count features from the counter tables, using 0 for null or unmatched keys."""
    activity = session_counts.withColumnRenamed("activity_count", "user_activity_count")
    popularity = category_counts.withColumnRenamed("event_count", "category_popularity")
    joined = salted_lookup(carts, activity.dropna(), ["user_session"])
    joined = lookup_small_table(joined, popularity.dropna(), ["category_code"])
    return joined.fillna(0, ["user_activity_count", "category_popularity"])


def build_counter_keys() -> dict[str, Column]:
    """Map each count feature to the expression for its key in the key-value store."""
    return {
        "user_activity_count": concat(lit("user_activity:"), "user_session"),
        "category_popularity": concat(lit("category_stats:"), "category_code"),
    }


def with_serving_features(carts: DataFrame) -> DataFrame:
    """Add the remaining serving features to carts that already have their stored counts.

    At serving time, empty category levels become null and ``UNSERVED_FEATURES`` are set to 0.
    """
    levels = {level: nullif(level, lit("")) for level in CATEGORY_LEVELS}
    return carts.withColumns({**levels, **dict.fromkeys(UNSERVED_FEATURES, lit(0))})
