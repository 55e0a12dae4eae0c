"""Convert applications into labelled cases, category indices and one-hot vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    when,
)

from ranksmith.functions.numbers import is_finite
from ranksmith.functions.vectors import indicator_vector
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.common.ordering import with_exclusive_running_total
from ranksmith.runtime.scratch import MaterializedTable, measure

# Statuses that count as granted, and the lower bounds of the second and third annual wage buckets.
POSITIVE_STATUSES = ("CERTIFIED", "CERTIFIED-WITHDRAWN")
WAGE_BOUNDS = (100_000, 180_000)

FEATURES = ("bucket", "soc", "state")
LABELS = (0, 1)


def binarize_label(
    status_col: str, positive_statuses: Sequence[str] = POSITIVE_STATUSES
) -> Column:
    """Return 1 if the status exactly matches one of ``positive_statuses``, and 0 otherwise, including for null."""
    return when(col(status_col).isin(*positive_statuses), 1).otherwise(0)


def bucketize(value_col: str, bounds: Sequence[float] = WAGE_BOUNDS) -> Column:
    """Return the bucket index: the number of ``bounds`` less than or equal to the value."""
    return sum(((col(value_col) >= bound).cast("int") for bound in bounds), lit(0))


def flag_invalid_wages(applications: DataFrame) -> DataFrame:
    """Add a ``problem`` column, set to ``'wage'`` for the rows that :func:`to_cases` filters out."""
    return applications.withColumn("problem", when(~is_finite("wage"), "wage"))


def to_cases(applications: DataFrame) -> DataFrame:
    """Keep rows with a finite wage, add ``label`` and ``bucket``, and fill null categories with ``''``."""
    return (
        applications.filter(is_finite("wage"))
        .withColumns({"label": binarize_label("status"), "bucket": bucketize("wage")})
        .fillna("", ["soc", "state"])
    )


def count_cells(cases: DataFrame, *group_cols: str) -> DataFrame:
    """Count cases grouped by ``group_cols``, label and features.

    Training and evaluation can both run on the materialised cells, so the cases are scanned only once.
    """
    return cases.groupBy(*group_cols, "label", *FEATURES).agg(count("*").alias("n"))


def sum_by_category(
    cases: DataFrame, group_cols: Sequence[str] = (), **amounts: Column
) -> DataFrame:
    """Sum each amount by ``(feature, category, *group_cols)``, covering all features in a single aggregation.

    Every wage bucket gets a row even if it has no cases; that row's ``group_cols`` are null.
    """
    categories = create_map(
        *(part for name in FEATURES for part in (lit(name), col(name).cast("string")))
    )
    exploded = cases.select(
        explode(categories).alias("feature", "category"),
        *group_cols,
        *(amount.alias(name) for name, amount in amounts.items()),
    )
    all_buckets = cases.sparkSession.range(
        len(WAGE_BOUNDS) + 1, numPartitions=1
    ).select(lit("bucket").alias("feature"), col("id").cast("string").alias("category"))
    return (
        exploded.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("feature", "category", *group_cols)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in amounts))
    )


def look_up_categories(
    cases: DataFrame,
    table: MaterializedTable,
    value_cols: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``<feature>_<value>`` columns from a table keyed by ``(feature, category, *extra_keys)``; null if unmatched."""
    join_key = col("category").alias("_category")
    for feature in FEATURES:
        prefixed_cols = (col(name).alias(f"{feature}_{name}") for name in value_cols)
        feature_lookup = table.frame.filter(col("feature") == feature).select(
            join_key, *extra_keys, *prefixed_cols
        )
        keyed_cases = cases.withColumn("_category", col(feature).cast("string"))
        cases = lookup_join(
            keyed_cases, table.like(feature_lookup), ["_category", *extra_keys], "left"
        ).drop("_category")
    return cases


def build_category_dictionary(cases: DataFrame) -> DataFrame:
    """Return ``(feature, category, idx, n)``, indexing each feature's categories from 0 in code point order."""
    counts = sum_by_category(cases, n=lit(1))
    indexed = with_exclusive_running_total(
        counts, "idx", lit(1), ["feature"], ["category"]
    )
    return indexed.select("feature", "category", col("idx").cast("int"), "n")


def encode_features(cases: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the sparse one-hot vector ``features``, its ``width`` and each feature's non-zero index ``<feature>_pos``.

    The vector has one block per feature, in the order of ``FEATURES``. A category missing from
    the dictionary gets a null index and an all-zero block.
    """
    dictionary_table = measure(
        dictionary, **{name: count_if(col("feature") == name) for name in FEATURES}
    )
    positions, width = {}, 0
    for name in FEATURES:
        positions[f"{name}_pos"] = col(f"{name}_idx") + width
        width += dictionary_table.totals[name]
    indexed = look_up_categories(cases, dictionary_table, ["idx"]).withColumns(
        {"width": lit(width), **positions}
    )
    vector = indicator_vector(width, array_compact(array(*positions)))
    return indexed.select(*cases.columns, "width", *positions, vector.alias("features"))
