"""Mean target encoding of categorical columns.

An encoding maps each category to the mean label of the rows carrying it,
rounded to six places. Fitting is one aggregate over a long (column, value,
label) view, so every category of every column is computed in a single
scan and a single shuffle, with map-side partial aggregation absorbing hot
categories. Applying is a left join per column against the (small) fitted
mapping, broadcast when its counted size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import broadcast_if_small, materialize

ROUND_PLACES = 6


def category_label_means(
    df: DataFrame, columns: Sequence[str], label: str = "label", with_rows: bool = False
) -> DataFrame:
    """Long table (column, value, encoded[, rows]) of mean labels per category.

    ``value`` is the category as text (integers as decimal digits). Null
    categories are left out: they can never match a row in a join.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    long = df.select(pairs.alias("p"), F.col(label).alias("_label")).select("p.column", "p.value", "_label")
    aggs = [F.round(F.avg("_label"), ROUND_PLACES).alias("encoded")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(*aggs)


def mapping_for(long_mapping: DataFrame, column: str, data_type, out: str) -> DataFrame:
    """The mapping of one column, keyed by a value of the column's own type."""
    return long_mapping.where(F.col("column") == F.lit(column)).select(
        F.col("value").try_cast(data_type).alias(column), F.col("encoded").alias(out)
    )


def apply_encodings(
    df: DataFrame,
    long_mapping: DataFrame,
    columns: Sequence[str],
    mapping_rows: dict[str, int] | None = None,
    suffix: str = "Encoded",
) -> DataFrame:
    """Left-join each column's mapping; unseen categories get null.

    ``mapping_rows`` holds counted sizes per column; a mapping within the
    broadcast limit is broadcast so the large side is never shuffled.
    """
    out = df
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        m = mapping_for(long_mapping, c, types[c], c + suffix)
        if mapping_rows is not None and c in mapping_rows:
            m = broadcast_if_small(m, mapping_rows[c])
        out = out.join(m, on=c, how="left")
    return out


def out_of_fold_encodings(
    df: DataFrame, columns: Sequence[str], fold: str, label: str = "label", suffix: str = "Encoded"
) -> DataFrame:
    """Encode each row by the mean label of its category in the other folds.

    So no label, of the row itself or of its fold, enters the row's encoding. It
    is null where the other folds lack the category. One aggregate sums all
    columns per category and fold; a fold's own sums are then taken off the
    category's. The result has one row per category and fold, and is broadcast
    within the row limit.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    long = df.select(pairs.alias("p"), F.col(fold).alias("_fold"), F.col(label).alias("_label"))
    own = long.where("p.value is not null").groupBy("p.column", "p.value", "_fold").agg(
        F.sum("_label").alias("total"), F.count("_label").alias("n")
    )
    category = Window.partitionBy("column", "value")
    n = F.sum("n").over(category) - F.col("n")
    mean = F.when(n > 0, (F.sum("total").over(category) - F.col("total")) / n)
    means = materialize(own.select("column", "value", "_fold", F.round(mean, ROUND_PLACES).alias("encoded")))
    rows = means.count()
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        mapping = means.where(F.col("column") == F.lit(c)).select(
            F.col("value").try_cast(types[c]).alias(c), F.col("_fold").alias(fold), F.col("encoded").alias(c + suffix)
        )
        df = df.join(broadcast_if_small(mapping, rows), on=[c, fold], how="left")
    return df


def category_mean_window(df: DataFrame, column: str, label: str = "label", out: str | None = None) -> DataFrame:
    """Attach to every row the mean label of its category, rounded.

    Same result as ``avg(label) OVER (PARTITION BY column)``, computed as an
    aggregate joined back to the rows: a hot category is pre-aggregated per
    task instead of being gathered, whole, into one window partition. Means
    within the broadcast limit leave the rows where they are.
    """
    out = out or column + "Encoded"
    means = df.groupBy(F.col(column).alias("_category")).agg(F.round(F.avg(label), ROUND_PLACES).alias(out))
    means = materialize(means)
    means = broadcast_if_small(means, means.count())
    joined = df.join(means, on=df[column].eqNullSafe(means["_category"]), how="left")
    return joined.drop("_category")
