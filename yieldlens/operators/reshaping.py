"""DataFrame helpers for building query plans that scan their input once."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from yieldlens.operators.joins import join_lookup


def computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once.

    The optimizer inlines a projected expression into every filter that references it. It does not inline
    generator output, so the columns are produced by a generator that yields exactly one row. Column pruning
    and predicate pushdown still apply to the other columns.
    """
    temp_names = {name: f"_once_{name}" for name in columns}
    row = struct(*[value.alias(temp_names[name]) for name, value in columns.items()])
    output_names = dict.fromkeys([*df.columns, *columns])
    generated = df.select("*", inline(array(row)))
    return generated.selectExpr(
        *[
            f"{_quote_identifier(temp_names.get(name, name))} AS {_quote_identifier(name)}"
            for name in output_names
        ]
    )


def with_shuffle_reuse(aggregate: DataFrame) -> DataFrame:
    """Let several branches of a plan share an aggregate so that its input is scanned and shuffled once.

    Spark only reuses a shuffle between identical subplans, and per-branch column pruning or predicate
    pushdown would make them differ.
    """
    return aggregate.select(inline(array(struct("*"))))


def with_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's summary columns to every row in that group.

    ``summary`` must have one row per value of ``by``. Without ``by`` it must have at most one row, which is
    attached as a scalar subquery.
    """
    summary_columns = [name for name in summary.columns if name not in by]
    if by:
        return join_lookup(df, summary, by, "left").select(
            *map(_quote_identifier, df.columns), *summary_columns
        )
    subquery = summary.select(struct(*summary_columns)).scalar()
    return df.withColumn("_summary", subquery).select(
        *map(_quote_identifier, df.columns), "_summary.*"
    )


def build_feature_structs(
    features: Iterable[str], build_fields: Callable[[str], Mapping[str, Column]]
) -> Column:
    """Build an array with one struct per feature, holding its name as ``feature`` and its ``build_fields`` columns.

    Aggregating into this array and then applying ``inline`` processes all features in one pass, without
    exploding the input rows.
    """
    structs = []
    for feature in features:
        fields = [value.alias(name) for name, value in build_fields(feature).items()]
        structs.append(struct(lit(feature).alias("feature"), *fields))
    return array(*structs)


def where_present(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any of ``keys`` is null."""
    return (
        df.filter(" AND ".join(f"{_quote_identifier(key)} IS NOT NULL" for key in keys))
        if keys
        else df
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
