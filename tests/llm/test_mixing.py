import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit, spark_partition_id

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, rows, setting
from yieldlens.frames import create_literal_df
from yieldlens.llm.mixing import mix_sources, repetition_rates
from yieldlens.llm.queries import source_mixture
from yieldlens.llm.training import uniform
from yieldlens.operators.joins import MAX_BROADCAST_BYTES_KEY


@pytest.fixture(scope="module")
def corpus(spark):
    """Skewed corpus: 9,000 short web documents, 900 long books, 99 with a null source, and a one-document source."""
    source_expr = "CASE WHEN id < 9000 THEN 'web' WHEN id < 9900 THEN 'books' WHEN id = 9999 THEN 'lone' END AS source"
    return spark.range(10_000).selectExpr(
        "id AS doc_id", source_expr, "if(id < 9000, 10, 100) AS n_chars"
    )


def inverse_poisson_cdf(rate: float, draw: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf <= draw:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_repetition_rates_match_hand_computed_values(corpus):
    weighted_rates_df = repetition_rates(
        corpus,
        {"web": 1, "books": 2, None: 1, "absent": 5},
        epochs=2,
        size_col="n_chars",
    )
    assert_same_rows(
        weighted_rates_df,
        [
            (None, 9_900.0, 0.25, 95_000 / 9_900),
            ("books", 90_000.0, 0.5, 190_000 / 90_000),
            ("lone", 100.0, 0.0, 0.0),
            ("web", 90_000.0, 0.25, 95_000 / 90_000),
        ],
    )
    temperature_rates_df = repetition_rates(
        corpus.where("doc_id < 400 OR source = 'books'"), temperature=2
    )
    assert_same_rows(
        temperature_rates_df.select("source", "target_share"),
        [("books", 0.6), ("web", 0.4)],
    )


def test_copy_counts_match_inverse_poisson_cdf_of_document_hash(spark, corpus):
    weights = {"web": 0.3, "books": 0.3, None: 0.2, "lone": 0.2}
    rates = {"web": 3000 / 9000, "books": 3000 / 900, None: 2000 / 99, "lone": 2000.0}
    draws = corpus.select("doc_id", "source", uniform(lit(7), "doc_id")).collect()
    expected = [
        (id_, copy)
        for id_, source, draw in draws
        for copy in range(inverse_poisson_cdf(rates[source], draw))
    ]
    assert rows(mix_sources(corpus, weights, seed=7), "doc_id", "copy") == expected
    with setting(spark, MAX_BROADCAST_BYTES_KEY, "0"):
        assert (
            rows(mix_sources(corpus.repartition(3), weights, seed=7), "doc_id", "copy")
            == expected
        )


def test_mixture_matches_weights_and_is_globally_shuffled(corpus):
    mixed_rows = mix_sources(corpus, {"web": 0.25, "books": 0.75}, epochs=3).collect()
    shuffle_keys = [row.shuffle_key for row in mixed_rows]
    assert shuffle_keys == sorted(shuffle_keys) and len(mixed_rows) == pytest.approx(
        30_000, rel=0.03
    )
    for chunk in (mixed_rows[:3000], mixed_rows[-3000:]):
        assert Counter(row.source for row in chunk)["books"] / 3000 == pytest.approx(
            0.75, abs=0.03
        )


def test_null_id_rows_are_sampled_and_partitioned_independently(spark):
    columns = [
        "CAST(NULL AS long) AS doc_id",
        "string(id) AS text",
        "'web' AS source",
        "map('n', 1) AS notes",
    ]
    docs = spark.range(6000).selectExpr(*columns)
    mixed_rows = rows(mix_sources(docs).select("text", "copy", spark_partition_id()))
    assert len(mixed_rows) == pytest.approx(6000, rel=0.05)
    assert len({text for text, _, _ in mixed_rows}) == pytest.approx(
        6000 * (1 - math.exp(-1)), rel=0.05
    )
    assert (
        max(Counter(partition_id for *_, partition_id in mixed_rows).values())
        < len(mixed_rows) / 6
    )
    assert rows(mix_sources(docs.repartition(3)), "text", "copy") == [
        row[:2] for row in mixed_rows
    ]


def test_plan_has_no_python_udfs_and_a_single_shuffle(spark, data_dir):
    plan = (
        source_mixture(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search("Python|Pandas|Arrow|RDD", plan)
    assert len(re.findall(r"\bExchange", plan)) == 1


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = "x" * 3_000_000
    records = [
        (1, long_text, "a", 5),
        *[(2, None, "a", None)] * 2,
        (None, "", None, 5),
        (3, "", "b", -1),
    ]
    docs = create_literal_df(
        spark, records, "doc_id long, text string, source string, n_chars long"
    )
    docs = with_conflicting_columns(docs, "size", "weight", "copy")
    mixed_df = mix_sources(docs, epochs=8, size_col="n_chars")
    assert mixed_df.columns == [*docs.columns, "shuffle_key"]
    copy_counts = Counter(rows(mixed_df.select("doc_id", length("text"), "rate")))
    assert copy_counts.keys() == {
        (1, len(long_text), "mine"),
        (2, None, "mine"),
        (3, 0, "mine"),
        (None, 0, "mine"),
    }
    assert copy_counts[2, None, "mine"] % 2 == 0
    assert (
        rows(mix_sources(docs.limit(0))) == rows(mix_sources(docs, {"absent": 1})) == []
    )
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": -1})
