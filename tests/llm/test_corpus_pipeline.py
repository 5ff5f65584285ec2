import pytest
from pyspark.sql.functions import avg, lit, zeroifnull

import corpus_pipeline
from tests.llm.support import with_conflicting_columns
from tests.support import rows
from yieldlens.frames import create_literal_df
from yieldlens.sources.parquet import read_table
from yieldlens.storage.scratch import materialize


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    """Pipeline input and per-stage outputs for the sample documents plus synthetic edge cases and extra columns."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter("toxic = 0 AND quality = 1")
    texts = [
        text
        for _, text in rows(
            docs.join(labels, "doc_id").filter("lang = 'en'"), "doc_id", "text"
        )
    ]
    duplicate_row = (-1, " ".join(texts[:5]), None, None, None)
    edge_cases = [
        duplicate_row,
        duplicate_row,
        (-2, None, "en", "src0", 0),
        (-3, "", "en", "src0", 0),
        (-4, "123 456", None, "src0", 7),
    ]
    edge_cases += [
        (-5, " ".join(texts) * 6, "en", "src0", 1),
        (None, " ".join(texts[5:9]), "en", "src0", 1),
    ]
    docs = with_conflicting_columns(
        docs.union(create_literal_df(spark, edge_cases, docs.schema)),
        "score",
        "kept",
        "copy",
        "ids",
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir))
    return results


def collect_null_or_negative_ids(docs) -> list[int | None]:
    return [
        id_ for (id_,) in rows(docs.filter("doc_id IS NULL OR doc_id < 0"), "doc_id")
    ]


def test_intermediate_stages_preserve_schema_and_return_only_input_rows(outputs):
    stage_dfs = list(outputs.values())
    for input_df, output_df in zip(stage_dfs, stage_dfs[1:-1]):
        assert output_df.dtypes == input_df.dtypes
        assert output_df.subtract(input_df).isEmpty()


def test_drops_toxic_documents_and_keeps_clean_ones(spark, data_dir, outputs):
    retained_df = outputs["toxicity"].select("doc_id", lit(1).alias("stayed"))
    labelled_df = read_table(spark, data_dir, "labels").join(
        retained_df, "doc_id", "left"
    )
    retention_rates = dict(
        rows(labelled_df.groupBy("toxic").agg(avg(zeroifnull("stayed"))))
    )
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.2


def test_drops_undetermined_languages_and_duplicates(outputs):
    assert collect_null_or_negative_ids(outputs["language_id"]) == [None, -5, -1, -1]
    assert outputs["language_id"].count() > 0.99 * outputs["toxicity"].count()
    assert collect_null_or_negative_ids(outputs["near_dedup"]) == [None, -5, -1]
    n_distinct_texts = outputs["language_id"].select("text").distinct().count()
    assert 0.85 * n_distinct_texts < outputs["near_dedup"].count() < n_distinct_texts
    assert (
        outputs["near_dedup"].select("text").distinct().count()
        == outputs["near_dedup"].count()
    )


def test_mixing_upsamples_documents_and_every_copy_is_tokenized(outputs):
    assert outputs["mixing"].count() > outputs["mixing"].distinct().count()
    assert rows(outputs["byte_bpe"], "doc_id", "text") == rows(
        outputs["mixing"], "doc_id", "text"
    )
    assert outputs["byte_bpe"].filter("n_tokens = 0 OR n_tokens != size(ids)").isEmpty()


def test_empty_input_returns_empty_result(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, rows(result)) == (
        ["doc_id", "lang", "source", "ids", "n_tokens", "text"],
        [],
    )
