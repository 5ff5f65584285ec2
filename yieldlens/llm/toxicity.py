"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, log, struct, when, xxhash64

from yieldlens.llm.batches import (
    limit_arrow_batch_size,
    matrix_to_list_array,
    map_texts,
    iter_text_chunks,
)
from yieldlens.llm.hyperminhash import shingle_hashes
from yieldlens.llm.toxicity_features import (
    WORD_LISTS,
    normalize_words,
    extract_stems,
    toxicity_features,
)
from yieldlens.llm.training import sample_labelled_docs, uniform
from yieldlens.llm.words import term_frequencies, split_words
from yieldlens.storage.scratch import materialize, temporary_tables

_CALIBRATION_FRACTION = 0.25
# Boosting makes one job per tree level, so the features are kept in few partitions.
_ROWS_PER_TRAINING_TASK = 10_000
# Smaller leaves learn single wrong labels. They are allowed only where toxic texts are very few.
_MIN_ROWS_PER_LEAF = 25

# A stem joins the learned lexicon if it is in this many toxic texts, this many times as frequent there as in
# clean ones, and reaches a likelihood-ratio statistic that chance gives to about one stem in a million.
_MIN_TOXIC_TEXTS = 3
_MIN_RATE_RATIO = 10
_MIN_SIGNIFICANCE = 24
# One text counts a stem at most this often, so that a text that repeats a word cannot make it toxic.
_MAX_COUNT_PER_TEXT = 4


@dataclass(frozen=True)
class ToxicityModel:
    """The result of :func:`fit_toxicity`. Without ``trees``, every text scores ``base_rate``."""

    word_lists: Mapping[str, Sequence[str]]
    stems: Mapping[str, float]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add the calibrated probability that each whole text is toxic, without a shuffle.

        Every row is kept, so repeated rows score alike and an empty table stays empty. A null text scores as the
        empty one, and no text is too long. Other columns pass through; one named ``output_col`` is replaced.
        """
        if self.trees is None:
            return docs.withColumn(output_col, lit(self.base_rate))
        features, vote, calibrated = (f"_{uuid4().hex}" for _ in range(3))
        trees = self.trees.copy().setFeaturesCol(features).setProbabilityCol(vote)
        calibration = (
            self.calibration.copy().setFeaturesCol(vote).setPredictionCol(calibrated)
        )
        described = limit_arrow_batch_size(docs).withColumn(
            features, _build_feature_vector(text_col, self.word_lists, self.stems)
        )
        scored = calibration.transform(trees.transform(described))
        return scored.withColumn(output_col, col(calibrated)).drop(
            features, vote, calibrated
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """The rows, unchanged, whose :meth:`score` is below ``threshold``."""
        score = f"_{uuid4().hex}"
        return (
            self.score(docs, text_col, score).filter(col(score) < threshold).drop(score)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    word_lists: Mapping[str, Sequence[str]] = WORD_LISTS,
    max_stems: int = 2000,
    n_trees: int = 20,
    depth: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Learn toxicity from at most ``max_rows`` labelled documents; any label but 0 or false means toxic.

    Three quarters of the sample give a lexicon of up to ``max_stems`` word stems, which extends ``word_lists``
    to the languages and slang of the corpus, and then the trees. The other quarter calibrates them, unless it
    lacks a class; then the whole sample does. Null labels are ignored and copies of a text count once. With
    one class only, every text scores that class; with no labelled rows, 0.
    """
    classes = labels.select(
        id_col, col(label_col).cast("boolean").cast("int").alias(label_col)
    )
    calibrates = col("calibrates")
    with temporary_tables():
        sample = sample_labelled_docs(
            docs, classes, label_col, max_rows, id_col=id_col, text_col=text_col
        )
        sample = materialize(
            sample.withColumn("calibrates", uniform("text") < _CALIBRATION_FRACTION)
        )
        sizes = {
            (part, label): n
            for part, label, n in sample.groupBy("calibrates", "label")
            .count()
            .collect()
        }
        n_rows = sum(sizes.values())
        n_toxic = sum(n * label for (_, label), n in sizes.items())
        base_rate = n_toxic / max(n_rows, 1)
        if base_rate in (0, 1):
            return ToxicityModel(word_lists, {}, base_rate)
        for_trees, for_calibration = (
            (~calibrates, calibrates) if len(sizes) == 4 else (lit(True), lit(True))
        )
        stems = learn_stems(sample.filter(for_trees), max_stems)
        features = _build_feature_vector("text", word_lists, stems).alias("features")
        rows = materialize(sample.select("label", "calibrates", features))
        rows = rows.coalesce(1 + n_rows // _ROWS_PER_TRAINING_TASK)
        leaf_rows = min(_MIN_ROWS_PER_LEAF, 1 + n_toxic // 4)
        booster = GBTClassifier(
            maxIter=n_trees,
            maxDepth=depth,
            maxBins=128,
            minInstancesPerNode=leaf_rows,
            stepSize=0.2,
            seed=0,
        )
        trees = (
            booster.fit(rows.filter(for_trees))
            .setRawPredictionCol("")
            .setPredictionCol("")
        )
        calibration = IsotonicRegression(featuresCol="probability", featureIndex=1).fit(
            trees.transform(rows.filter(for_calibration))
        )
    return ToxicityModel(word_lists, stems, base_rate, trees, calibration)


def learn_stems(sample: DataFrame, max_stems: int) -> dict[str, float]:
    """The word beginnings that mark a bounded sample's texts with ``label`` 1, with the logs of their rate ratios."""
    counts = materialize(
        _deduplicate_sample(sample.select("text", "label"))
        .mapInArrow(
            _count_stems, "stem string, toxic double, clean double, toxic_texts double"
        )
        .groupBy("stem")
        .agg(*[F.sum(name).alias(name) for name in ("toxic", "clean", "toxic_texts")])
    )
    all_toxic, all_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not all_toxic or not all_clean:
        return {}
    toxic = col("toxic")
    clean = col("clean")
    toxic_share = all_toxic / (all_toxic + all_clean)

    def surprise(seen: Column, expected_share: float) -> Column:
        return when(
            seen > 0, 2 * seen * log(seen / (toxic + clean) / expected_share)
        ).otherwise(0)

    rated = counts.filter(col("toxic_texts") >= _MIN_TOXIC_TEXTS).select(
        "stem",
        ((toxic / all_toxic) / ((clean + 0.5) / all_clean)).alias("ratio"),
        (surprise(toxic, toxic_share) + surprise(clean, 1 - toxic_share)).alias(
            "significance"
        ),
    )
    marked = rated.filter(
        (col("ratio") >= _MIN_RATE_RATIO) & (col("significance") >= _MIN_SIGNIFICANCE)
    )
    strongest = marked.orderBy(desc("significance"), "stem").limit(max_stems)
    return dict(strongest.select("stem", log("ratio")).collect())


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one of the texts that agree in their two lowest, or their two highest, shingle hashes.

    Otherwise every rare word of a toxic text that has many near copies would look like a sign of toxicity.
    """

    def extremes(texts: pa.Array) -> pa.Array:
        hashes = (
            shingle_hashes(text, width=3)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array([[own[:2].tobytes(), own[-2:].tobytes()] for own in hashes])

    keyed = sample.withColumn("key", xxhash64("text", "label"))
    ends = map_texts(extremes, "array<binary>", "text").alias("ends")
    chosen = keyed.select("label", struct("key", ends).alias("row"))
    for end in range(2):
        chosen = chosen.groupBy("label", col("row.ends")[end]).agg(
            F.min("row").alias("row")
        )
    return keyed.join(broadcast(chosen.select("row.key")), "key", "left_semi")


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in iter_text_chunks(batch["text"]):
            words = split_words(batch["text"][run])
            labels = batch["label"][run].to_numpy()
            for stems in extract_stems(normalize_words(words.spellings)[0]):
                stems = stems.dictionary_encode(null_encoding="encode")
                owners, codes, counts = term_frequencies(
                    words.owners, stems.indices.to_numpy()[words.codes]
                )
                counts, toxic = np.minimum(counts, _MAX_COUNT_PER_TEXT), labels[owners]
                sums = [
                    np.bincount(codes, values)
                    for values in (counts * toxic, counts * (1 - toxic), toxic)
                ]
                columns = [stems.dictionary, *(values.astype(float) for values in sums)]
                yield pa.record_batch(
                    columns, ["stem", "toxic", "clean", "toxic_texts"]
                ).drop_null()


def _build_feature_vector(
    text_col: str, word_lists: Mapping[str, Sequence[str]], stems: Mapping[str, float]
) -> Column:
    def describe(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            np.column_stack(list(toxicity_features(texts, word_lists, stems).values()))
        )

    return array_to_vector(map_texts(describe, "array<double>", text_col))
