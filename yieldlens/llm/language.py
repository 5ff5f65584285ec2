"""Language identification by compression: predict the language whose PPM model gives the shortest code length."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    broadcast,
    col,
    desc,
    get,
    lit,
    octet_length,
    when,
)

from yieldlens.llm import ppm
from yieldlens.llm.batches import (
    limit_arrow_batch_size,
    matrix_to_list_array,
    map_texts,
)
from yieldlens.llm.training import sample_labelled_docs
from yieldlens.storage.scratch import materialize, temporary_tables

UNDETERMINED = "und"

# Cost of an uncompressed byte, used as the baseline for all languages the model was not trained on.
_RAW_BITS_PER_BYTE = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """Model returned by :func:`fit_languages`, with one context tree per language, sorted by language name."""

    trees: Mapping[str, ppm.ContextTree]

    def code_lengths(self, text_col: str = "text") -> Column:
        """Return an array column with the exact code length of the full text, in bits, for each language."""
        trees = list(self.trees.values())
        if not trees:
            return array().cast("array<double>")
        return map_texts(
            lambda texts: matrix_to_list_array(ppm.code_lengths(texts, trees)),
            "array<double>",
            text_col,
        )

    def predict(
        self,
        docs: DataFrame,
        text_col: str = "text",
        language_col: str = "lang_pred",
        score_col: str = "score",
    ) -> DataFrame:
        """Add the most likely language and its posterior probability under a uniform prior, without a shuffle.

        The posterior includes an uncompressed baseline as an extra class. A text that no tree compresses, such as
        one in an unseen script, therefore scores near 0 regardless of the margin between languages.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
        languages. Texts are never truncated, and ties are broken by language name. All rows are preserved, including
        duplicates, and empty input gives empty output. Other columns pass through unless an output overwrites them.
        """
        bits_col = f"_{uuid4().hex}"
        bits = col(bits_col)
        min_bits = array_min(bits_col)
        is_classifiable = col(text_col).rlike(r"\p{L}") & min_bits.isNotNull()
        best_language = get(
            lit(list(self.trees)).cast("array<string>"),
            array_position(bits, min_bits).cast("int") - 1,
        )
        raw_bits = octet_length(text_col) * _RAW_BITS_PER_BYTE
        normalizer = aggregate(
            bits,
            F.pow(2.0, min_bits - raw_bits),
            lambda acc, x: acc + F.pow(2.0, min_bits - x),
        )
        outputs = {
            language_col: when(is_classifiable, best_language).otherwise(UNDETERMINED),
            score_col: when(is_classifiable, 1 / normalizer).otherwise(0.0),
        }
        return (
            limit_arrow_batch_size(docs)
            .withColumn(bits_col, self.code_lengths(text_col))
            .withColumns(outputs)
            .drop(bits_col)
        )

    def keep_languages(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.65,
        text_col: str = "text",
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` (default: all trained) with at least ``min_score``."""
        language_col = f"_{uuid4().hex}"
        score_col = f"_{uuid4().hex}"
        is_target_language = col(language_col).isin(
            list(self.trees if languages is None else languages)
        )
        predictions = self.predict(docs, text_col, language_col, score_col)
        return predictions.where(
            is_target_language & (col(score_col) >= min_score)
        ).drop(language_col, score_col)


def fit_languages(
    docs: DataFrame,
    label_col: str = "lang",
    order: int = 3,
    max_rows: int = 10_000,
    max_grams: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Fit one PPM model per language on a class-balanced sample of at most ``max_rows`` full documents.

    N-grams with up to ``order`` bytes of context are counted on the executors. At most ``max_grams`` highest-order
    n-grams are retained across all trees, which bounds the data collected to the driver and sent to tasks. They are
    ranked by relative frequency within their language, so low-resource languages stay represented. Rows with a null
    id or label are ignored, texts are deduplicated, and languages with no text are omitted from the model.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be between 0 and {ppm.MAX_ORDER}")

    def count_ngrams_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                for ngrams, counts in ppm.count_ngrams(
                    batch["text"].filter(pc.equal(batch["label"], label)), order
                ):
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label, len(ngrams)),
                            "gram": ngrams,
                            "seen": counts,
                        }
                    )

    labels = docs.select(id_col, col(label_col).cast("string").alias(label_col))
    sample = sample_labelled_docs(
        docs,
        labels,
        label_col,
        max_rows,
        balanced=True,
        id_col=id_col,
        text_col=text_col,
    )
    partial_counts = sample.mapInArrow(
        count_ngrams_by_label, "label string, gram long, seen long"
    )
    with temporary_tables():
        ngram_counts = materialize(
            partial_counts.groupBy("label", "gram").agg(F.sum("seen").alias("seen"))
        )
        # Safe to broadcast: one row per language, and sampling fails if there are more than ``MAX_CLASSES``.
        totals = broadcast(
            ngram_counts.groupBy("label").agg(F.sum("seen").alias("total"))
        )
        ranked_ngrams = ngram_counts.join(totals, "label").orderBy(
            desc(col("seen") / col("total")), "label", "gram"
        )
        counts_pdf = ranked_ngrams.limit(max_grams).toArrow().to_pandas()
    return LanguageModel(
        {
            language: ppm.ContextTree.from_counts(
                group["gram"].to_numpy(), group["seen"].to_numpy(), order
            )
            for language, group in counts_pdf.groupby("label", sort=True)
        }
    )
