"""Language identification by one-versus-rest kernel ridge regression on a string kernel.

The Nyström method (Williams and Seeger, 2001) uses a few landmark texts as a basis. Training
then needs only sums of size landmarks x landmarks, which are aggregated on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.llm.batches import map_texts, release_memory, text_chunks
from carrydesk.llm.corpus import (
    doc_id,
    labelled_sample,
    middle_substring,
    document_text,
    with_struct_fields,
)
from carrydesk.llm.string_kernel import KernelExpansion, Landmarks
from carrydesk.session import checkpoint

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Below 0.5 so that a text mixing two known languages is still accepted.
MIN_SCORE = 0.4

MAX_EXAMPLES = 8_000
LANDMARKS = 256
LANDMARK_CHARS = 1_000
MAX_NGRAM_LENGTH = 4
RIDGE = 0.1

# Keep batches small because each one builds a dense n-gram presence matrix.
BATCH_ROWS = 128
TRAINING_TASKS = 16


@dataclass(frozen=True)
class LanguageIdentifier:
    """One regression per language, predicting about 1 for that language and about 0 for others."""

    languages: Sequence[str]
    regressions: KernelExpansion

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        landmarks: int = LANDMARKS,
        max_ngram_length: int = MAX_NGRAM_LENGTH,
        ridge: float = RIDGE,
    ) -> LanguageIdentifier:
        """Train on the `lang` column using at most `max_examples` texts, balanced by language.

        The `landmarks` are excerpts of those texts, selected round-robin across languages. Use a
        few dozen per language; with fewer than one each, the rarest languages cannot be learned.

        Rows with no id, no language or no letters are ignored, and duplicate rows count once.
        If no rows remain, the identifier predicts `und` for every text.
        """
        labels = documents.select(
            doc_id(), F.col("lang").cast("string").alias("label")
        ).dropna()
        counts = labels.groupBy("label").count().orderBy(F.desc("count"), "label")
        class_sizes = dict(counts.limit(landmarks).collect())
        sample = labelled_sample(documents, labels, max_examples, class_sizes or None)
        sample = checkpoint(
            sample.filter(F.col("text").rlike(LETTER)).coalesce(TRAINING_TASKS)
        )

        excerpts = _sample_excerpts(sample, landmarks)
        languages = list(class_sizes) if len(excerpts) else [UNDETERMINED]
        basis = Landmarks.of(excerpts, max_ngram_length)
        sums = np.zeros((len(excerpts), len(excerpts) + len(languages)))
        accumulate = partial(
            _accumulate_normal_equations, basis=basis, languages=languages
        )
        partial_sums = sample.mapInArrow(
            accumulate, "landmark long, sums array<double>"
        )
        for row in _sum_in_task_order(partial_sums, sums.shape[1]).collect():
            sums[row.landmark] = row.sums
        kernel_blocks = [
            basis.kernel(batch) for batch in text_chunks(excerpts, BATCH_ROWS)
        ]
        ktk, kty = np.hsplit(sums, [len(excerpts)])
        coefficients = _solve_ridge(np.vstack(kernel_blocks or [ktk]), ktk, kty, ridge)
        regressions = basis.expansion(coefficients)
        release_memory()
        return cls(languages, regressions)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score`, that language's share of all positive regression outputs.

        Null texts and texts without letters get `und` with score 0. Ties, such as for an unseen
        script, go to the language with more training documents. Each row is scored independently
        on its full text, with no shuffle.
        """
        return with_struct_fields(documents, self._prediction())

    def accepts(self, min_score: float = MIN_SCORE) -> Column:
        """Return a predicate for documents that score at least `min_score` in a learned language.

        If no languages were learned, any text containing a letter is accepted.
        """
        if not len(self.regressions.grams):
            return document_text().rlike(LETTER)
        prediction = self._prediction()
        return (prediction["lang_pred"] != UNDETERMINED) & (
            prediction["score"] >= min_score
        )

    def _prediction(self) -> Column:
        return map_texts(
            self._identify, document_text(), "lang_pred string, score double"
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        outputs = np.vstack(
            [self.regressions(batch) for batch in text_chunks(texts, BATCH_ROWS)]
        )
        positive = np.maximum(outputs, 0)
        scores = positive.max(axis=1) / np.maximum(
            positive.sum(axis=1), np.finfo(float).tiny
        )
        top_languages = pa.array(self.languages).take(outputs.argmax(axis=1))
        labels = pc.if_else(
            pc.match_substring_regex(texts, LETTER), top_languages, UNDETERMINED
        )
        # Round off floating-point noise, which depends on the other texts in the batch.
        return pa.StructArray.from_arrays(
            [labels, scores.round(6)], ["lang_pred", "score"]
        )


def _sample_excerpts(sample: DataFrame, count: int) -> pa.Array:
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.hash("doc_id"), "doc_id")
    )
    excerpts = sample.withColumn(
        "text", middle_substring(F.col("text"), LANDMARK_CHARS)
    )
    ranked = excerpts.withColumn("turn", rank).filter(F.col("turn") <= count)
    return (
        ranked.orderBy("turn", "label").limit(count).toArrow()["text"].combine_chunks()
    )


def _accumulate_normal_equations(
    batches: Iterable[pa.RecordBatch], basis: Landmarks, languages: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield [K'K | K'Y] for one partition, with kernel matrix K and one-hot language labels Y."""
    sums = np.zeros((len(basis.norms), len(basis.norms) + len(languages)))
    for batch in batches:
        kernel = np.vstack(
            list(map(basis.kernel, text_chunks(batch["text"], BATCH_ROWS)))
        )
        label_indices = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
        sums += kernel.T @ np.hstack([kernel, np.eye(len(languages))[label_indices]])
    rows = pa.array(list(sums), pa.list_(pa.float64()))
    yield pa.record_batch({"landmark": np.arange(len(sums)), "sums": rows})


def _sum_in_task_order(partial_sums: DataFrame, width: int) -> DataFrame:
    """Aggregate `sums` per landmark in task order, so floating-point rounding is deterministic."""
    parts = F.sort_array(F.collect_list(F.struct("task", "sums")))["sums"]
    zeros = F.array_repeat(F.lit(0.0), width)
    total = F.aggregate(
        parts, zeros, lambda acc, part: F.zip_with(acc, part, lambda a, b: a + b)
    )
    with_task_id = partial_sums.withColumn("task", F.spark_partition_id())
    return (
        with_task_id.groupBy("landmark")
        .agg(total.alias("sums"))
        .coalesce(TRAINING_TASKS)
    )


def _solve_ridge(
    landmark_kernel: np.ndarray, ktk: np.ndarray, kty: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve (K'K + ridge * `landmark_kernel`) a = K'Y, even if some landmarks are duplicates."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    nonzero = eigenvalues > 1e-8
    whitening = eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])
    system = whitening.T @ ktk @ whitening + ridge * np.eye(nonzero.sum())
    return whitening @ np.linalg.solve(system, whitening.T @ kty)
