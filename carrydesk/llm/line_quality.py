"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrydesk.llm.batches import map_texts
from carrydesk.llm.corpus import (
    labelled_sample,
    quality_labels,
    document_text,
    with_struct_fields,
)
from carrydesk.llm.crf import ChainModel
from carrydesk.llm.ragged import RaggedArray, lengths_to_offsets
from carrydesk.llm.text_counts import compute_text_counts, split_lines, duplicate_mask

MAX_EXAMPLES = 4_000
LINES_PER_EXAMPLE = 64
DOCUMENTS_PER_CHAIN = 2

# Line features are these ratios plus log word count, log mean word length and a duplicate flag.
RATIO_FEATURES = {
    "word_chars": (
        "n_symbols",
        "n_exclamations",
        "n_stops",
        "n_capitals",
        "n_digits",
        "n_other_chars",
    ),
    "n_words": ("n_distinct_words", "n_stutter_words", "n_repeat_words"),
}
FEATURE_COUNT = sum(map(len, RATIO_FEATURES.values())) + 3


@dataclass(frozen=True)
class _LineFeatures:
    """The features, length and source text index of each line in a batch of texts."""

    features: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _LineFeatures:
        lines = split_lines(texts)
        counts = compute_text_counts(lines.strings)
        ratios = [
            counts[name] / counts[total]
            for total, names in RATIO_FEATURES.items()
            for name in names
        ]
        log_sizes = np.log(
            [counts["n_words"], counts["word_chars"] / counts["n_words"]]
        )
        features = np.column_stack([*ratios, *log_sizes, duplicate_mask(lines.codes())])
        return cls(features, counts["word_chars"], lines.owners)


@dataclass(frozen=True)
class LineQualityModel:
    """A linear-chain CRF over line features standardised by `centre` and `spread`."""

    chain: ChainModel
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        lines_per_example: int = LINES_PER_EXAMPLE,
    ) -> LineQualityModel:
        """Train on `labels` (doc_id, quality), where 1 is good and 0 is bad.

        Samples up to `lines_per_example` consecutive lines from the middle of each of at most
        `max_examples` documents. Lines inherit their document's label. Documents are concatenated
        in pairs so that the model also sees quality transitions and learns their weights.

        Null and conflicting labels are dropped. With no labels, every line scores 0.5.
        """
        sample = labelled_sample(documents, quality_labels(labels), max_examples)
        encoded = map_texts(
            partial(_extract_middle_line_features, length=lines_per_example),
            F.col("text"),
            "binary",
        )
        examples = sample.withColumns({"turn": F.hash("doc_id"), "run": encoded}).drop(
            "text"
        )
        examples = examples.toArrow().sort_by(
            [("turn", "ascending"), ("doc_id", "ascending")]
        )

        decoded = RaggedArray.of_bytes(examples["run"].combine_chunks(), np.float64)
        raw = decoded.values.reshape(-1, FEATURE_COUNT)
        doc_index = decoded.owners[::FEATURE_COUNT]
        scaler_input = raw if len(raw) else np.zeros((1, FEATURE_COUNT))
        mean = scaler_input.mean(axis=0)
        std = np.maximum(scaler_input.std(axis=0), 0.05)
        is_start = _chain_start_mask(doc_index // DOCUMENTS_PER_CHAIN)
        features = _add_context_features((raw - mean) / std, is_start)
        chain = ChainModel.fit(
            features, examples["label"].to_numpy()[doc_index], is_start
        )
        return cls(chain, mean, std)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `line_scores`, each line's probability of being good, and their mean, `score`.

        The mean is weighted by each line's non-whitespace character count. Lines without words are
        skipped, and texts that are null, empty or have no words score 0. Each row is scored
        independently, so identical texts get identical scores and no shuffle is needed.
        """
        scores = map_texts(
            self._scores, document_text(), "score double, line_scores array<float>"
        )
        return with_struct_fields(documents, scores)

    def _scores(self, texts: pa.Array) -> pa.StructArray:
        lines = _LineFeatures.of(texts)
        is_start = _chain_start_mask(lines.owners)
        features = _add_context_features(
            (lines.features - self.centre) / self.spread, is_start
        )
        p_good = self.chain.posterior(features, is_start).marginals

        sum_by_text = partial(np.bincount, lines.owners, minlength=len(texts))
        means = sum_by_text(lines.lengths * p_good) / np.maximum(
            sum_by_text(lines.lengths), 1
        )
        line_scores = RaggedArray(p_good, lengths_to_offsets(sum_by_text())).as_lists(
            np.float32
        )
        # Round off floating-point noise, which depends on the other texts in the batch.
        return pa.StructArray.from_arrays(
            [means.round(9), line_scores], ["score", "line_scores"]
        )


def _chain_start_mask(chain_ids: np.ndarray) -> np.ndarray:
    return np.diff(chain_ids, prepend=-1) != 0


def _add_context_features(features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, chain start and end flags, and a bias term."""
    is_end = np.roll(is_start, -1)
    lag = np.roll(features, 1, axis=0) * ~is_start[:, None]
    lead = np.roll(features, -1, axis=0) * ~is_end[:, None]
    return np.column_stack(
        [features, lag, lead, is_start, is_end, np.ones(len(features))]
    )


def _extract_middle_line_features(texts: pa.Array, length: int) -> pa.Array:
    """Return the features of up to `length` middle lines of each text, as float64 bytes."""
    lines = _LineFeatures.of(texts)
    line_counts = np.bincount(lines.owners, minlength=len(texts))
    n_selected = np.minimum(line_counts, length)
    starts = lengths_to_offsets(line_counts)[:-1] + (line_counts - n_selected) // 2
    slices = RaggedArray.of_slices(
        lines.features.ravel(), FEATURE_COUNT * starts, FEATURE_COUNT * n_selected
    )
    return slices.as_bytes(np.float64)
