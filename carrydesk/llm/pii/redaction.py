"""PII detection and redaction."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from carrydesk.llm.batches import map_texts, release_memory
from carrydesk.llm.boosting import (
    BoostedTrees,
    PlattCalibrator,
    find_threshold_for_precision,
)
from carrydesk.llm.corpus import document_text, with_struct_fields
from carrydesk.llm.pii.candidates import generate_candidates
from carrydesk.llm.pii.features import extract_features
from carrydesk.llm.pii.patterns import KINDS, Span, find_strict_spans

TARGET_PRECISION = 0.98
CANDIDATES_PER_BATCH = 4096

FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "strict": pa.bool_(),
        "probability": pa.float64(),
    }
)
RESULT_TYPE = pa.struct({"findings": pa.list_(FINDING_TYPE), "redacted": pa.string()})


class Finding(NamedTuple):
    """A span to redact. Matches of a `strict` pattern have probability 1."""

    kind: str
    start: int
    end: int
    strict: bool
    probability: float


@dataclass(frozen=True)
class Redactor:
    """A PII redactor that classifies candidate spans with boosted trees and per-kind thresholds."""

    trees: BoostedTrees
    calibration: PlattCalibrator
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, frozenset[Span]]],
        precision: float = TARGET_PRECISION,
    ) -> Redactor:
        """Train on texts with all PII labelled, by annotation or `generate_synthetic_examples`.

        The trees are trained on candidates from 75% of the texts. The rest are held out to
        calibrate the probabilities and tune each kind's threshold to reach `precision`.
        """
        candidates = list(
            generate_candidates(pa.array([text for text, _ in examples], pa.string()))
        )
        held_out = np.array([row % 4 == 0 for row, _, _ in candidates], bool)
        if held_out.all() or not held_out.any():
            raise ValueError("too few of the examples have anything like personal data")
        features = np.array(
            [np.array(extract_features(text, span)) for _, text, span in candidates]
        )
        labels = np.array([span in examples[row][1] for row, _, span in candidates])
        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])

        kinds = np.array([span.kind for _, _, span in candidates])[held_out]
        margins, labels = trees.margins(features[held_out]), labels[held_out]
        calibration = PlattCalibrator.fit(margins, labels)
        probabilities = calibration.probabilities(margins)
        thresholds = {
            kind: find_threshold_for_precision(
                precision, probabilities[kinds == kind], labels[kinds == kind]
            )
            for kind in KINDS
        }
        release_memory()
        return cls(trees, calibration, thresholds)

    def redact(self, documents: DataFrame) -> DataFrame:
        """Add `findings`, sorted by kind and start, and `redacted`, the text with placeholder tags.

        Findings include every strict pattern match plus the model's detections. Overlapping
        findings are replaced by the first one's tag, such as `[EMAIL]`. Null or empty text has no
        findings and is left unchanged. Each row's result depends only on its own text, and no
        shuffle is needed.
        """
        results = map_texts(
            self._redact, document_text(), from_arrow_type(RESULT_TYPE).simpleString()
        )
        findings_df = with_struct_fields(documents, results)
        return findings_df.withColumn("redacted", F.coalesce("redacted", "text"))

    def find(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the PII findings for each text."""
        findings_by_row: list[list[Finding]] = [[] for _ in range(len(texts))]
        for batch in batched(generate_candidates(texts), CANDIDATES_PER_BATCH):
            features = np.array(
                [extract_features(text, span) for _, text, span in batch]
            )
            probabilities = self.calibration.probabilities(self.trees.margins(features))
            for (row, _, span), probability in zip(batch, probabilities.tolist()):
                if probability > self.thresholds[span.kind]:
                    findings_by_row[row].append(Finding(*span, False, probability))
        for row in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")):
            spans = find_strict_spans(texts[row].as_py())
            findings_by_row[row] += [Finding(*span, True, 1.0) for span in spans]
        return [
            _resolve_overlaps(findings) if findings else findings
            for findings in findings_by_row
        ]

    def _redact(self, texts: pa.Array) -> pa.StructArray:
        """Redact a batch, returning null for unchanged texts to avoid serializing them back."""
        results = [
            (findings, _replace_with_tags(text.as_py(), findings) if findings else None)
            for text, findings in zip(texts, self.find(texts))
        ]
        return pa.array(results, RESULT_TYPE)


def _resolve_overlaps(findings: Sequence[Finding]) -> list[Finding]:
    """Keep all strict findings, plus model findings that cover additional text.

    When model findings overlap each other, the highest probability takes priority.
    """
    selected = [finding for finding in findings if finding.strict]
    strict_mask, model_mask = np.zeros(
        (2, max(finding.end for finding in findings)), bool
    )
    for finding in selected:
        strict_mask[finding.start : finding.end] = True
    for finding in sorted(findings, key=lambda f: (-f.probability, f.start - f.end, f)):
        if not finding.strict and not model_mask[finding.start : finding.end].any():
            model_mask[finding.start : finding.end] = True
            if not strict_mask[finding.start : finding.end].all():
                selected.append(finding)
    return sorted(selected, key=lambda f: (KINDS.index(f.kind), f.start, f.end))


def _replace_with_tags(text: str, findings: Iterable[Finding]) -> str:
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda f: (f.start, -f.end)):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
