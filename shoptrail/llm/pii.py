"""Detect and redact personally identifiable information (PII).

Strict format matches that pass validation are always accepted. For the rest, high-recall generators
produce overlapping candidate spans, which boosted trees score by format and preceding context.
Scores are calibrated to probabilities on held-out examples, and a span is accepted when the
expected cost of a false negative outweighs that of a false positive. The scan needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, pmod
from pyspark.sql.pandas.types import from_arrow_type

from shoptrail.llm.chunking import split_batches
from shoptrail.llm.pii_spans import (
    FEATURES,
    PII_KINDS,
    Span,
    generate_candidates,
    find_strict_spans,
)
from shoptrail.llm.trees import TreeEnsemble, bounded_sample, fit_boosted
from shoptrail.workspace import cached

MAX_TRAINING_EXAMPLES = 50_000

# Cost of a missed span relative to a false positive, by PII kind.
FALSE_NEGATIVE_COSTS = dict.fromkeys(PII_KINDS, 1.0) | {
    "card": 2.0,
    "iban": 2.0,
    "ssn": 2.0,
}

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
            "certain": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class PiiModel:
    """A tree ensemble with its isotonic calibration curve and a threshold per PII kind."""

    trees: TreeEnsemble
    curve: tuple[tuple[float, ...], tuple[float, ...]]
    thresholds: Mapping[str, float]

    def probabilities(self, features: list[list[float]]) -> np.ndarray:
        """Return the calibrated probability that each candidate is PII."""
        columns = np.array(features, float).reshape(-1, len(FEATURES)).T
        return np.interp(self.trees.scores(columns), *self.curve)


def train_pii_model(
    examples: DataFrame,
    false_negative_costs: Mapping[str, float] = FALSE_NEGATIVE_COSTS,
    max_examples: int = MAX_TRAINING_EXAMPLES,
) -> PiiModel:
    """Train on up to ``max_examples`` annotated texts, holding out a quarter for calibration.

    Each example has a ``text`` and ground-truth ``spans``, an array of structs with ``kind``,
    ``start`` and ``end``.
    """
    sample = bounded_sample(examples.select("text", "spans").dropna(), max_examples)
    sample = sample.withColumn("held_out", pmod(F.hash("text"), 4) == 0)
    schema = ", ".join(f"{name} double" for name in ("held_out", "label", *FEATURES))
    with cached(sample.mapInArrow(_label_candidates, schema)) as labelled:
        trees = fit_boosted(
            labelled.where(col("held_out") == 0), FEATURES, trees=25, depth=5
        )
        holdout = labelled.where(col("held_out") == 1).withColumn(
            "score", trees.column()
        )
        calibrator = IsotonicRegression(featuresCol="score").fit(holdout)
    if len(calibrator.boundaries) < 2:
        raise ValueError("there are too few examples to calibrate the model")
    thresholds = {
        kind: 1 / (1 + false_negative_costs.get(kind, 1.0)) for kind in PII_KINDS
    }
    return PiiModel(
        trees, (tuple(calibrator.boundaries), tuple(calibrator.predictions)), thresholds
    )


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start, then ``PII_KINDS`` order.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``probability``,
    and a ``certain`` flag for strict format matches. Strict matches of different kinds may overlap.
    Other spans are selected by descending probability, skipping any that are already fully covered.

    A null text has no spans. Rows are processed independently, so null and duplicate ids pass
    through. Other columns are ignored. Empty input produces empty output.
    """

    @arrow_udf(from_arrow_type(_SPANS_ARROW_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            (spans for _, spans in _scan_texts(texts, model)), _SPANS_ARROW_TYPE
        )

    return docs.select("doc_id", detect_spans(_valid_text()).alias("spans"))


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Null texts and other columns are unchanged.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        masked = (
            text and _mask_spans(text, spans)
            for text, spans in _scan_texts(texts, model)
        )
        return pa.array(masked, pa.string())

    return docs.withColumn("text", redact_texts(_valid_text()))


def _valid_text() -> Column:
    return make_valid_utf8("text")


def _label_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        rows = []
        for example in chunk.to_pylist():
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in example["spans"]
            }
            for span, features in generate_candidates(example["text"]):
                rows.append([example["held_out"], span in true_spans, *features])
        names = ["held_out", "label", *FEATURES]
        yield pa.record_batch(
            list(np.array(rows, float).reshape(-1, len(names)).T), names
        )


def _scan_texts(
    texts: pa.Array, model: PiiModel
) -> Iterator[tuple[str | None, list[tuple]]]:
    """Yield each text with its PII spans, scoring all candidates in a chunk as one batch."""
    for chunk in split_batches([pa.record_batch({"text": texts})]):
        chunk_texts = chunk["text"].to_pylist()
        candidates = [
            (row, *candidate)
            for row, text in enumerate(chunk_texts)
            for candidate in generate_candidates(text or "")
        ]
        probabilities = model.probabilities([features for _, _, features in candidates])
        accepted = defaultdict(dict)
        for (row, span, _), probability in zip(candidates, probabilities):
            if probability >= model.thresholds[span.kind]:
                accepted[row][span] = probability
        for row, text in enumerate(chunk_texts):
            yield text, _select_spans(text or "", accepted[row])


def _select_spans(text: str, probabilities: Mapping[Span, float]) -> list[tuple]:
    selected = [(*span, 1.0, True) for span in find_strict_spans(text)]
    if probabilities:
        covered = np.zeros(len(text), bool)
        for _, start, end, *_ in selected:
            covered[start:end] = True
        for span in sorted(
            probabilities,
            key=lambda span: (-probabilities[span], span.start - span.end, span),
        ):
            if not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                selected.append((*span, probabilities[span], False))
    return sorted(
        selected, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2])
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
