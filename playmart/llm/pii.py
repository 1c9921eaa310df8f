"""PII detection and redaction using weak supervision, with no hand-labelled data.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them.
Expectation-maximisation estimates each labeler's reliability from vote agreement across the corpus
(Dawid and Skene, 1979). The resulting soft labels train the final classifier.

E-mail addresses, IP addresses, card numbers and international phone numbers that pass format
validation are always reported. The classifier handles the other kinds in ``pii_rules``.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import Texts, annotate
from playmart.llm.corpus import read_documents
from playmart.llm.logistic import fit_logistic, softmax
from playmart.llm.pii_rules import PII_KINDS, Span, find_candidate_spans
from playmart.operators.ranking import top_n_per_group
from playmart.session import materialize

_NUM_FEATURES = 2**15
_SPAN_WORDS = 8
_SPANS_SCHEMA = "array<struct<kind:string, start:long, end:long, probability:double, certain:boolean>>"
# Prior probability that a labeler votes on a span of its target class, and of the other class.
_PRIOR_VOTE_RATES = 0.5, 0.02
# Prior strength: a fixed pseudo-count of spans plus a fraction of the class size. Scaling with the
# class size keeps the two classes from drifting from their intended meaning in a large corpus.
_BELIEF_SPANS, _BELIEF_SHARE = 10, 0.1


@dataclass(frozen=True)
class PiiModel:
    """Classifier weights and the estimated precision of each ``(kind, labeler)``."""

    weights: np.ndarray
    reliabilities: dict[tuple[str, str], float]

    def spans(self, text: str) -> list[tuple[str, int, int, float, bool]]:
        """Return ``(kind, start, end, probability, certain)`` for each PII span in ``text``.

        Spans are sorted by start, then in ``PII_KINDS`` order. Spans marked ``certain`` may overlap
        each other. Any other overlap is resolved in favour of the more probable span.
        """
        detections = []
        for span in find_candidate_spans(text):
            certain = PII_KINDS[span.kind].certain is not None
            logits = (
                None
                if certain
                else self.weights[_extract_features(span, _apply_labelers(span))].sum(
                    axis=0
                )
            )
            detections.append(
                (*span[:3], 1.0 if certain else softmax(logits)[1], certain)
            )
        detections = [entry for entry in detections if entry[3] > 0.5]
        covered = bytearray(len(text) if detections else 0)
        selected = set()
        for entry in sorted(detections, key=lambda entry: (not entry[4], -entry[3])):
            _, start, end, _, certain = entry
            if certain or not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                selected.add(entry)
        return sorted(
            (entry for entry in detections if entry in selected),
            key=lambda entry: entry[1],
        )


def estimate_labels(
    votes: np.ndarray, counts: np.ndarray, personal: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the PII probability of each vote pattern and the reliability of each labeler.

    ``votes`` marks which labelers voted in each pattern, ``counts`` is the number of spans per
    pattern, and ``personal`` marks the labelers whose vote means PII. A span with no positive vote
    gets probability zero.
    """
    prior_rates = np.where([~personal, personal], *_PRIOR_VOTE_RATES)
    rates = prior_rates
    class_priors = np.array([0.5, 0.5])
    has_positive_vote = votes[:, personal].any(axis=1)
    for _ in range(10_000):
        log_likelihood = votes @ np.log(rates.T) + ~votes @ np.log1p(-rates.T)
        pii_probs = (
            softmax(log_likelihood + np.log(class_priors))[:, 1] * has_positive_vote
        )

        expected_counts = np.stack([1 - pii_probs, pii_probs]) * counts
        class_sizes = expected_counts.sum(axis=1, keepdims=True)
        pseudo_counts = _BELIEF_SPANS + _BELIEF_SHARE * class_sizes
        prev_rates = rates
        rates = (expected_counts @ votes + pseudo_counts * prior_rates) / (
            class_sizes + pseudo_counts
        )
        class_priors = (class_sizes[:, 0] + pseudo_counts.sum() / 2) / (
            class_sizes.sum() + pseudo_counts.sum()
        )
        if np.abs(rates - prev_rates).max() < 1e-9:
            break
    joint_probs = class_priors[:, None] * rates
    return pii_probs, np.where(
        personal, joint_probs[1], joint_probs[0]
    ) / joint_probs.sum(axis=0)


def fit_pii_model(documents: DataFrame, examples_per_pattern: int = 200) -> PiiModel:
    """Fit a PII model on the candidate spans of all documents.

    Votes are counted over all spans. The classifier is trained on at most ``examples_per_pattern``
    distinct spans per combination of kind and vote pattern. There are fewer than 200 combinations.
    """

    def featurize_batch(texts: Texts) -> tuple:
        labeled_spans = (
            [(span, _apply_labelers(span)) for span in find_candidate_spans(text)]
            for text in texts
        )
        return (
            [
                [(s.kind, votes, _extract_features(s, votes)) for s, votes in spans]
                for spans in labeled_spans
            ],
        )

    schema = (
        "spans array<struct<kind:string, votes:array<boolean>, features:array<int>>>"
    )
    spans = annotate(documents.select("text"), schema, featurize_batch, "text").select(
        F.inline("spans")
    )
    spans = materialize(spans.groupBy("kind", "votes", "features").count(), "votes")
    vote_patterns = sorted(spans.groupBy("kind", "votes").sum("count").collect())

    soft_labels, reliabilities = {}, {}
    for name, kind in PII_KINDS.items():
        counts = {
            tuple(votes): count
            for pattern_kind, votes, count in vote_patterns
            if pattern_kind == name
        }
        pii_probs, precisions = estimate_labels(
            np.array(list(counts), bool).reshape(-1, len(kind.labelers)),
            np.array(list(counts.values())),
            np.array([labeler.personal for labeler in kind.labelers]),
        )
        soft_labels |= {(name, *votes): prob for votes, prob in zip(counts, pii_probs)}
        reliabilities |= {
            (name, labeler.name): float(p)
            for labeler, p in zip(kind.labelers, precisions)
        }

    sample_order = [F.xxhash64("features")]
    sample = top_n_per_group(
        spans, ["kind", "votes"], sample_order, examples_per_pattern, "place"
    )
    sample = sorted(sample.collect())
    pii_probs = np.array([soft_labels[(row.kind, *row.votes)] for row in sample])
    examples = [np.array(row.features) for row in sample]
    weights = fit_logistic(
        examples, np.stack([1 - pii_probs, pii_probs], 1), _NUM_FEATURES, ridge=0.5
    )
    return PiiModel(weights, reliabilities)


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``pii`` column with the result of ``PiiModel.spans``, empty for null or empty text."""
    return annotate(
        documents,
        f"pii {_SPANS_SCHEMA}",
        lambda texts: [[*map(model.spans, texts)]],
        "text",
    )


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Rows with no PII or null text are returned unchanged.
    """

    def redact_text(text: str) -> str | None:
        segments, offset = [], 0
        for kind, start, end, *_ in model.spans(text):
            if start >= offset:
                segments += [text[offset:start], f"[{kind.upper()}]"]
            offset = max(offset, end)
        return "".join(segments) + text[offset:] if segments else None

    rows = documents.select(F.struct("*").alias("row"), "text")
    rows = annotate(
        rows, "masked string", lambda texts: [[*map(redact_text, texts)]], "text"
    )
    redacted_row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    return rows.select(redacted_row.alias("row")).select("row.*")


def run_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans as text, plus counts by kind and a hash of ``certain`` spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    documents = read_documents(spark, data_dir)
    certain_kinds = [name for name, kind in PII_KINDS.items() if kind.certain]
    return find_pii(documents, fit_pii_model(documents)).select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(pii, s -> s.kind = '{k}'))) AS n_{k}")
            for k in certain_kinds
        ),
        F.sha2(serialize_spans(F.filter("pii", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("pii")).alias("spans"),
    )


def _apply_labelers(span: Span) -> list[bool]:
    return [bool(labeler.votes(span)) for labeler in PII_KINDS[span.kind].labelers]


def _extract_features(span: Span, votes: list[bool]) -> list[int]:
    """Return hashed features: the kind, alone and crossed with votes, shape, words and context."""
    shape = re.sub(r"\d+", "0", re.sub(r"[^\W\d]+", "a", span.text))
    feature_names = [
        "",
        f"shape {shape}",
        f"votes {votes}",
        *(f"vote {i} {vote}" for i, vote in enumerate(votes)),
        *(f"word {word}" for word in span.words[:_SPAN_WORDS]),
        *(f"after {word}" for word in span.before),
    ]
    return [
        zlib.crc32(f"{span.kind} {name}".encode()) % _NUM_FEATURES
        for name in feature_names
    ]
