"""Paragraph-level licence notice detection.

A logistic regression over word unigrams and bigrams classifies each line as a licence family,
``unknown`` (a licence outside the known families) or ``none``. It is trained on augmented variants
of the standard notices, with corpus paragraphs as negative examples, and calibrated on a holdout
set. A family is only confirmed if the line also contains most of one of its templates.

A notice may wrap across several lines or share a line with other notices, so every span of words
that contains most of a template is also classified separately, regardless of line breaks.
"""

from __future__ import annotations

import re
from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import Texts, annotate, to_list_array
from playmart.llm.corpus import bounded_sample, read_documents
from playmart.llm.license_notices import GRANTS, LEAD_INS, NAMES, OTHER_NAMES, PROSE
from playmart.llm.logistic import fit_logistic, softmax, sum_rows
from playmart.llm.words import GOLDEN_GAMMA, count_values, lookup_indices, split_words

NONE, UNKNOWN = "none", "unknown"
_FAMILIES = sorted({*NAMES, *GRANTS})
_CLASSES = [NONE, UNKNOWN, *_FAMILIES]
_NOTICE_TEMPLATES = [
    (family, text)
    for table in (NAMES, GRANTS)
    for family in table
    for text in table[family]
]

_VARIANTS_PER_CLASS = 200
_WORD_DROPOUT_RATE = 0.1
_HOLDOUT_FRACTION = 0.25
_LINE_PATTERN = re.compile(r"[^\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")
# Maximum span length as a multiple of the template's word count, so scattered words do not match.
_STRETCH = 2


@dataclass(frozen=True)
class LicenseModel:
    """Licence classifier with sorted n-gram hashes, per-class weights and template n-grams.

    ``weights`` is indexed by n-gram and class, and its last row is the intercept.
    """

    grams: np.ndarray
    weights: np.ndarray
    templates: np.ndarray

    def classify(self, lines: Texts, min_probability: float) -> Iterator[tuple]:
        """Yield ``(line index, class, probability, template match)`` per line with a notice."""
        line_ids, features = _extract_features(lines, self.grams)
        probs = softmax(
            sum_rows(self.weights, features, line_ids, len(lines)) + self.weights[-1]
        )
        for line_id in np.flatnonzero(probs[:, 0] < 0.5):
            top_class = probs[line_id, 1:].argmax() + 1
            if (
                _CLASSES[top_class] == UNKNOWN
                or probs[line_id, top_class] < min_probability
            ):
                yield line_id, UNKNOWN, probs[line_id, 1], 0.0
                continue
            line_features = features[
                slice(*np.searchsorted(line_ids, [line_id, line_id + 1]))
            ]
            matches = zip(
                _NOTICE_TEMPLATES, self.templates[:, line_features].sum(axis=1)
            )
            best_score = max(
                score for (family, _), score in matches if family == _CLASSES[top_class]
            )
            yield line_id, _CLASSES[top_class], probs[line_id, top_class], round(
                best_score, 6
            )

    def stretches(
        self, texts: Texts, min_match: float
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, start, end)`` per span whose template match reaches ``min_match``.

        Related licences have similar wording, so overlaps resolve to the best-matching family.
        """
        text_ids, features = _extract_features(texts, self.grams)
        is_candidate = (
            sum_rows(self.templates.T, features, text_ids, len(texts)).round(6)
            >= min_match
        )
        for text_id in np.flatnonzero(is_candidate.any(axis=1)):
            spans = []
            matches = self._matches(
                texts[text_id], np.flatnonzero(is_candidate[text_id]), min_match
            )
            for _, _, start, end, family in sorted(matches, reverse=True):
                overlaps = [span for span in spans if span[0] < end and start < span[1]]
                if not overlaps:
                    spans.append([start, end, family])
                elif len(overlaps) == 1 and overlaps[0][2] == family:
                    overlaps[0][:2] = min(start, overlaps[0][0]), max(
                        end, overlaps[0][1]
                    )
            yield from ((text_id, start, end) for start, end, _ in spans)

    def _matches(
        self, text: str, template_ids: np.ndarray, min_match: float
    ) -> Iterator[tuple]:
        """Yield ``(score, n-gram count, start, end, family)`` for the best, shortest matches."""
        words = split_words([text], str.isalnum)
        hashes = words.spelling_hashes()[words.codes]
        word_ends = words.starts + np.diff(words.offsets)[words.codes]
        # Interleave the n-grams: unigrams at even positions, each bigram between its two words.
        ngrams = np.repeat(hashes, 2)[:-1]
        ngrams[1::2] = hashes[:-1] * GOLDEN_GAMMA + hashes[1:]
        ngrams = lookup_indices(self.grams, ngrams)
        for template_id in template_ids:
            (family, template), ngram_weights = (
                _NOTICE_TEMPLATES[template_id],
                self.templates[template_id],
            )
            n_ngrams = np.count_nonzero(ngram_weights)
            max_span = 2 * _STRETCH * len(_WORD_PATTERN.findall(template))
            positions = np.flatnonzero((ngrams >= 0) & (ngram_weights[ngrams] > 0))
            stops = np.searchsorted(positions, positions + max_span)
            windows = []
            for first in np.flatnonzero(
                (stops - np.arange(len(positions))) / n_ngrams >= min_match
            ):
                _, unique_indices = np.unique(
                    ngrams[positions[first : stops[first]]], return_index=True
                )
                if len(unique_indices) / n_ngrams >= min_match:
                    low = positions[first] // 2
                    high = (positions[first + unique_indices.max()] + 1) // 2
                    windows.append((len(unique_indices), low - high, low, high))
            is_unmatched = np.ones(len(hashes), bool)
            for n_matched, _, low, high in sorted(windows, reverse=True):
                if is_unmatched[low : high + 1].all():
                    is_unmatched[low : high + 1] = False
                    yield n_matched / n_ngrams, n_matched, int(words.starts[low]), int(
                        word_ends[high]
                    ), family


def fit_license_model(documents: DataFrame, max_paragraphs: int = 2000) -> LicenseModel:
    """Train the model with one negative paragraph from each of up to ``max_paragraphs`` documents.

    Sampled paragraphs that contain at least half of a template are excluded from the negatives.
    """
    vocab_texts = [*(text for _, text in _NOTICE_TEMPLATES), *LEAD_INS, *OTHER_NAMES]
    vocab, _ = count_values(_hash_ngrams(vocab_texts)[1])
    templates = np.zeros((len(_NOTICE_TEMPLATES), len(vocab)))
    for row, features in zip(
        templates,
        _extract_feature_lists([text for _, text in _NOTICE_TEMPLATES], vocab),
    ):
        row[features] = 1 / len(features)

    def extract_middle_line_features(texts: Texts) -> tuple:
        lines_per_text = (_LINE_PATTERN.findall(text) or [""] for text in texts)
        return (
            to_list_array(
                _extract_feature_lists(
                    [lines[len(lines) // 2] for lines in lines_per_text], vocab
                )
            ),
        )

    sample_df = bounded_sample(
        documents.select("text"), max_paragraphs, F.xxhash64("text")
    )
    sample_df = annotate(
        sample_df, "grams array<int>", extract_middle_line_features, "text"
    ).select("draw", "grams")
    negatives = [np.array(row.grams, int) for row in sorted(sample_df.collect())]
    negatives = [
        example
        for example in negatives
        if templates[:, example].sum(axis=1).max() < 0.5
    ]

    rng = np.random.default_rng(0)
    labels, notices = zip(*_generate_notice_variants(rng))
    examples = _extract_feature_lists(list(notices), vocab)
    # Embed every third notice in an ordinary paragraph.
    for i in range(0, len(examples) if negatives else 0, 3):
        examples[i] = np.union1d(examples[i], negatives[rng.integers(len(negatives))])
    examples = [np.append(example, len(vocab)) for example in examples + negatives]
    targets = np.eye(len(_CLASSES))[
        [*map(_CLASSES.index, labels), *[0] * len(negatives)]
    ]
    return LicenseModel(
        vocab, _fit_calibrated_weights(examples, targets, len(vocab) + 1), templates
    )


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_match: float = 0.7,
) -> DataFrame:
    """Add ``licenses`` (sorted confirmed families) and ``notices`` (all detected notices).

    A notice has ``start``, ``end``, ``family``, ``probability``, ``template_match`` (the fraction
    of the closest template's n-grams it contains) and ``confirmed``. Its family is ``unknown``
    unless one reaches ``min_probability``. It spans the whole line, or only the matched words if no
    single line confirms it. Null and empty texts get two empty arrays.
    """

    def detect_notices(texts: Texts) -> tuple:
        lines = [
            (text_id, line)
            for text_id, text in enumerate(texts)
            for line in _LINE_PATTERN.finditer(text)
        ]
        notices = [[] for _ in texts]
        predictions = model.classify([line[0] for _, line in lines], min_probability)
        for index, family, probability, score in predictions:
            text_id, line = lines[index]
            notices[text_id].append(
                (*line.span(), family, probability, score, score >= min_match)
            )

        spans = list(model.stretches(texts, min_match))
        span_texts = [texts[text_id][start:end] for text_id, start, end in spans]
        for index, family, probability, score in model.classify(
            span_texts, min_probability
        ):
            if score < min_match:
                continue
            text_id, start, end = spans[index]
            overlaps = [
                notice
                for notice in notices[text_id]
                if notice[0] < end and start < notice[1]
            ]
            conflicts = [
                notice
                for notice in overlaps
                if not (notice[2] == family and notice[-1])
            ]
            # Drop a conflicting notice unless its text outside this span also classifies as one.
            for notice in conflicts:
                remainder = f"{texts[text_id][notice[0] : start]} {texts[text_id][end : notice[1]]}"
                if not any(model.classify([remainder], min_probability)):
                    notices[text_id].remove(notice)
            if conflicts == overlaps:
                insort(notices[text_id], (start, end, family, probability, score, True))
        return [
            sorted({notice[2] for notice in text_notices if notice[-1]})
            for text_notices in notices
        ], notices

    schema = """licenses array<string>, notices array<struct<
        start:long, end:long, family:string, probability:double, template_match:double,
        confirmed:boolean>>"""
    return annotate(documents, schema, detect_notices, "text")


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and flag unconfirmed notices for manual review."""
    documents = read_documents(spark, data_dir)
    return scan_licenses(documents, fit_license_model(documents)).selectExpr(
        "doc_id",
        "array_join(licenses, ',') AS licenses",
        "exists(notices, notice -> NOT notice.confirmed) AS needs_review",
        "notices",
    )


def _generate_notice_variants(rng: np.random.Generator) -> Iterator[tuple[str, str]]:
    """Yield ``(class, text)`` examples with random word dropout, leaving licence names intact."""

    def sample_with_dropout(texts: list[str]) -> str:
        words = rng.choice(texts).split()
        dropout_rate = _WORD_DROPOUT_RATE if len(words) >= 5 else 0
        return " ".join(word for word in words if rng.random() >= dropout_rate)

    for _ in range(_VARIANTS_PER_CLASS):
        yield NONE, sample_with_dropout(PROSE)
        yield NONE, rng.choice(["", *rng.choice(PROSE).split()])
        yield UNKNOWN, f"{sample_with_dropout(LEAD_INS[2:])} {rng.choice(OTHER_NAMES)}"
        for family in _FAMILIES:
            if family not in NAMES or (family in GRANTS and rng.random() < 0.25):
                yield family, sample_with_dropout(GRANTS[family])
            else:
                yield family, f"{sample_with_dropout(LEAD_INS)} {rng.choice(NAMES[family])}"


def _fit_calibrated_weights(
    examples: list[np.ndarray], targets: np.ndarray, n_features: int
) -> np.ndarray:
    """Fit weights on a training split and calibrate them by temperature scaling on the holdout."""
    holdout_mask = np.random.default_rng(1).random(len(examples)) < _HOLDOUT_FRACTION
    train_examples = [
        example for example, held_out in zip(examples, holdout_mask) if not held_out
    ]
    weights = fit_logistic(
        train_examples, targets[~holdout_mask], n_features, ridge=0.3
    )
    logits = np.array(
        [
            weights[example].sum(axis=0)
            for example, held_out in zip(examples, holdout_mask)
            if held_out
        ]
    )
    # Smooth the targets, as in Platt scaling, so a perfect fit does not become overconfident.
    smoothed_targets = targets[holdout_mask] + 1 / (holdout_mask.sum() * len(_CLASSES))
    scales = np.geomspace(0.25, 4, 33)
    return weights * max(
        scales,
        key=lambda scale: (smoothed_targets * np.log(softmax(scale * logits))).sum(),
    )


def _hash_ngrams(
    lines: Texts, vocab: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and hashes of unigrams and bigrams, using only ``vocab`` words if set."""
    words = split_words(lines, str.isalnum)
    word_hashes = words.spelling_hashes()
    in_vocab = (
        np.ones(len(word_hashes), bool)
        if vocab is None
        else lookup_indices(vocab, word_hashes) >= 0
    )
    positions = np.flatnonzero(in_vocab[words.codes])
    line_ids = words.owners()[positions]
    hashes = word_hashes[words.codes[positions]]
    bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(line_ids) == 0))
    bigrams = hashes[bigram_starts] * GOLDEN_GAMMA + hashes[bigram_starts + 1]
    return np.append(line_ids, line_ids[bigram_starts]), np.append(hashes, bigrams)


def _extract_features(lines: Texts, vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``(line index, n-gram index)`` pairs as two arrays."""
    line_ids, hashes = _hash_ngrams(lines, vocab)
    ngram_ids = lookup_indices(vocab, hashes)
    return np.divmod(
        count_values((line_ids * len(vocab) + ngram_ids)[ngram_ids >= 0])[0], len(vocab)
    )


def _extract_feature_lists(lines: Texts, vocab: np.ndarray) -> list[np.ndarray]:
    line_ids, features = _extract_features(lines, vocab)
    offsets = np.searchsorted(line_ids, np.arange(len(lines) + 1))
    return [features[start:end] for start, end in pairwise(offsets)]
