"""Language identification with support for mixed-language text.

Each word's script determines its candidate languages, which are scored by character n-grams.
Viterbi decoding then finds the best language sequence, with a penalty for each switch. The document
is labelled with the language that covers the most letters.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import (
    Texts,
    annotate,
    sizes_to_offsets,
    concat_ranges,
    aggregate_partitions,
)
from playmart.llm.corpus import held_out, read_documents
from playmart.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    map_code_points,
    split_words,
)

UNDETERMINED = "und"

# Unicode ranges of widely used scripts. All other letters share one fallback script.
_SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NUM_SCRIPTS = len(_SCRIPT_RANGES) + 2
_HASH_BITS = 18
_NUM_BUCKETS = 2**_HASH_BITS
_MAX_NGRAM_LENGTH = 4
# The model uses about 1 MB per language and is copied to every task.
_MAX_LANGUAGES = 256
# A script is associated with a language if at least this fraction of the language's words use it.
_MIN_SCRIPT_FRACTION = 0.02
_SCRIPT_MISMATCH_SCORE = -1000.0
# Interpolation weight of the all-language mean in each language's n-gram probabilities.
_SMOOTHING = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Log priors, n-gram bucket log-probabilities and scripts for each language."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's language scores and whether any language uses its script."""
        buckets, starts = _hash_ngrams(words)
        log_likelihoods = [
            np.add.reduceat(row.take(buckets).sum(axis=0), starts)
            for row in self.weights
        ]
        # Each letter appears in n-grams of every length, so normalise to count it once.
        scores = np.stack(log_likelihoods, axis=1) / _MAX_NGRAM_LENGTH
        script_matches = self.scripts.T[_get_word_scripts(words)]
        scores = np.where(
            script_matches,
            scores - scores.max(axis=1, keepdims=True),
            _SCRIPT_MISMATCH_SCORE,
        )
        return scores - scores.max(axis=1, keepdims=True), script_matches.any(axis=1)


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a model on n-gram and script counts from the full ``text`` of rows with a ``lang``."""
    labelled_df = documents.filter(F.col("lang").isNotNull())
    doc_counts = dict(labelled_df.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {_MAX_LANGUAGES} different values")
    languages = sorted(doc_counts)

    def count_partition_features(batches: Iterator[list[Texts]]) -> Iterator[tuple]:
        counts_by_language = defaultdict(int)
        for texts, labels in batches:
            for language in set(labels):
                language_texts = [
                    text for text, label in zip(texts, labels) if label == language
                ]
                counts_by_language[language] += _count_features(
                    split_words(language_texts, _get_script_id)
                )
        for language, feature_counts in counts_by_language.items():
            nonzero_indices = np.flatnonzero(feature_counts)
            yield languages.index(language) * len(
                feature_counts
            ) + nonzero_indices, feature_counts[nonzero_indices]

    partial_counts_df = aggregate_partitions(
        labelled_df, "cell int, n double", count_partition_features, "text", "lang"
    )
    sparse_counts = partial_counts_df.groupBy("cell").sum("n").toArrow()
    counts = np.zeros((len(languages), _NUM_BUCKETS + _NUM_SCRIPTS))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()

    ngram_probs, script_fractions = (
        block / np.maximum(block.sum(axis=1, keepdims=True), 1)
        for block in np.hsplit(counts, [_NUM_BUCKETS])
    )
    background_probs = ngram_probs.sum(axis=0) / max(len(languages), 1) + 1e-7
    weights = np.log(
        (1 - _SMOOTHING) * ngram_probs / background_probs + _SMOOTHING
    ).astype(np.float32)
    priors = np.log([doc_counts[language] for language in languages])
    return LanguageModel(
        languages, priors, weights, script_fractions >= _MIN_SCRIPT_FRACTION
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` (``start``, ``end``, ``lang``) to every row.

    ``score`` is the fraction of letters assigned to ``lang_pred``, multiplied by that language's
    probability for those letters. Words in scripts unknown to the model lower the score. Ties go to
    the language that sorts first. Text with no letters, including null text, gets ``und``, a score
    of 0 and no spans. The same applies to all texts if the model has no languages.
    """
    spans_type = "array<struct<start:long, end:long, lang:string>>"
    schema = f"lang_pred string, score double, spans {spans_type}"
    return annotate(
        documents,
        schema,
        lambda texts: _predict_languages(texts, model, switch_penalty),
        "text",
    )


def keep_identified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose language is identified with at least ``min_score``, keeping the schema.

    A model with no languages cannot score anything, so all rows are returned.
    """
    if not model.languages:
        return documents
    scored_df = identify_languages(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    return scored_df.filter(
        (F.size("spans") > 0) & (F.col("score") >= min_score)
    ).select("row.*")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents that are not held out, then predict the language of every document."""
    documents = read_documents(spark, data_dir, "lang").withColumn(
        "held_out", held_out()
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).drop("text", "lang")


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the best state at each step, for sequences delimited by consecutive ``bounds``.

    Decoding is vectorised across sequences, so the iteration count is that of the longest one.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths)
    starts = bounds[:-1][longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )

    path_scores = np.zeros((len(starts), scores.shape[1]))
    backpointers = np.empty(scores.shape, np.int16)
    states = np.arange(scores.shape[1])
    for step, count in enumerate(active_counts):
        rows = starts[:count] + step
        stay_scores = path_scores[:count]
        switch_scores = stay_scores.max(axis=1, keepdims=True) - switch_penalty
        backpointers[rows] = np.where(
            stay_scores >= switch_scores,
            states,
            stay_scores.argmax(axis=1, keepdims=True),
        )
        path_scores[:count] = np.maximum(stay_scores, switch_scores) + scores[rows]

    path = np.empty(len(scores), np.intp)
    current_states = path_scores.argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        rows = starts[:count] + step
        path[rows] = current_states[:count]
        current_states[:count] = backpointers[rows, current_states[:count]]
    return path


def _predict_languages(
    texts: Texts, model: LanguageModel, switch_penalty: float
) -> tuple[list, np.ndarray, list]:
    texts = [text if any(map(str.isalpha, text)) else "" for text in texts]
    spans = [[] for _ in texts]
    if not model.languages or not any(texts):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), spans
    words = split_words(texts, _get_script_id)
    vocab_scores, has_known_script = model.word_scores(words)
    word_lengths = np.diff(words.offsets)

    text_indices = words.owners()
    step_starts = _find_step_starts(
        words, vocab_scores, has_known_script, switch_penalty
    )
    scores = np.add.reduceat(vocab_scores[words.codes], step_starts, dtype=float)
    letter_counts = np.add.reduceat(
        (word_lengths * has_known_script)[words.codes], step_starts
    )
    step_text_indices = text_indices[step_starts]
    scores[_find_run_starts(step_text_indices)] += model.priors
    path = viterbi(scores, np.searchsorted(step_starts, words.bounds), switch_penalty)

    letters_by_language, language_scores = np.zeros(
        (2, len(texts), len(model.languages))
    )
    np.add.at(letters_by_language, (step_text_indices, path), letter_counts)
    predictions = letters_by_language.argmax(axis=1)
    matches_prediction = path == predictions[step_text_indices]
    np.add.at(
        language_scores,
        step_text_indices[matches_prediction],
        scores[matches_prediction],
    )
    exp_scores = np.exp(language_scores - language_scores.max(axis=1, keepdims=True))
    confidence = exp_scores[np.arange(len(texts)), predictions] / exp_scores.sum(axis=1)
    coverage = letters_by_language.max(axis=1) / np.maximum(
        np.bincount(text_indices, word_lengths[words.codes], len(texts)), 1
    )

    span_start_steps = _find_run_starts(step_text_indices, path)
    span_last_words = (
        np.append(step_starts[span_start_steps][1:], len(text_indices)) - 1
    )
    for first, last, state in zip(
        step_starts[span_start_steps], span_last_words, path[span_start_steps]
    ):
        end = words.starts[last] + word_lengths[words.codes[last]]
        spans[text_indices[first]].append(
            (words.starts[first], end, model.languages[state])
        )
    labels = [
        model.languages[prediction] if text else UNDETERMINED
        for text, prediction in zip(texts, predictions)
    ]
    return labels, coverage * confidence, spans


def _find_step_starts(
    words: TokenizedTexts,
    scores: np.ndarray,
    has_known_script: np.ndarray,
    switch_penalty: float,
) -> np.ndarray:
    """Return the first word index of each Viterbi step, collapsing runs that need no switch.

    If a run of words favours one language by more than twice the switch penalty, the best path
    assigns it the whole run. A run in unknown scripts scores equally in all languages. Both become
    a single step. A text's first word is its own step, since the priors may change its top language.
    """
    top_languages = np.where(has_known_script, scores.argmax(axis=1), scores.shape[1])
    margins = -np.sort(scores, axis=1)[:, :-1].max(
        axis=1, where=has_known_script[:, None], initial=-np.inf
    )
    text_indices = words.owners()
    run_starts = _find_run_starts(
        text_indices, np.diff(text_indices, prepend=-1), top_languages[words.codes]
    )
    can_collapse = (
        np.add.reduceat(margins[words.codes], run_starts) > 2 * switch_penalty
    )
    return concat_ranges(
        run_starts,
        np.where(can_collapse, 1, np.diff(run_starts, append=len(text_indices))),
    )


def _find_run_starts(*keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.any([np.diff(key, prepend=-1) != 0 for key in keys], axis=0)
    )


def _get_script_id(character: str) -> int:
    """Return the script id of a letter or combining mark, or 0 for any other character."""
    if unicodedata.category(character)[0] not in "LM":
        return 0
    for script_id, ranges in enumerate(_SCRIPT_RANGES.values(), start=1):
        if any(low <= ord(character) <= high for low, high in ranges):
            return script_id
    return _NUM_SCRIPTS - 1


def _get_word_scripts(words: TokenizedTexts) -> np.ndarray:
    return map_code_points(words.letters[words.offsets[:-1]], _get_script_id, np.uint8)


def _hash_ngrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets at each position of each distinct word, and the word offsets.

    Words are padded with one blank on each side. N-grams extending past the padding go to bucket 0.
    """
    word_lengths = np.diff(words.offsets)
    bounds = sizes_to_offsets(word_lengths + 2)
    padded = np.zeros(bounds[-1] + _MAX_NGRAM_LENGTH, np.uint64)
    padded[concat_ranges(bounds[:-1] + 1, word_lengths)] = words.letters
    remaining_chars = np.repeat(bounds[1:], word_lengths + 2) - np.arange(bounds[-1])

    buckets = np.empty((_MAX_NGRAM_LENGTH, bounds[-1]), np.intp)
    hashes = np.full(bounds[-1], GOLDEN_GAMMA)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + padded[offset : offset + bounds[-1]]) * GOLDEN_GAMMA
        buckets[offset] = (hashes >> (64 - _HASH_BITS)) * (remaining_chars > offset)
    return buckets, bounds[:-1]


def _count_features(words: TokenizedTexts) -> np.ndarray:
    """Return the n-gram count per bucket, followed by the word count per script."""
    word_counts = np.bincount(words.codes)
    buckets, _ = _hash_ngrams(words)
    position_weights = np.repeat(word_counts.astype(float), np.diff(words.offsets) + 2)
    counts = np.bincount(
        buckets.ravel(),
        np.tile(position_weights, _MAX_NGRAM_LENGTH),
        _NUM_BUCKETS + _NUM_SCRIPTS,
    )
    counts[0] = 0
    counts[_NUM_BUCKETS:] = np.bincount(
        _get_word_scripts(words), word_counts, _NUM_SCRIPTS
    )
    return counts.astype(float, copy=False)
