"""Toxicity scoring by k-nearest labelled examples, which are also returned as evidence.

Texts are compared by the exact cosine similarity of TF-IDF vectors over all words and stems. Abuse
is often a few words in a long text, so plain TF-IDF would only match on topic. The labels therefore
reweight the terms: up for indicators of toxicity, down for terms shown to be neutral. Neighbours
cast similarity-weighted votes, and Platt scaling fitted on leave-one-out votes converts the result
to a probability. Cosine similarity does not reflect the number of indicator terms, so that count is
an additional calibration feature.

Examples are split into shards of bounded size, so a worker's index does not grow with the number of
examples. A text is tokenized only for the first shard. Later shards reuse its packed term counts
and its nearest neighbours so far, which let each search prune candidates that cannot outrank them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import (
    Texts,
    annotate,
    sizes_to_offsets,
    concat_ranges,
    aggregate_partitions,
)
from playmart.llm.block_max import BlockMaxIndex, Vector
from playmart.llm.corpus import (
    bounded_sample,
    held_out,
    read_corpus_table,
    read_documents,
)
from playmart.llm.logistic import minimise
from playmart.llm.near_duplicates import BottomKIndex
from playmart.llm.similar_sets import group_similar
from playmart.llm.term_counts import (
    PackedVectors,
    sublinear_tf,
    pack_term_counts,
    unpack_term_counts,
)
from playmart.llm.words import HashIndex, count_values, hash_words, fast_argsort
from playmart.operators.skew import salted_join
from playmart.session import materialize, materialize_steps, temporary_scratch

# A term indicates toxicity if it multiplies the odds by this ratio. The midpoint is the
# log-likelihood ratio at which its indicator probability is 0.5.
_MIN_ODDS_RATIO = 5
_EVIDENCE_MIDPOINT = 8
# One high-confidence indicator term outweighs all other terms in a long text.
_INDICATOR_TERM_WEIGHT = 1000
# Minimum Jaccard similarity of shingles for texts to count as near-duplicates.
_NEAR_DUPLICATE_THRESHOLD = 0.7
_NEAR_DUPLICATE_SHINGLE_WORDS = 3
_STEM_LENGTH = 5
# A neighbour's vote decays by a factor of e over this cosine distance.
_REACH = 0.25
# Weight of the prior (the toxicity rate among texts without indicator terms) in every vote.
_PRIOR_VOTE = 0.5
# Each example counts as at least this many postings, which also bounds the examples per shard.
_MIN_POSTINGS = 100
_BATCHES_PER_AGGREGATION = 16
_TERMS_PER_BLOCK = 1024
_POSTINGS_AT_ONCE = 2**17

_COUNTS_SCHEMA = "packed binary, size long, norm double"
_INDICATOR_SCORE_SCHEMA = "score struct<share:double, amount:double>"
_EVIDENCE_SCHEMA = "array<struct<doc_id:long, cosine:double, toxic:int>>"


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the examples' terms, with term ids (``numbers``) ranked from common to rare.

    Each term id has a weight and, in ``telling``, the index of its indicator probability in
    ``chances``. The last id, weight and index apply to out-of-vocabulary terms.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray
    telling: np.ndarray
    chances: np.ndarray

    def read(self, texts: Texts, packed: bool = False) -> tuple[list[Vector], list]:
        """Return vectors and columns: ``_INDICATOR_SCORE_SCHEMA``, plus ``_COUNTS_SCHEMA`` if ``packed``.

        The first column holds the indicator terms' share of each text's vector, and their count.
        """
        text_ids, terms, counts = self.count(texts)
        weights, norms, *indicator_stats = self.weigh(
            len(texts), text_ids, terms, counts
        )
        known = terms >= 0
        text_ids, terms = text_ids[known], terms[known]
        sizes = np.diff(np.searchsorted(text_ids, np.arange(len(texts) + 1)))
        columns = [pa.StructArray.from_arrays(indicator_stats, ["share", "amount"])]
        if packed:
            columns += [
                pack_term_counts(len(texts), text_ids, terms, counts[known]),
                sizes,
                norms,
            ]
        return _vectors(sizes, terms, weights[known]), columns

    def restore(
        self, packed: list[bytes], sizes: np.ndarray, norms: np.ndarray
    ) -> list[Vector]:
        """Rebuild the vectors returned by ``read`` from their packed term counts."""
        terms, counts = unpack_term_counts(packed, sizes)
        weights = sublinear_tf(counts) * self.weights.take(terms) / norms.repeat(sizes)
        return _vectors(sizes, terms, weights)

    def count(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (text, term, count) arrays. Unknown terms are -1 and last in each text."""
        sizes, hashes = _tokenize_terms(texts)
        term_ids = self.numbers.take(self._directory.places(hashes))
        (unknown,) = (term_ids < 0).nonzero()
        term_ids[unknown] = (
            len(self.hashes) + np.unique(hashes[unknown], return_inverse=True)[1]
        )
        text_ids, terms, counts = _count_term_frequencies(sizes, term_ids)
        terms[terms >= len(self.hashes)] = -1
        return text_ids, terms, counts

    @cached_property
    def _directory(self) -> HashIndex:
        return HashIndex(self.hashes)

    def weigh(
        self, size: int, text_ids: np.ndarray, terms: np.ndarray, counts: np.ndarray
    ) -> tuple:
        """Return L2-normalised weights, and each text's norm, indicator share and indicator count."""
        weights = sublinear_tf(counts) * self.weights.take(terms)
        norms = np.sqrt(np.bincount(text_ids, weights**2, size))
        weights /= norms[text_ids]
        prob_indices = self.telling.take(terms)
        (indicators,) = (prob_indices >= np.count_nonzero(self.chances == 0)).nonzero()
        text_ids = text_ids[indicators]
        probs = self.chances[prob_indices[indicators]]
        shares = np.bincount(text_ids, weights[indicators] ** 2 * probs, size)
        return (
            weights,
            norms,
            shares,
            np.bincount(text_ids, counts[indicators] * probs, size),
        )


@dataclass
class ExampleShard:
    """A shard of labelled examples, stored as packed term counts.

    The ``index`` is several times larger than the counts, and a broadcast is stored on every
    machine, so each worker builds the index from its own copy of the counts.
    """

    packed: list[bytes]
    sizes: np.ndarray
    norms: np.ndarray
    doc_ids: np.ndarray
    labels: np.ndarray
    index: BlockMaxIndex | None = None

    def evidence(
        self,
        queries: list[Vector],
        vocabulary: Vocabulary,
        k: int,
        previous: pa.Array | None = None,
        wins_ties: bool = False,
    ) -> pa.Array:
        """Return the ids, cosine similarities and labels of each query's ``k`` nearest examples.

        Candidates are this shard's examples and the results of ``previous`` searches.
        """
        if self.index is None:
            vectors = PackedVectors(
                self.packed, self.sizes, self.norms, vocabulary.weights
            )
            self.index = BlockMaxIndex(vectors, len(vocabulary.hashes))
        previous_cosines = np.zeros((len(queries), k))
        if previous is not None:
            filled = np.arange(k) < previous.value_lengths().to_numpy()[:, None]
            previous_cosines[filled] = previous.flatten().field("cosine").to_numpy()
        indices, cosines = zip(*self.index.nearest_each(queries, k, previous_cosines))
        query_ids = np.arange(len(queries)).repeat(list(map(len, indices)))
        indices = np.concatenate(indices)
        fields = [self.doc_ids[indices], np.concatenate(cosines), self.labels[indices]]
        if previous is not None:
            hits = [query_ids, *fields]
            previous_hits = [filled.nonzero()[0], *previous.flatten().flatten()]
            column_pairs = (
                zip(hits, previous_hits) if wins_ties else zip(previous_hits, hits)
            )
            query_ids, *fields = map(np.concatenate, column_pairs)
        sizes = np.bincount(query_ids, minlength=len(queries))
        top_k_sizes = np.minimum(sizes, k)
        top_k = np.lexsort([-fields[1], query_ids])[
            concat_ranges(sizes_to_offsets(sizes)[:-1], top_k_sizes)
        ]
        fields = [field[top_k] for field in fields]
        examples = pa.StructArray.from_arrays(fields, ["doc_id", "cosine", "toxic"])
        return pa.ListArray.from_arrays(sizes_to_offsets(top_k_sizes), examples)


@dataclass(frozen=True)
class ShardedExamples:
    """All labelled examples. Each shard is broadcast separately, so that a task loads only one."""

    shards: tuple[Broadcast[ExampleShard], ...]
    base_rate: float

    @property
    def value(self) -> list[ExampleShard]:
        """The values of all shard broadcasts. Accessing this loads them into the current process."""
        return [shard.value for shard in self.shards]

    def vote(self, evidence: str) -> Column:
        """Return the neighbours' weighted log-odds of toxicity. Distant ones have negligible weight."""

        def sum_votes(label: int, prior: float) -> Column:
            def add_vote(acc: Column, example: Column) -> Column:
                weight = (
                    example.cosine
                    * example.cosine
                    * F.exp((example.cosine - 1) / _REACH)
                )
                return F.when(example.toxic == label, acc + weight).otherwise(acc)

            return F.aggregate(evidence, F.lit(_PRIOR_VOTE * prior), add_vote)

        return F.log(sum_votes(1, self.base_rate) / sum_votes(0, 1 - self.base_rate))


@dataclass(frozen=True)
class ToxicityModel:
    """The vocabulary, the labelled examples, and the Platt scaling coefficients.

    ``searched`` caches the calibration search results for the example texts, keyed by ``_digest``.
    """

    vocabulary: Broadcast[Vocabulary]
    voters: ShardedExamples
    neighbours: int
    searched: DataFrame
    scaling: tuple[float, ...]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    max_examples: int = 200_000,
    shard_postings: int = 24_000_000,
) -> ToxicityModel:
    """Fit the model on at most ``max_examples`` rows of ``labels`` where ``toxic`` is 0 or 1.

    The examples determine the term weights and the index. Document frequencies come from all
    ``documents``. Examples are deduplicated by text and label.

    A worker holds up to about ``shard_postings`` (example, term) pairs, at roughly five bytes each.
    Shard size does not affect scores, but each shard costs one pass over the texts' term counts.
    """
    valid_labels = labels.select("doc_id", "toxic").where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sample = bounded_sample(valid_labels, max_examples, F.xxhash64("doc_id", "toxic"))
    sample = F.broadcast(
        materialize(sample.selectExpr("doc_id", "int(toxic) AS toxic"), "labels")
    )
    texts = documents.select("doc_id", "text")
    spark = documents.sparkSession
    vocabulary = sharded_examples = None

    # Each step frees its intermediate data: first the example texts, then their term counts.
    def count_terms() -> DataFrame:
        nonlocal vocabulary
        examples = _prepare_examples(texts.join(sample, "doc_id"))
        vocabulary = spark.sparkContext.broadcast(_build_vocabulary(texts, examples))
        return _with_term_counts(examples.drop("represents"), vocabulary)

    def find_neighbours() -> DataFrame:
        nonlocal sharded_examples
        counted = materialize_steps(spark, count_terms, "counts")
        sharded_examples = _shard_examples(counted, shard_postings)
        queries = counted.withColumn("evidence", F.array().cast(_EVIDENCE_SCHEMA))
        # Search in reverse so that workers still hold the first shard's index when scoring starts.
        shards = reversed(sharded_examples.shards)
        passes = [
            _merge_shard_neighbours(vocabulary, shard, neighbours + 1, wins_ties=True)
            for shard in shards
        ]
        return _run_search_passes(spark, lambda: queries, passes)

    results = materialize_steps(spark, find_neighbours, "neighbours")
    cached_results = results.selectExpr(
        "_digest", "score", f"slice(evidence, 1, {neighbours}) AS evidence"
    )
    scaling = _fit_platt_scaling(results, sharded_examples, neighbours)
    return ToxicityModel(
        vocabulary, sharded_examples, neighbours, cached_results, scaling
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and the neighbours as ``evidence``.

    A text that is null, empty, or shares no word or stem with any example has no evidence. Its
    score is the toxicity rate among examples without indicator terms, or 0.1 without any labels.
    """
    rows = _with_digest(documents.drop("score", "evidence"))
    cached_digests = F.broadcast(model.searched.select("_digest"))
    uncached = rows.select("_digest", "text").join(cached_digests, "_digest", "anti")
    results = materialize_steps(
        rows.sparkSession, lambda: _find_nearest_examples(uncached, model), "neighbours"
    )
    results = results.unionByName(model.searched).dropDuplicates(["_digest"])
    with_evidence = salted_join(rows, results, "_digest", "left").drop("_digest")

    features = _calibration_features(model.voters)
    logit = sum(feature * float(coef) for feature, coef in zip(features, model.scaling))
    score = F.when(F.size("evidence") > 0, 1 / (1 + F.exp(-logit)))
    scored = with_evidence.withColumn("score", score.otherwise(model.voters.base_rate))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model fitted on the labels outside the held-out set."""
    documents = read_documents(spark, data_dir).withColumn("held_out", held_out())
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(documents, fit_toxicity_model(documents, labels))
    return scored.select("doc_id", "held_out", "score", "predicted", "evidence")


def _prepare_examples(labelled: DataFrame) -> DataFrame:
    """Deduplicate by text and label. Set ``represents`` once per near-duplicate group and label.

    Only those rows are counted. Otherwise every rare word in a much-duplicated text would look toxic.
    """
    spark = labelled.sparkSession
    key = F.struct(F.xxhash64("text").alias("text_hash"), "toxic")
    rows = _with_digest(labelled).withColumns(
        {"key": key, "row": F.monotonically_increasing_id()}
    )
    rows = materialize(rows, "examples")
    # Deduplicate by digest to avoid shuffling the texts.
    first_rows = rows.groupBy("key", "_digest").agg(
        F.expr("min(struct(doc_id, row)).row AS row")
    )
    first_rows = F.broadcast(materialize(first_rows.select("row"), "earliest"))
    examples = rows.join(first_rows, "row", "semi").drop("row")

    def select_representatives() -> DataFrame:
        texts = examples.select("key", "text")
        index = BottomKIndex(_NEAR_DUPLICATE_THRESHOLD)
        groups = group_similar(
            texts,
            index,
            _NEAR_DUPLICATE_SHINGLE_WORDS,
            _NEAR_DUPLICATE_THRESHOLD,
            few=True,
        )
        min_keys = groups.groupBy("first", "key.toxic").agg(F.min("key").alias("key"))
        return min_keys.select("key", F.lit(1).alias("represents"))

    representatives = materialize_steps(
        spark, select_representatives, "representatives"
    )
    return examples.join(F.broadcast(representatives), "key", "left")


def _count_labels_by_term(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` near-duplicate groups that contain each example ``term``."""

    def count_batch(texts: Texts, labels: Texts, represents: Texts) -> tuple:
        sizes, hashes = _tokenize_terms(texts)
        encoded = pa.array(hashes).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        text_ids, terms, _ = _count_term_frequencies(sizes, encoded.indices.to_numpy())
        is_toxic = np.array(labels) == "1"
        is_representative = np.array(represents) == "1"
        label_masks = (is_representative & is_toxic)[text_ids], (
            is_representative & ~is_toxic
        )[text_ids]
        return hashes, *(
            np.bincount(terms[mask], minlength=len(hashes)) for mask in label_masks
        )

    def count_partition(batches: Iterator[list[Texts]]) -> Iterator[tuple]:
        while partials := [
            count_batch(*batch) for batch in islice(batches, _BATCHES_PER_AGGREGATION)
        ]:
            columns = np.concatenate(partials, axis=1)
            hashes, *label_counts = columns.take(fast_argsort(columns[0]), axis=1)
            starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
            yield hashes[starts], *(
                np.add.reduceat(counts, starts) for counts in label_counts
            )

    schema = "term long, toxic long, clean long"
    partial_counts = aggregate_partitions(
        examples, schema, count_partition, "text", "toxic", "represents"
    )
    return (
        partial_counts.groupBy("term")
        .sum("toxic", "clean")
        .toDF(*partial_counts.columns)
    )


def _build_vocabulary(texts: DataFrame, examples: DataFrame) -> Vocabulary:
    """Build a vocabulary of all terms in the examples, each with a positive weight."""
    counts = _collect_and_free_shuffle(_count_labels_by_term(examples)).sort_by("term")
    hashes, toxic, clean = (column.to_numpy() for column in counts.columns)
    toxic = np.append(toxic, 0)
    clean = np.append(clean, 0)
    frequencies = np.append(_compute_document_frequencies(texts, hashes), 0)
    idf = np.log((1 + texts.count()) / (1 + frequencies)) + 1
    indicator_probs = _estimate_indicator_probabilities(toxic, clean)
    # The more examples contain a term, the smaller any undetected association with toxicity can be.
    uncertainty = 1 / np.sqrt(1 + toxic + clean)
    weights = idf * (uncertainty + _INDICATOR_TERM_WEIGHT * indicator_probs**2)
    order = np.argsort(-(toxic + clean), kind="stable")
    term_ids = np.full(len(idf), -1, np.int32)
    term_ids[order[:-1]] = np.arange(len(hashes))
    distinct_probs, prob_indices = np.unique(
        indicator_probs[order], return_inverse=True
    )
    prob_indices = prob_indices.astype(np.min_scalar_type(len(distinct_probs)))
    return Vocabulary(hashes, term_ids, weights[order], prob_indices, distinct_probs)


def _collect_and_free_shuffle(totals: DataFrame) -> pa.Table:
    """Collect an aggregation as an Arrow table and free its shuffle files immediately."""
    with temporary_scratch(totals.sparkSession):
        return materialize_steps(
            totals.sparkSession, lambda: totals, "totals"
        ).toArrow()


def _estimate_indicator_probabilities(
    toxic: np.ndarray, clean: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each term is truly far more frequent in toxic texts."""
    total_toxic = float(toxic.sum())
    total_clean = float(clean.sum())
    probs = np.zeros(len(toxic))
    is_candidate = toxic * total_clean > clean * (_MIN_ODDS_RATIO * total_toxic)
    toxic = toxic[is_candidate]
    clean = clean[is_candidate]
    scale = (total_toxic + total_clean) / (toxic + clean)
    log_likelihood_ratio = toxic * np.log(toxic * scale / total_toxic)
    log_likelihood_ratio += clean * np.log(np.maximum(clean, 1) * scale / total_clean)
    probs[is_candidate] = _sigmoid(log_likelihood_ratio - _EVIDENCE_MIDPOINT)
    return probs


def _compute_document_frequencies(
    texts: DataFrame, vocab_hashes: np.ndarray
) -> np.ndarray:
    """Count texts per term. Each task sees much of the vocabulary, so counts are shuffled in blocks."""
    vocab_size = len(vocab_hashes)

    def count_partition(batches: Iterator[list[Texts]]) -> Iterator[tuple]:
        index = HashIndex(vocab_hashes)
        totals = np.zeros(vocab_size + 1, np.int64)
        for (batch,) in batches:
            sizes, hashes = _tokenize_terms(batch)
            _, terms, _ = _count_term_frequencies(
                sizes, (index.places(hashes) + 1).astype(np.int32)
            )
            np.add.at(totals, terms, 1)
        terms = np.flatnonzero(totals[1:])
        blocks, sizes = count_values(terms // _TERMS_PER_BLOCK)
        columns = terms, totals[1:].take(terms)
        yield blocks, *(
            pa.ListArray.from_arrays(sizes_to_offsets(sizes), column)
            for column in columns
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                *(batch[name].flatten().to_numpy() for name in ("terms", "texts")),
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partials = aggregate_partitions(
        texts,
        "block long, terms array<int>, texts array<long>",
        count_partition,
        "text",
    )
    merged = partials.repartition("block").mapInArrow(
        merge_counts, "term long, texts long"
    )
    terms, totals = _collect_and_free_shuffle(merged).columns
    return np.bincount(terms.to_numpy(), totals.to_numpy(), vocab_size)


def _with_digest(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "_digest", F.expr("unhex(left(sha2(nvl(string(text), ''), 256), 32))")
    )


def _with_term_counts(rows: DataFrame, vocabulary: Broadcast[Vocabulary]) -> DataFrame:
    """Replace ``text`` with its indicator term statistics and packed term counts."""

    def featurize(texts: Texts) -> list:
        return vocabulary.value.read(texts, packed=True)[1]

    return annotate(
        rows, f"{_INDICATOR_SCORE_SCHEMA}, {_COUNTS_SCHEMA}", featurize, "text"
    ).drop("text")


def _shard_examples(counted: DataFrame, shard_postings: int) -> ShardedExamples:
    """Partition the examples into shards by equal-width text hash ranges, sorted by key."""
    postings, baseline_count, baseline_toxic = counted.selectExpr(
        f"nvl(sum(greatest(size, {_MIN_POSTINGS})), 1)",
        "count_if(score.share < 0.5)",
        "count_if(score.share < 0.5 AND toxic = 1)",
    ).first()
    num_shards = math.ceil(postings / shard_postings)
    hash_fraction = F.col("key.text_hash") / 2.0**64 + 0.5
    shard_id = F.least(F.floor(hash_fraction * num_shards), F.lit(num_shards - 1))
    parts = (counted.where(shard_id == i) for i in range(num_shards))
    shards = tuple(
        counted.sparkSession.sparkContext.broadcast(_build_shard(part))
        for part in parts
    )
    return ShardedExamples(
        shards, base_rate=(baseline_toxic + 0.1) / (baseline_count + 1)
    )


def _build_shard(counted: DataFrame) -> ExampleShard:
    table = counted.select("key.*", "size", "norm", "doc_id").toArrow()
    table = table.sort_by([("text_hash", "ascending"), ("toxic", "ascending")])
    rows = counted.select("key.*", "packed").toLocalIterator()
    packed = [data for *_, data in sorted((*key, bytes(data)) for *key, data in rows)]
    return ExampleShard(
        packed,
        *(table[name].to_numpy() for name in ("size", "norm", "doc_id", "toxic")),
    )


def _find_nearest_examples(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with its nearest examples (``evidence``) and indicator statistics (``score``).

    Ties are broken in favour of earlier shards.
    """
    vocabulary, k, (first_shard, *other_shards) = (
        model.vocabulary,
        model.neighbours,
        model.voters.shards,
    )
    packed = bool(other_shards)

    def search_first_shard(texts: Texts) -> tuple:
        queries, columns = vocabulary.value.read(texts, packed)
        return first_shard.value.evidence(queries, vocabulary.value, k), *columns

    schema = f"evidence {_EVIDENCE_SCHEMA}, {_INDICATOR_SCORE_SCHEMA}" + (
        f", {_COUNTS_SCHEMA}" if packed else ""
    )
    results = annotate(rows, schema, search_first_shard, "text").drop("text")
    if not other_shards:
        return results
    passes = [
        _merge_shard_neighbours(vocabulary, shard, k, wins_ties=False)
        for shard in other_shards
    ]
    return _run_search_passes(
        rows.sparkSession, lambda: materialize(results, "counts"), passes
    )


def _run_search_passes(
    spark: SparkSession, counted: Callable[[], DataFrame], passes: list[Column]
) -> DataFrame:
    """Apply all ``passes`` to the evidence of the rows ``counted`` materializes, then drop the counts.

    No shuffle is needed. Each pass reads the previous pass's table, which is then freed.
    """

    def get_pass_input(pass_index: int) -> DataFrame:
        if pass_index == 0:
            return counted()
        return materialize_steps(spark, lambda: apply_pass(pass_index - 1), "counts")

    def apply_pass(pass_index: int) -> DataFrame:
        return get_pass_input(pass_index).withColumn("evidence", passes[pass_index])

    return apply_pass(len(passes) - 1).drop("packed", "size", "norm")


def _merge_shard_neighbours(
    vocabulary: Broadcast[Vocabulary],
    shard: Broadcast[ExampleShard],
    k: int,
    wins_ties: bool,
) -> Column:
    """Return each row's ``k`` nearest examples among its current ``evidence`` and the shard."""

    def search_shard(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            postings = np.cumsum(
                np.maximum(batch.field("size").to_numpy(), _MIN_POSTINGS)
            )
            starts = np.flatnonzero(np.diff(postings // _POSTINGS_AT_ONCE, prepend=-1))
            for start, end in pairwise([*starts, len(batch)]):
                packed, sizes, norms, previous = batch[start:end].flatten()
                counts = packed.to_pylist(), sizes.to_numpy(), norms.to_numpy()
                queries = vocabulary.value.restore(*counts)
                yield shard.value.evidence(
                    queries, vocabulary.value, k, previous, wins_ties
                )

    return F.arrow_udf(search_shard, _EVIDENCE_SCHEMA)(
        F.struct("packed", "size", "norm", "evidence")
    )


def _vectors(sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> list[Vector]:
    return [
        (terms[a:b], weights[a:b])
        for a, b in pairwise(sizes_to_offsets(sizes).tolist())
    ]


def _tokenize_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count, and all word hashes followed by all stem hashes."""
    sizes, words, stems = hash_words(texts, str.isalnum, _STEM_LENGTH)
    return sizes, np.concatenate([words, ~stems])


def _count_term_frequencies(
    sizes: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (text, term, count) arrays from ``_tokenize_terms`` output with hashes mapped to ids."""
    bits = int(terms.max(initial=0)).bit_length()
    key_dtype = np.int32 if len(sizes) << bits < 2**31 else np.int64
    text_keys = (np.arange(len(sizes), dtype=key_dtype) << bits).repeat(sizes)
    pairs, counts = count_values(text_keys | terms.reshape(2, len(text_keys)))
    return (
        (pairs >> bits).astype(np.intp),
        (pairs & 2**bits - 1).astype(np.intp),
        counts,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibration_features(examples: ShardedExamples) -> list[Column]:
    """Build the Platt features. The indicator count is weighted by how much it drove the search."""
    share = F.col("score.share")
    indicator_count = F.greatest("score.amount", F.lit(1.0))
    return [examples.vote("evidence"), share * F.log2(indicator_count), share]


def _fit_platt_scaling(
    results: DataFrame, examples: ShardedExamples, neighbours: int
) -> tuple:
    """Fit the Platt scaling coefficients on the examples' leave-one-out votes."""
    other_neighbours = F.filter(
        "evidence", lambda example: example.doc_id != F.col("doc_id")
    )
    results = results.withColumn("evidence", F.slice(other_neighbours, 1, neighbours))
    votes = results.select(*_calibration_features(examples), "toxic").toDF(
        "vote", "amount", "share", "toxic"
    )
    table = votes.toArrow().to_pandas()
    table = table.sort_values(list(table.columns)).to_numpy(float)
    features, labels = table[:, :-1], table[:, -1]
    initial_coefs = np.array([1.0, 0.0, 0.0])

    def loss(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefs
        delta = coefs - initial_coefs
        value = (np.logaddexp(0, logits) - labels * logits).sum() + delta @ delta / 2
        return value, (_sigmoid(logits) - labels) @ features + delta

    return tuple(minimise(loss, initial_coefs))
