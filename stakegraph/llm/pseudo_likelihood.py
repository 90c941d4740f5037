"""Scores documents by masked pseudo-likelihood: how well each word is predicted by its context.

A word is an unnormalized run of anything but ASCII whitespace, identified by its 64-bit hash. Its probability is

    P(word | context) = P(class of word | context) * P(word | class of word)

where the classes are bins of the frequency ranking. A window network gives the first factor and the
corpus counts give the second. Both are learned from every word of every document.

Every word has an exact count, in a table that grows with the corpus. The frequent head of that table is
broadcast and the long tail is joined. A word's class, input id and probability are the same either way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.llm.corpus import (
    KEY,
    PORTION_BYTES,
    join_by_document_key,
    document_key,
    text_bytes,
    chunk_text_batches,
)
from stakegraph.llm.texts import Spans, Texts, to_list_array, chunk_slices, segment_sums
from stakegraph.llm.window_network import Adam, WindowNetwork
from stakegraph.plans.joins import get_shuffle_partitions
from stakegraph.plans.shipping import ship_package
from stakegraph.plans.sized import Sized, save

BATCH_TOKENS = 2048
# Number of chunks that a task pre-aggregates before emitting partial word counts.
CHUNKS_PER_COUNT = 16
# Added to every count, so that unseen words have a nonzero probability.
SMOOTHING = 0.01
# The prior of an empty class, which keeps the network's weights finite.
EMPTY_CLASS_PRIOR = 1e-12
# Input id for the positions beyond either end of a document.
PADDING = 0
NOT_IN_HEAD = -1
# Memory overhead of an encoded document, excluding its tokens.
DOCUMENT_BYTES = 64
# Scale factor for summing the weights of the model replicas in fixed-point arithmetic.
FIXED_POINT_SCALE = 2.0**28


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Each epoch processes all documents in ``syncs`` disjoint shards. A shard is split into groups of about
    ``group_tokens`` tokens, each group trains its own replica of the network, and the replicas are then averaged,
    weighted by token count. A seeded hash of each document determines its shard, its group and its order within
    the group, and the replicas are summed as integers, so the model does not depend on the file layout, the
    partitioning or the cluster.

    At most ``head_words`` words are broadcast in addition to those with a dedicated input id; the rest are joined.
    """

    network: WindowNetwork = WindowNetwork()
    head_words: int = 1 << 20
    epochs: int = 1
    syncs: int = 3
    group_tokens: int = 1 << 19
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """The network input id, the class and a word's within-class log-probability, for each entry.

    An entry represents either one word, or several that have the same count and no dedicated input id.
    """

    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_log_priors: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, network: WindowNetwork, sizes: np.ndarray | int = 1
    ) -> Lexicon:
        """Bin the frequency ranking into classes of similar probability mass. Rare words use their class's input id.

        Each entry represents ``sizes`` words, each of which occurs ``counts`` times.
        """
        ranking = np.argsort(-counts, kind="stable")[: max(np.count_nonzero(counts), 1)]
        masses = (counts + SMOOTHING) * sizes
        cum_mass = np.cumsum(masses[ranking])
        ends = [0]
        for n_remaining in range(network.classes, 1, -1):
            assigned_mass = cum_mass[ends[-1] - 1] if ends[-1] else 0
            end = max(
                np.searchsorted(
                    cum_mass,
                    assigned_mass + (cum_mass[-1] - assigned_mass) / n_remaining,
                ),
                ends[-1] + 1,
            )
            ends.append(min(end, len(ranking)))
        class_by_rank = np.repeat(
            np.arange(network.classes), np.diff(ends, append=len(ranking))
        )
        # Unseen words share the rarest words' class. Training would drive a separate class's probability to zero.
        classes = np.full(len(counts), class_by_rank[-1], np.int16)
        classes[ranking] = class_by_rank
        input_ids = classes.astype(np.min_scalar_type(network.inputs)) + PADDING + 1
        dedicated_ids = _word_input_ids(network)[: len(ranking)]
        input_ids[ranking[: len(dedicated_ids)]] = dedicated_ids
        class_masses = np.bincount(classes, masses, network.classes)
        word_log_probs = np.log((counts + SMOOTHING) / class_masses[classes]).astype(
            np.float32
        )
        return cls(
            input_ids,
            classes,
            word_log_probs,
            np.log(np.maximum(class_masses / masses.sum(), EMPTY_CLASS_PRIOR)),
        )

    def classes_of(self, input_ids: np.ndarray) -> np.ndarray:
        class_by_input = np.zeros(int(self.inputs.max()) + 1, self.classes.dtype)
        class_by_input[self.inputs] = self.classes
        return class_by_input[input_ids]


@dataclass(frozen=True)
class _VocabularyHead:
    """The broadcast part of the vocabulary: the lexicon, and the entries of the frequent ``words``, which are sorted.

    The lexicon ends with one entry for each value in ``counts``, which is ascending and starts at 0.
    """

    lexicon: Lexicon
    words: np.ndarray
    entries: np.ndarray
    counts: np.ndarray

    def entries_of_words(self, words: np.ndarray) -> np.ndarray:
        distinct_words, inverse = np.unique(words, return_inverse=True)
        indices = np.searchsorted(self.words, distinct_words)
        found = indices < len(self.words)
        found[found] = self.words[indices[found]] == distinct_words[found]
        entries = np.full(len(distinct_words), NOT_IN_HEAD)
        entries[found] = self.entries[indices[found]]
        return entries[inverse]

    def entries_of_counts(self, counts: np.ndarray) -> np.ndarray:
        return (
            len(self.lexicon.inputs)
            - len(self.counts)
            + np.searchsorted(self.counts, counts)
        )

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Encode the head words, and list the tail words with their positions in the document."""
        words, spans = _hash_words(Texts.of(batch["text"]))
        entries = self.entries_of_words(words)
        in_head = entries != NOT_IN_HEAD
        input_ids = self.lexicon.inputs[entries] * in_head
        tail_indices = np.flatnonzero(~in_head)
        positions = (tail_indices - spans.offsets[spans.owners[tail_indices]]).astype(
            np.int32
        )
        tail = pa.StructArray.from_arrays(
            [positions, words[tail_indices]], ["place", "word"]
        )
        columns = {
            "inputs": Texts(
                input_ids.view(np.uint8), spans.offsets * input_ids.itemsize
            ).to_arrow(),
            "log_share": segment_sums(
                self.lexicon.log_shares[entries].astype(np.float64) * in_head,
                spans.offsets,
            ),
            "tail": to_list_array(tail, np.searchsorted(tail_indices, spans.offsets)),
        }
        return pa.record_batch({name: batch[name] for name in KEY} | columns)


@dataclass(frozen=True)
class Vocabulary:
    """A corpus vocabulary: the broadcast head, the tail's ``word`` and ``count`` rows, and the total token count."""

    head: Broadcast[_VocabularyHead]
    tail: DataFrame
    tokens: int

    @classmethod
    def of(
        cls, documents: DataFrame, network: WindowNetwork, head_words: int
    ) -> Vocabulary:
        ship_package(documents.sparkSession)
        word_counts_df = save(_count_words(documents)).df
        # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct counts.
        histogram = (
            word_counts_df.groupBy("count").agg(F.count("*").alias("words")).collect()
        )
        counts, sizes = np.array(sorted([(0, 1), *histogram]), np.int64).T
        cum_sizes = np.cumsum(sizes[::-1])[::-1]
        max_tail_count = int(counts[cum_sizes > head_words].max(initial=0))
        frequent = word_counts_df.where(F.col("count") > max_tail_count).toArrow()

        # Filter before the top-k, or else every partition would send its own k words.
        n_top = len(_word_input_ids(network))
        min_top_count = int(counts[cum_sizes >= n_top].max(initial=0))
        top_rows = (
            word_counts_df.where(F.col("count") >= min_top_count)
            .orderBy(F.desc("count"), "word")
            .take(n_top)
        )
        top_words, top_counts = np.array(top_rows, np.int64).reshape(-1, 2).T
        np.subtract.at(sizes, np.searchsorted(counts, top_counts), 1)
        counts = counts[sizes > 0]
        sizes = sizes[sizes > 0]
        lexicon = Lexicon.from_counts(
            np.append(top_counts, counts),
            network,
            np.append(np.ones(len(top_rows)), sizes),
        )

        entries = np.append(
            np.arange(len(top_rows)),
            len(top_rows) + np.searchsorted(counts, frequent["count"].to_numpy()),
        )
        words, first_indices = np.unique(
            np.append(top_words, frequent["word"].to_numpy()), return_index=True
        )
        head = _VocabularyHead(
            lexicon, words, entries[first_indices].astype(np.int32), counts
        )
        tail_df = word_counts_df.where(F.col("count") <= max_tail_count)
        n_tokens = sum(count * size for count, size in histogram)
        return cls(
            documents.sparkSession.sparkContext.broadcast(head), tail_df, n_tokens
        )

    def encode(self, documents: DataFrame) -> Sized:
        """Materialize each document's key and network inputs, without shuffling any text.

        ``inputs`` has one input id per token and ``log_share`` is the sum of the tokens' within-class
        log-probabilities. Both exclude the words in ``tail``, which holds the ``place`` and ``count`` of each.
        """
        head = self.head

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(head.value.encode, chunk_text_batches(batches))

        schema = "id bigint, digest bigint, inputs binary, log_share double, tail array<struct<place:int,word:bigint>>"
        texts_df = documents.select(*document_key(), text_bytes().alias("text"))
        head_encoded = save(
            texts_df.mapInArrow(encode_batches, schema).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        tail_counts_df = (
            head_encoded.df.select("row", F.inline("tail"))
            .join(self.tail.hint("shuffle_hash"), "word", "left")
            .select("row", "place", F.coalesce("count", F.lit(0)).alias("count"))
            # The join spreads a document's words across partitions, so map-side aggregation would save nothing.
            .repartition("row")
            .groupBy("row")
            .agg(F.collect_list(F.struct("place", "count")).alias("tail"))
        )
        encoded = save(
            head_encoded.df.drop("tail").join(tail_counts_df, "row", "left").drop("row")
        )
        head_encoded.discard()
        return encoded


@dataclass(frozen=True)
class MaskedLanguageModel:
    network: WindowNetwork
    vocabulary: Vocabulary
    weights: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, training: TrainingConfig = TrainingConfig()
    ) -> MaskedLanguageModel:
        """Count words and train on all documents, including duplicate rows. Unseen words count as one unknown word.

        The counts remain in the session's shared folder. The weights depend only on the rows and ``training``.
        """
        model, encoded = cls._fit(documents, training)
        encoded.discard()
        return model

    @classmethod
    def fit_and_score(
        cls, documents: DataFrame, training: TrainingConfig = TrainingConfig()
    ) -> DataFrame:
        """Return the same result as ``fit(documents).score(documents)``, but encode the documents only once."""
        model, encoded = cls._fit(documents, training)
        return model._score(documents, encoded.df)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``log_likelihood`` (summed over all tokens, in nats) and ``pseudo_perplexity``.

        A null text or one without words has log-likelihood 0 and a null perplexity. Context windows never cross
        document boundaries, so a score depends only on the document's own text.
        """
        return self._score(documents, self.vocabulary.encode(documents).df)

    @classmethod
    def _fit(
        cls, documents: DataFrame, training: TrainingConfig
    ) -> tuple[MaskedLanguageModel, Sized]:
        vocabulary = Vocabulary.of(documents, training.network, training.head_words)
        encoded = vocabulary.encode(documents)
        weights = training.network.initial_weights(
            vocabulary.head.value.lexicon.class_log_priors, training.seed
        )
        model = cls(training.network, vocabulary, weights)
        n_steps = training.epochs * training.syncs
        n_groups = vocabulary.tokens // (training.syncs * training.group_tokens) + 1
        for step in range(n_steps):
            epoch, shard = divmod(step, training.syncs)
            hashed_df = encoded.df.withColumn(
                "lot", F.xxhash64(F.lit(training.seed + epoch), "digest")
            )
            shard_df = hashed_df.where(F.pmod("lot", F.lit(training.syncs)) == shard)
            grouped_df = shard_df.withColumn(
                "group", F.pmod(F.xxhash64("lot"), F.lit(n_groups)).cast("int")
            )
            n_partitions = min(n_groups, get_shuffle_partitions(documents.sparkSession))
            sorted_df = grouped_df.repartitionById(
                n_partitions, "group"
            ).sortWithinPartitions("group", "lot")
            decayed_config = replace(
                training, learning_rate=training.learning_rate * (1 - step / n_steps)
            )
            model = model._trained(
                sorted_df, replace(decayed_config, seed=training.seed + step)
            )
        return model, encoded

    def _score(self, documents: DataFrame, encoded_df: DataFrame) -> DataFrame:
        network = self.network
        head = self.vocabulary.head
        weights = self.weights

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_encoded_chunks(batches):
                tokens = _PaddedTokens(chunk, head.value, network)
                class_log_probs = np.empty(len(tokens))
                for start in range(0, len(tokens), BATCH_TOKENS):
                    batch_slice = slice(start, start + BATCH_TOKENS)
                    class_log_probs[batch_slice] = network.log_probabilities(
                        weights, *tokens.examples(batch_slice)
                    )
                log_likelihood = tokens.log_shares + segment_sums(
                    class_log_probs, tokens.offsets
                )
                columns = {
                    "n_tokens": np.diff(tokens.offsets),
                    "log_likelihood": log_likelihood,
                }
                yield pa.record_batch({name: chunk[name] for name in KEY} | columns)

        scores_df = encoded_df.mapInArrow(
            score_batches,
            "id bigint, digest bigint, n_tokens bigint, log_likelihood double",
        )
        scored_df = join_by_document_key(documents, scores_df.dropDuplicates(KEY))
        return scored_df.withColumn(
            "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
        )

    def _trained(
        self, encoded_df: DataFrame, training: TrainingConfig
    ) -> MaskedLanguageModel:
        """Train one replica per ``group`` and average them. Each group must be sorted within a single partition."""
        network = self.network
        head = self.vocabulary.head
        weights = self.weights

        def train_replica(
            group_chunks: Iterator[tuple[int, pa.RecordBatch]],
        ) -> np.ndarray:
            optimiser = Adam(weights, training.learning_rate)
            rng = np.random.default_rng(training.seed)
            n_tokens = 0
            for _, chunk in group_chunks:
                tokens = _PaddedTokens(chunk, head.value, network)
                order = rng.permutation(len(tokens))
                for start in range(0, len(order), BATCH_TOKENS):
                    examples = tokens.examples(order[start : start + BATCH_TOKENS])
                    optimiser.step(network.gradient(optimiser.weights, *examples))
                n_tokens += len(order)
            weighted = np.append(optimiser.weights, 1.0) * (
                FIXED_POINT_SCALE * n_tokens / training.group_tokens
            )
            return np.rint(weighted).astype(np.int64)

        def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            replicas = (
                train_replica(chunks)
                for _, chunks in groupby(_iter_training_chunks(batches), itemgetter(0))
            )
            return sum(replicas, np.zeros(len(weights) + 1, np.int64))

        totals = _sum_over_tasks(encoded_df, train_partition, len(weights) + 1)
        if not totals[-1]:
            return self
        return replace(self, weights=(totals[:-1] / totals[-1]).astype(np.float32))


class _PaddedTokens:
    """The tokens of a batch of encoded documents, padded so that no context window crosses a document boundary."""

    def __init__(
        self, batch: pa.RecordBatch, head: _VocabularyHead, network: WindowNetwork
    ) -> None:
        lexicon = head.lexicon
        packed = Texts.of(batch["inputs"])
        rows = np.arange(len(batch))
        input_ids = packed.data.copy().view(lexicon.inputs.dtype)
        self.offsets = packed.offsets // input_ids.itemsize

        tail_rows = np.repeat(
            rows, batch["tail"].value_lengths().fill_null(0).to_numpy()
        )
        positions, counts = (
            field.to_numpy() for field in batch["tail"].flatten().flatten()
        )
        entries = head.entries_of_counts(counts)
        input_ids[self.offsets[tail_rows] + positions] = lexicon.inputs[entries]
        self.log_shares = batch["log_share"].to_numpy() + np.bincount(
            tail_rows, lexicon.log_shares[entries], len(rows)
        )

        self._context = network.context_offsets
        self._targets = lexicon.classes_of(input_ids)
        self._places = np.arange(len(input_ids)) + network.radius * np.repeat(
            rows + 1, np.diff(self.offsets)
        )
        self._inputs = np.full(
            len(input_ids) + network.radius * (len(rows) + 1), PADDING
        )
        self._inputs[self._places] = input_ids

    def __len__(self) -> int:
        return len(self._places)

    def examples(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the context windows and target classes of the tokens at ``indices``."""
        return (
            self._inputs.take(self._context[:, None] + self._places[indices]).T,
            self._targets[indices],
        )


def _word_input_ids(network: WindowNetwork) -> np.ndarray:
    return np.arange(PADDING + 1 + network.classes, network.inputs)


def _hash_words(texts: Texts) -> tuple[np.ndarray, Spans]:
    spans = texts.runs(~texts.is_space())
    return texts.hashes(spans.starts, spans.ends).view(np.int64), spans


def _count_words(documents: DataFrame) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (
            _hash_words(Texts.of(batch["text"]))[0]
            for batch in chunk_text_batches(batches)
        )
        while buffered := list(islice(hashes, CHUNKS_PER_COUNT)):
            words, counts = np.unique(np.concatenate(buffered), return_counts=True)
            yield pa.record_batch({"word": words, "count": counts})

    partial_counts_df = documents.select(text_bytes().alias("text")).mapInArrow(
        count_batches, "word bigint, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _iter_encoded_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_slices(Texts.of(batch["inputs"]).lengths, PORTION_BYTES):
            yield batch[row_slice]


def _iter_training_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(group, chunk)`` pairs in order. Chunk boundaries do not depend on Spark's batch boundaries."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        group, group_bytes = None, 0
        for batch in batches:
            chunk_keys = []
            for row_group, size in zip(
                batch["group"].to_pylist(), Texts.of(batch["inputs"]).lengths.tolist()
            ):
                group, group_bytes = row_group, group_bytes if row_group == group else 0
                chunk_keys.append((group, group_bytes // PORTION_BYTES))
                group_bytes += size + DOCUMENT_BYTES
            start = 0
            for chunk_key, rows in groupby(chunk_keys):
                yield chunk_key, batch[start : (start := start + len(list(rows)))]

    for (group, _), keyed_slices in groupby(iter_keyed_slices(), itemgetter(0)):
        yield group, pa.concat_batches([batch_slice for _, batch_slice in keyed_slices])


def _sum_over_tasks(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the vectors computed per partition. Spark aggregates by position, so at most ``size`` rows are collected."""

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches)
        positions = np.flatnonzero(vector)
        yield pa.record_batch({"position": positions, "value": vector[positions]})

    partial_sums_df = df.mapInArrow(emit_partial_sums, "position bigint, value bigint")
    sums = (
        partial_sums_df.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(size)
    total[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return total
