"""Train a recurrent language model on a corpus and use it to score whole documents.

Texts are split on ASCII whitespace, with A-Z lowercased and an EOS token appended. Tokens are identified by
64-bit hashes. The network has one output for each of the most frequent tokens and one shared by all *rare*
words, whose probability is split in proportion to their add-one counts. It therefore models the same event
space as the add-one unigram model it is initialised from, so the two scores are comparable.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from tillgauge.llm.arrays import to_list_array, parent_indices, records, run_offsets
from tillgauge.llm.frames import (
    lookup_join,
    skew_join,
    unique_column_name,
    text_or_empty,
)
from tillgauge.llm.gru import EOS_TOKEN, Network
from tillgauge.llm.tasks import iter_chunks, coalesce_batches, map_text_chunks
from tillgauge.llm.words import Words
from tillgauge.storage import checkpoint

RARE_TOKEN = 1

COUNT_BATCH_SIZE = 1_000_000

# Scoring needs many whole documents per chunk to fill the network's batch lanes.
SCORING_CHUNK_BYTES = 8 << 20

# Per-task weights are pre-aggregated in this many partitions before being collected to the driver.
WEIGHT_AGG_PARTITIONS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Counts for at most ``common_words`` words are broadcast, and the top ``vocabulary`` of those get their own
    network output. Training runs for one epoch, split into ``shares`` equal shards. For each shard, every task
    trains a replica on its partition and the weights are averaged. Backpropagation is truncated to ``window`` tokens.
    """

    common_words: int = 1 << 18
    vocabulary: int = 4096
    classes: int = 48
    width: int = 16
    lanes: int = 256
    window: int = 24
    shares: int = 4
    rate: float = 0.02
    seed: int = 0


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token keys and the token count per text. ``EOS_TOKEN`` and ``RARE_TOKEN`` are not hashed."""
    words = Words.of(texts, lower=True)
    return (
        np.insert(words.hashes().view(np.int64), words.offsets[1:], EOS_TOKEN),
        words.counts + 1,
    )


class _CommonWords:
    """Broadcast lookup table of token keys and counts: EOS, the rare token, then common words by descending count."""

    def __init__(self, broadcast_table: Broadcast, n_outputs: int) -> None:
        self.shipped = broadcast_table
        self.n_outputs = n_outputs

    @cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.shipped.value[0])

    @cached_property
    def log_counts(self) -> np.ndarray:
        return np.log10(self.shipped.value[1] + 1)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Return each token's index in the lookup table, or ``RARE_TOKEN`` if it is missing."""
        ranks = self.index.get_indexer(keys)
        return np.where(ranks < 0, RARE_TOKEN, ranks)

    def outputs(self, ranks: np.ndarray) -> np.ndarray:
        """Map token ranks to network output ids."""
        return np.where(ranks < self.n_outputs, ranks, RARE_TOKEN).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the distributed ``token, count`` table of its training corpus.

    ``total_mass`` is the sum of all add-one counts, plus one for unseen words; ``rare_mass`` is the rare words' share.
    """

    network: Network
    counts: DataFrame
    common: _CommonWords
    n_tokens: int
    total_mass: int
    rare_mass: int
    lanes: int


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_chunk(chunk: pa.Array) -> pa.RecordBatch:
        keys = np.sort(_tokenize(chunk)[0])
        offsets = run_offsets(keys)
        return pa.record_batch({"token": keys[offsets[:-1]], "count": np.diff(offsets)})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = (
            count_chunk(*chunk)
            for batch in batches
            for chunk in iter_chunks(batch.columns)
        )
        for batch in coalesce_batches(chunk_counts, COUNT_BATCH_SIZE):
            keys, inverse = np.unique(batch["token"].to_numpy(), return_inverse=True)
            yield pa.record_batch(
                {
                    "token": keys,
                    "count": np.bincount(inverse, batch["count"]).astype(np.int64),
                }
            )

    return (
        texts.mapInArrow(count_partition, "token bigint, count bigint")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _get_most_common_tokens(
    counts: DataFrame, limit: int
) -> tuple[np.ndarray, int, int]:
    """Return the lookup table for ``_CommonWords``, the total token count and the distinct token count.

    A histogram of the counts gives a threshold that at most ``limit`` words meet, which avoids a global sort.
    """
    aggregates = [
        F.min("count").alias("least"),
        count("*").alias("distinct"),
        F.sum("count").alias("total"),
    ]
    buckets = sorted(
        counts.groupBy(floor(8 * log2("count"))).agg(*aggregates).collect(),
        reverse=True,
    )
    n_top_buckets = np.searchsorted(
        np.cumsum([bucket.distinct for bucket in buckets]), limit, "right"
    )
    is_common = (
        col("count") >= buckets[n_top_buckets - 1].least
        if n_top_buckets
        else lit(False)
    )
    common = counts.where(is_common | (col("token") == EOS_TOKEN)).toArrow()
    keys = common["token"].to_numpy()
    freqs = common["count"].to_numpy()
    order = np.lexsort((keys, -freqs))
    order = order[~np.isin(keys[order], (EOS_TOKEN, RARE_TOKEN))]
    lookup_table = np.hstack(
        (
            [[EOS_TOKEN, RARE_TOKEN], [freqs[keys == EOS_TOKEN].sum(), 0]],
            [keys[order], freqs[order]],
        )
    )
    return (
        lookup_table,
        sum(bucket.total for bucket in buckets),
        sum(bucket.distinct for bucket in buckets),
    )


def _serialize_weights(weights: np.ndarray, n_tokens: int) -> Iterator[pa.RecordBatch]:
    if n_tokens:
        yield pa.record_batch(
            {"weights": [weights.astype(np.float32).tobytes()], "n_tokens": [n_tokens]}
        )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sum, n_tokens = np.zeros(1), 0
    for batch in batches:
        for weights, token_count in zip(
            batch["weights"], batch["n_tokens"].to_pylist()
        ):
            weighted_sum = weighted_sum + token_count * np.frombuffer(
                weights.as_py(), np.float32
            ).astype(np.float64)
            n_tokens += token_count
    yield from _serialize_weights(weighted_sum / max(n_tokens, 1), n_tokens)


def _train_network(
    texts: DataFrame,
    network: Network,
    common: _CommonWords,
    config: TrainingConfig,
    learning_rate: float,
) -> Network:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = network.with_weights(network.flat.copy())
        keys = (
            _tokenize(*chunk)[0]
            for batch in batches
            for chunk in iter_chunks(batch.columns)
        )
        streams = (common.outputs(common.ranks(chunk)) for chunk in keys)
        yield from _serialize_weights(
            replica.flat,
            replica.learn(streams, config.lanes, config.window, learning_rate),
        )

    schema = "weights binary, n_tokens bigint"
    partial_means = (
        texts.mapInArrow(train_partition, schema)
        .repartition(WEIGHT_AGG_PARTITIONS)
        .mapInArrow(_average_weights, schema)
        .toArrow()
    )
    for mean in _average_weights(partial_means.to_batches()):
        return network.with_weights(
            np.frombuffer(mean["weights"][0].as_py(), np.float32)
        )
    return network


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig(), text: str = "text"
) -> LanguageModel:
    """Count all tokens in the documents and train the network on them for one epoch.

    A null text is treated as empty and yields only an EOS token. Rows are not deduplicated. With no input rows the
    vocabulary is empty and every text has probability 1, consistent with add-one smoothing. The counts are the same
    on any cluster; the network weights depend slightly on the input partitioning.
    """
    texts = docs.select(text_or_empty(text).alias("text"))
    counts = checkpoint(_count_tokens(texts))
    lookup_table, n_tokens, n_distinct = _get_most_common_tokens(
        counts, config.common_words
    )
    total_mass = n_tokens + n_distinct + 1
    frequencies = lookup_table[1, : config.vocabulary + 2] + 1
    frequencies[RARE_TOKEN] = max(
        total_mass - (frequencies.sum() - frequencies[RARE_TOKEN]), 1
    )
    common = _CommonWords(
        docs.sparkSession.sparkContext.broadcast(lookup_table), len(frequencies)
    )

    network = Network.from_frequencies(
        frequencies, config.classes, config.width, config.seed
    )
    for shard_idx in range(config.shares):
        shard = texts.where(pmod(xxhash64("text"), config.shares) == shard_idx)
        network = _train_network(
            shard,
            network,
            common,
            config,
            config.rate * (1 - shard_idx / config.shares),
        )
    return LanguageModel(
        network,
        counts,
        common,
        n_tokens,
        total_mass,
        int(frequencies[RARE_TOKEN]),
        config.lanes,
    )


_PARTIAL_SCORE_SCHEMA = "n_tokens bigint, n_rare bigint, common_logs double, rare_logs double, uncommon array<bigint>, network double"


def _compute_partial_scores(
    texts: pa.Array, network: Network, common: _CommonWords, batch_size: int
) -> pa.StructArray:
    """Compute the score terms that need no ``uncommon`` token counts. ``*_logs`` fields are sums of log10(count + 1)."""
    streams, chunk_stats = [], []
    for chunk in iter_chunks([texts]):
        keys, lengths = _tokenize(*chunk)
        ranks = common.ranks(keys)
        row_indices = parent_indices(lengths)
        streams.append(common.outputs(ranks))
        log_counts = common.log_counts[ranks]
        is_rare = streams[-1] == RARE_TOKEN
        is_uncommon = ranks == RARE_TOKEN
        chunk_stats.append(
            records(
                n_tokens=lengths,
                n_rare=np.bincount(row_indices[is_rare], minlength=len(lengths)),
                common_logs=np.bincount(row_indices, log_counts),
                rare_logs=np.bincount(row_indices, log_counts * is_rare),
                uncommon=to_list_array(
                    np.bincount(row_indices[is_uncommon], minlength=len(lengths)),
                    keys[is_uncommon],
                ),
            )
        )
    batch = pa.RecordBatch.from_struct_array(pa.concat_arrays(chunk_stats))
    log_likelihoods = network.log_likelihoods(
        np.concatenate(streams), batch["n_tokens"].to_numpy(), batch_size
    )
    return batch.append_column(
        "network", pa.array(log_likelihoods / np.log(10))
    ).to_struct_array()


def score_documents(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Replace the text column with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``n_known`` counts the tokens seen in training. Both scores are log10 probabilities of the whole text, including
    EOS: ``base_score`` under the add-one unigram model, and ``score`` under the network, whose hidden state carries
    across the entire text regardless of length. A null text is treated as empty. Scores depend only on the row's
    text, so duplicate rows get the same scores, up to single-precision rounding.

    Only words too infrequent to be broadcast are joined to their counts, so that join has no hot keys.
    """
    network = model.network
    common = model.common
    batch_size = model.lanes
    row_id_col, partial_col, lookup_col = (
        unique_column_name(docs, name) for name in ("row", "work", "joined")
    )
    partial_scores = map_text_chunks(
        lambda texts: _compute_partial_scores(texts, network, common, batch_size),
        _PARTIAL_SCORE_SCHEMA,
        text_or_empty(text),
        chunk_bytes=SCORING_CHUNK_BYTES,
    )
    scored = checkpoint(
        docs.withColumns(
            {partial_col: partial_scores, row_id_col: monotonically_increasing_id()}
        ).drop(text)
    )
    partials = col(partial_col)
    uncommon = scored.select(
        col(row_id_col).alias("row"), explode(partials["uncommon"]).alias("token")
    )
    uncommon_stats = (
        skew_join(uncommon, model.counts, ["token"])
        .groupBy("row")
        .agg(
            count("*").alias("n_known"), F.sum(F.log10(col("count") + 1)).alias("logs")
        )
    )

    pruned_partials = partials.withField(
        "n_uncommon", size(partials["uncommon"])
    ).dropFields("uncommon")
    n_known, uncommon_logs = (
        coalesce(col(lookup_col)[name], lit(0)) for name in ("n_known", "logs")
    )
    output_cols = {
        "n_tokens": partials["n_tokens"],
        "n_known": partials["n_tokens"] - partials["n_uncommon"] + n_known,
        "base_score": partials["common_logs"]
        + uncommon_logs
        - partials["n_tokens"] * log10(model.total_mass),
        "score": partials["network"]
        + partials["rare_logs"]
        + uncommon_logs
        - partials["n_rare"] * log10(model.rare_mass),
    }
    if not model.n_tokens:
        output_cols |= {"n_known": lit(0).cast("bigint"), "score": lit(0.0)}
    return (
        lookup_join(
            scored.withColumn(partial_col, pruned_partials),
            [col(row_id_col)],
            uncommon_stats,
            lookup_col,
        )
        .withColumns(output_cols)
        .drop(row_id_col, partial_col, lookup_col)
    )
