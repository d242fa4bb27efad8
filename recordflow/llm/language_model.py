"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained in Spark without pruning.

Tokens are the words of a text, with A-Z lower-cased, followed by an end token. Only the highest-order n-grams are
counted from the corpus. Each lower order takes one more grouped sum, in which every distinct n-gram increments its
suffix's continuation count and contributes to its context's statistics. Nothing is grouped by context, so frequent
words don't cause skew.
"""

from __future__ import annotations

import json
import math
import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.frames import temporary_table
from recordflow.llm.documents import select_texts
from recordflow.llm.hash_arrays import HashArrays, serialize_shard
from recordflow.llm.raw_files import list_files, write_raw
from recordflow.llm.tallies import (
    SHUFFLE_BLOCK_SCHEMA,
    Exchange,
    Tally,
    downcast_unsigned,
)
from recordflow.llm.tasks import Columns, as_uri, map_groups, map_texts
from recordflow.llm.words import (
    TokenizedTexts,
    hash_rows,
    hash_strings,
    element_positions,
    sums_by_text,
)
from recordflow.session import overridden, new_scratch_path
from recordflow.storage import (
    create_text_file,
    join_path,
    literal_pattern,
    resolve_hadoop_path,
    qualified_path,
    read_text,
)

MAX_COPY_BYTES_KEY = "spark.recordflow.maxModelCopyBytes"
"""Session config key: the maximum size of a model folder to copy to every node when it isn't on a shared mount."""

_DEFAULT_MAX_COPY_BYTES = 64 * 2**30
# Id 0 is reserved for out-of-vocabulary words, and id 1 for start-of-text padding.
_START, _FIRST_WORD_ID = 1, 2
# The end token is the empty string, which can't collide with a real word.
_END_TOKEN = pa.array([""])
_FILE_SCHEMA = "part string, content binary"
# Words are keyed by their full hash. N-grams are far more numerous, so they use a truncated hash.
_WORD_BYTES, _GRAM_BYTES = 8, 4
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# Eagerly clean up the word count's shuffle files before the much larger n-gram count starts.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. Only metadata and paths are serialized to the workers, which memory-map the files.

    A row of `vocabulary` holds a word's id and count. A row of `grams[k - 1]` holds a k-gram's adjusted count and,
    below the highest order, the total count of its continuations and how many have a count of 1, 2 and 3 or more.
    """

    tokens: int
    distinct_tokens: int
    vocabulary: HashArrays
    grams: Sequence[HashArrays]
    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LanguageModel:
        metadata = json.loads(read_text(spark, join_path(location, "model.json")))
        word_paths = _distribute_model_files(
            spark, join_path(location, metadata.pop("words_folder")), ["words"]
        )
        order = len(metadata["discounts"])
        num_shards = metadata.pop("gram_shards")
        gram_paths = _distribute_model_files(
            spark,
            join_path(location, metadata.pop("grams_folder")),
            range(1, order + 1),
        )
        return cls(
            vocabulary=HashArrays(
                *word_paths, metadata.pop("word_shards"), 2, _WORD_BYTES
            ),
            grams=[
                HashArrays(paths, num_shards, 5 if k < order else 1, _GRAM_BYTES)
                for k, paths in enumerate(gram_paths, 1)
            ],
            **metadata,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per row, without a shuffle.

        `score` is the text's log10 probability, and `base_score` is the same under an add-one smoothed unigram model.
        A null or empty text is just the end token. Null ids and duplicate rows pass through; other columns are ignored.
        """
        ddl = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        scores = map_texts(
            select_texts(docs),
            lambda batch: (batch["doc_id"], *self.score_texts(batch["text"])),
            ddl,
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )

    def score_texts(self, texts: pa.Array) -> Columns:
        hashes, codes, lengths = _tokenize(texts)
        ids, counts = self.vocabulary.lookup(hashes)
        base_scores = np.log10((counts + 1) / (self.tokens + self.distinct_tokens + 1))
        probabilities = self._probabilities(
            downcast_unsigned(np.append(ids, np.uint64(_START))), codes, lengths
        )
        known_counts = sums_by_text((counts > 0)[codes], lengths).astype(np.int64)
        return (
            lengths,
            known_counts,
            sums_by_text(base_scores[codes], lengths),
            sums_by_text(np.log10(probabilities), lengths),
        )

    def _probabilities(
        self, ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute token probabilities by interpolating from the uniform distribution up to the highest order.

        The n-gram ending at a token is the next token's context. The last of the distinct `ids` is `_START`, which
        forms one extra n-gram used as the context at the start of a text.
        """
        columns = [
            np.append(column, ids[-1])
            for column in _build_ngrams(ids[codes], lengths, len(self.grams))
        ]
        previous_idx = np.where(
            element_positions(lengths) == 0, len(codes), np.arange(len(codes)) - 1
        )
        probability = 1 / (self.distinct_tokens + 1)
        context = np.array(self.empty_context)[:, None]
        context_idx = 0
        for order, (table, discounts) in enumerate(zip(self.grams, self.discounts), 1):
            if order == 1:
                stats = table.lookup(hash_rows([ids]))[:, np.append(codes, -1)]
            else:
                stats = table.lookup(hash_rows(columns[-order:]))
            count = stats[0, :-1]
            discounted = count - np.array([0, *discounts])[np.minimum(count, 3)]
            total = context[0][context_idx]
            backoff_mass = sum(map(np.multiply, discounts, context[1:]))[context_idx]
            probability = np.where(
                total > 0,
                (discounted + backoff_mass * probability) / np.maximum(total, 1),
                probability,
            )
            context, context_idx = stats[1:], previous_idx
        return probability


def train(
    docs: DataFrame,
    order: int = 3,
    location: str | None = None,
    shard_entries: int = 1_000_000,
    fan_out: int = 512,
) -> LanguageModel:
    """Train a model on all of `docs` and save it to `location`, which defaults to a new shared scratch path.

    Duplicate rows are all counted, a null or empty text is just the end token, and only `text` is read. With empty
    input, all tokens are unknown and get probability 1. If there is too little data to estimate an order's discounts,
    they fall back to 0.5, 1 and 1.5. `shard_entries` bounds task memory; neither it nor `fan_out` affects the scores.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    location = location or new_scratch_path(spark, "language-model")
    # Spark distributes folders by basename, so basenames must be unique across models.
    words_folder, grams_folder = (
        posixpath.basename(new_scratch_path(spark, part)) for part in ("words", "grams")
    )

    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        num_tokens, vocab_size, word_shards = _write_vocabulary(
            texts, join_path(location, words_folder), shard_entries
        )
    vocabulary = HashArrays(
        *_distribute_model_files(spark, join_path(location, words_folder), ["words"]),
        word_shards,
        2,
        _WORD_BYTES,
    )
    exchange = Exchange(num_tokens // shard_entries + 1, fan_out)
    summaries = _write_ngrams(
        texts, vocabulary, order, exchange, join_path(location, grams_folder)
    )

    total, num_unigrams, singletons, doubletons, *_ = summaries[0].tolist()
    metadata = {
        "tokens": num_tokens,
        "distinct_tokens": vocab_size,
        "discounts": [_estimate_discounts(summary[2:]) for summary in summaries],
        "empty_context": [
            total,
            singletons,
            doubletons,
            num_unigrams - singletons - doubletons,
        ],
        "words_folder": words_folder,
        "word_shards": word_shards,
        "grams_folder": grams_folder,
        "gram_shards": exchange.shards,
    }
    create_text_file(spark, join_path(location, "model.json"), json.dumps(metadata))
    return LanguageModel.load(spark, location)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count of each text."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    codes = np.insert(words.codes, np.cumsum(words.counts), len(words.distinct))
    return (
        np.append(hash_strings(words.distinct), hash_strings(_END_TOKEN)),
        codes,
        words.counts + 1,
    )


def _build_ngrams(ids: np.ndarray, lengths: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as one column per position."""
    positions = element_positions(lengths)
    return [
        np.where(positions < lag, ids.dtype.type(_START), np.roll(ids, lag))
        for lag in reversed(range(order))
    ]


def _write_vocabulary(
    texts: DataFrame, folder: str, shard_entries: int
) -> tuple[int, int, int]:
    """Assign word ids, write the vocabulary, and return the token count, vocabulary size and shard count.

    Each shard assigns ids by descending count, so frequent words get small ids, which compress well.
    """

    def count_words(batch: pa.RecordBatch) -> Columns:
        hashes, codes, _ = _tokenize(batch["text"])
        return hashes.view(np.int64), np.bincount(codes)

    word_counts = (
        map_texts(texts, count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    with temporary_table(word_counts, "word-counts") as counts:
        num_tokens, vocab_size = counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
        ).first()
        # Use a power of two so that signed and unsigned hashes map to the same shard.
        num_shards = 2 ** (vocab_size // shard_entries).bit_length()

        def build_vocab_shard(group: pa.Table) -> Columns:
            shard = group["shard"][0].as_py()
            ranked = group.sort_by([("n", "descending"), ("word", "ascending")])
            hashes, totals = (
                ranked[name].to_numpy().view(np.uint64) for name in ("word", "n")
            )
            ids = (
                _FIRST_WORD_ID
                + shard
                + num_shards * np.arange(len(group), dtype=np.uint64)
            )
            return ["words"], [
                serialize_shard(shard, hashes, [ids, totals], _WORD_BYTES)
            ]

        sharded = counts.withColumn("shard", F.pmod("word", F.lit(num_shards)))
        write_raw(
            _repartition_shards(
                map_groups(sharded, ["shard"], build_vocab_shard, _FILE_SCHEMA),
                num_shards,
            ),
            folder,
            ["part"],
        )
    return num_tokens, vocab_size, num_shards


def _write_ngrams(
    texts: DataFrame,
    vocabulary: HashArrays,
    order: int,
    exchange: Exchange,
    folder: str,
) -> np.ndarray:
    """Write all orders in one job. Return each order's total count, distinct count and counts of counts 1 to 4."""

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        hashes, codes, lengths = _tokenize(batch["text"])
        ids = downcast_unsigned(vocabulary.lookup(hashes)[0])[codes]
        return exchange.parcels(
            Tally(_build_ngrams(ids, lengths, order), [np.ones(len(ids), np.uint8)])
        )

    def serialize_shards(shuffle_blocks: DataFrame) -> DataFrame:
        return _repartition_shards(
            exchange.receive(shuffle_blocks, _serialize_ngram_shard, _FILE_SCHEMA),
            exchange.shards,
        )

    shuffle_blocks = map_texts(texts, count_ngrams, SHUFFLE_BLOCK_SCHEMA)
    files = serialize_shards(shuffle_blocks)
    for _ in range(order - 1):
        shuffle_blocks = exchange.receive(
            shuffle_blocks,
            partial(_derive_lower_order_ngrams, exchange),
            SHUFFLE_BLOCK_SCHEMA,
        )
        files = files.union(serialize_shards(shuffle_blocks))
    write_raw(files, folder, ["part"])

    summaries = np.zeros((order, 6), np.int64)
    if vocabulary.paths:
        reader = texts.sparkSession.read.schema("k int, figures array<long>").option(
            "lineSep", "\0"
        )
        stats = reader.json(join_path(literal_pattern(folder), "part=summary")).select(
            "k", F.posexplode("figures")
        )
        for k, position, total in stats.groupBy("k", "pos").sum("col").collect():
            summaries[k - 1, position] = total
    return summaries


def _repartition_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Coalesce to about sqrt(`num_shards`) partitions to keep both file count and file size small.

    A lookup reads every file, and each file is written by a single task.
    """
    return df.coalesce(math.isqrt(num_shards) + 1)


def _derive_lower_order_ngrams(
    exchange: Exchange, _shard: int, grams: Tally
) -> Columns:
    keys, (count, *_) = grams.take(grams.sums[0] > 0)
    zeros = np.zeros(len(count), np.uint8)
    suffixes = Tally(keys[1:], [zeros + 1, zeros, zeros, zeros, zeros])
    contexts = Tally(
        keys[:-1],
        [
            zeros,
            count,
            *(mask.view(np.uint8) for mask in (count == 1, count == 2, count > 2)),
        ],
    )
    return exchange.parcels(Tally.stack([suffixes, contexts]))


def _serialize_ngram_shard(shard: int, grams: Tally) -> Columns:
    count = grams.sums[0]
    content = serialize_shard(shard, hash_rows(grams.keys), grams.sums, _GRAM_BYTES)
    stats = [
        int(count.sum()),
        *(
            int(np.count_nonzero(mask))
            for mask in (count, *(count == n for n in range(1, 5)))
        ),
    ]
    summary = json.dumps({"k": len(grams.keys), "figures": stats})
    return [str(len(grams.keys)), "summary"], [content, summary.encode()]


def _estimate_discounts(counts_of_counts: np.ndarray) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3 or more from the number of n-grams seen 1, 2, 3 and 4 times."""
    if not counts_of_counts.all():
        return _FALLBACK_DISCOUNTS
    n, k = counts_of_counts, np.arange(1, 4)
    discounts = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
    return discounts.tolist() if (discounts > 0).all() else _FALLBACK_DISCOUNTS


def _distribute_model_files(
    spark: SparkSession, folder: str, parts: Iterable
) -> list[tuple[str, ...]]:
    """Return each part's worker-side file paths, distributing the folder with `addFile` unless it is mounted."""
    folder = qualified_path(spark, folder)
    prefix = "file:"
    if not folder.startswith(prefix):
        file_system, path = resolve_hadoop_path(spark, folder)
        size = file_system.getContentSummary(path).getLength()
        if size > int(spark.conf.get(MAX_COPY_BYTES_KEY, str(_DEFAULT_MAX_COPY_BYTES))):
            raise ValueError(
                f"{folder} has {size} bytes; mount it on all machines, or raise {MAX_COPY_BYTES_KEY}"
            )
        spark.sparkContext.addFile(as_uri(spark, folder), recursive=True)
        prefix = posixpath.dirname(folder) + "/"
    files_by_part = (list_files(spark, folder, f"part={part}/part-*") for part in parts)
    return [
        tuple(file.removeprefix(prefix) for file in files) for files in files_by_part
    ]
