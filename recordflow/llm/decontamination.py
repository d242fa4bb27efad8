"""Detect benchmark text in training documents with the winnowing algorithm, using only DataFrame functions.

The fingerprint of a word span is the minimum hash of its k-grams. Identical spans have identical fingerprints, so no
shared span is missed. Adjacent spans usually share a fingerprint, so few need to be kept. When a document fingerprint
matches a benchmark fingerprint, the candidate is expanded to its surrounding windows and verified word for word.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.frames import materialize, temporary_table, with_column_evaluated_once
from recordflow.llm.documents import row_key, text_or_empty, anti_join_by_key
from recordflow.llm.sieve import apply_bloom_filter
from recordflow.operators.skew import lookup

# ASCII letters and digits, plus all non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    gram_words: int = 6,
    min_percent: int = 5,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, the matched `spans`, their `item_ids` and `contaminated` for each row.

    A window is `window_words` consecutive words of a `benchmark` item (`item_id`, `text`), or the whole item if it is
    shorter. Matching is case-insensitive for ASCII letters only. Every word in a matched window counts as a hit. A
    document is contaminated if it has hits and they make up at least `min_percent` percent of its words. `spans` holds
    the matches as end-exclusive word offsets, and `item_ids` holds sorted strings. `gram_words` only affects
    performance.

    Null document or item text is treated as empty. Items with a null id produce hits but are omitted from `item_ids`.
    Each row is evaluated on its own text, even if its id is null or duplicated. Other columns are ignored.
    """
    hits = _find_benchmark_hits(docs, benchmark, window_words, gram_words).drop(
        "n_words"
    )
    word_counts = docs.select(
        row_key().alias("key"), F.size(_extract_words()).cast("long").alias("n_words")
    )
    return (
        word_counts.join(hits, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
        .withColumn("contaminated", _is_contaminated(min_percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    gram_words: int = 6,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag as contaminated, preserving all columns."""
    hits = _find_benchmark_hits(docs, benchmark, window_words, gram_words)
    return anti_join_by_key(
        docs, row_key(), hits.filter(_is_contaminated(min_percent)).select("key")
    )


def _is_contaminated(min_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(_WORD_PATTERN), 0)


def _normalize_phrase(words: Column) -> Column:
    return F.translate(F.array_join(words, " "), ascii_uppercase, ascii_lowercase)


def _least(values: Sequence[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _fingerprint_spans(
    texts: DataFrame, lengths: Sequence[int], gram_words: int
) -> DataFrame:
    """Fingerprint sliding spans of each length over `texts` (`key`, `text`).

    Each output row includes `span`, `start`, `fingerprint`, `is_new` and the full `words` array. `is_new` is false
    when the previous span selected the same k-gram occurrence. Hash ties resolve to the leftmost k-gram.
    """

    def hash_grams(width: int) -> Column:
        return F.transform(
            "hashes",
            lambda _, i: F.xxhash64(
                *(F.get("hashes", i + offset) for offset in range(width))
            ),
        )

    def gram_at(offset: int) -> Column:
        return F.get("grams", F.col("start") + offset)

    fingerprint_cases, is_new_cases = [], []
    for length in lengths:
        *shared, last_gram = (
            gram_at(offset) for offset in range(max(1, length - gram_words + 1))
        )
        is_new = (
            (F.col("start") == 0)
            | (gram_at(-1) <= _least(shared))
            | (last_gram < _least(shared))
            if shared
            else True
        )
        fingerprint_cases.append(
            F.when(F.col("span") == length, _least([*shared, last_gram]))
        )
        is_new_cases.append(F.when(F.col("span") == length, is_new))

    # `lower` is much faster than `translate`. It also lowercases non-ASCII letters, but that only adds false
    # positives, which the word-for-word verification rejects.
    hashed = with_column_evaluated_once(texts, "words", _extract_words()).withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(F.lower(word)))
    )
    by_length = (
        F.struct(F.lit(n).alias("span"), hash_grams(min(n, gram_words)).alias("grams"))
        for n in lengths
    )
    return (
        hashed.select("key", "words", F.inline(F.array(*by_length)))
        .select("*", F.posexplode("grams").alias("start", "first_gram"))
        .filter(F.col("start") + F.col("span") <= F.size("words"))
        .withColumns(
            {
                "fingerprint": F.coalesce(*fingerprint_cases),
                "is_new": F.coalesce(*is_new_cases),
            }
        )
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return each distinct window's `phrase`, `length`, `item_ids` and the `fingerprint` of its first `span` words.

    Short items are fingerprinted on a prefix of 1, 2, 4, ... words to limit the number of span lengths at which
    documents must be winnowed.
    """
    lengths = sorted(
        {window_words, *(2**power for power in range(window_words.bit_length()))},
        reverse=True,
    )
    items = benchmark.select(F.col("item_id").cast("string").alias("key"), "text")
    length = F.least(F.size("words"), F.lit(window_words))
    longest_span = F.coalesce(*(F.when(length >= span, span) for span in lengths))
    return (
        _fingerprint_spans(items, lengths, gram_words)
        .filter(
            (F.col("span") == longest_span)
            & (F.col("start") + length <= F.size("words"))
        )
        .withColumns(
            {
                "phrase": _normalize_phrase(
                    F.slice("words", F.col("start") + 1, length)
                ),
                "length": length,
            }
        )
        .groupBy("phrase", "length", "span", "fingerprint")
        .agg(F.collect_set("key").alias("item_ids"))
    )


def _find_candidate_matches(
    docs: DataFrame, windows: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return winnowed document fingerprints that may match the benchmark, with the context needed to verify them."""
    lengths = sorted(windows.agg(F.collect_set("span")).first()[0]) or [window_words]
    winnowed = _fingerprint_spans(
        docs.select(row_key().alias("key"), "text"), lengths, gram_words
    ).filter("is_new")
    max_shift = F.greatest(F.col("span") - gram_words, F.lit(0))
    return apply_bloom_filter(winnowed, windows, "fingerprint").select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        "span",
        "fingerprint",
        "start",
        max_shift.alias("later_spans"),
        F.slice("words", F.col("start") + 1, max_shift + window_words).alias("context"),
    )


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return `key`, `n_words`, `spans`, `item_ids` and `n_hit` for documents that contain a benchmark window."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    with (
        temporary_table(
            _build_benchmark_windows(benchmark, window_words, gram_words),
            "benchmark-windows",
        ) as windows,
        temporary_table(
            _find_candidate_matches(docs, windows, window_words, gram_words),
            "suspected-spans",
        ) as candidates,
    ):
        fingerprints = windows.groupBy("span", "fingerprint").agg(
            F.collect_set("length").alias("lengths")
        )
        start = F.col("start") + F.col("shift")
        candidate_windows = (
            lookup(candidates, fingerprints, ["span", "fingerprint"], "inner")
            .withColumn("length", F.explode("lengths"))
            .withColumn("shift", F.explode(F.sequence(F.lit(0), "later_spans")))
            .filter(F.col("shift") + F.col("length") <= F.size("context"))
            .select(
                "key",
                "n_words",
                F.struct(
                    start.alias("start"), (start + F.col("length")).alias("end")
                ).alias("place"),
                _normalize_phrase(
                    F.slice("context", F.col("shift") + 1, F.col("length"))
                ).alias("phrase"),
            )
        )
        matches = (
            lookup(
                candidate_windows,
                windows.select("phrase", "item_ids"),
                ["phrase"],
                "inner",
            )
            .groupBy("key", "n_words")
            .agg(
                F.sort_array(F.collect_set("place")).alias("spans"),
                F.sort_array(
                    F.array_distinct(F.flatten(F.collect_set("item_ids")))
                ).alias("item_ids"),
            )
        )
        return materialize(
            matches.withColumn("n_hit", _count_covered_words(F.col("spans"))),
            "benchmark-hits",
        )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. `spans` must be sorted."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return F.struct(word_count.cast("long").alias("words"), max_end.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["words"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(
        spans, make_state(F.lit(0), F.lit(0)), merge_span, lambda acc: acc["words"]
    )
