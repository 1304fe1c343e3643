"""Benchmark decontamination using greedy string tiling, which also detects items whose parts are reordered.

A single scan reduces each document to the words in its *seeds* (n-grams of ``min_match`` words) that pass
a Bloom filter of the benchmark's seeds. A join on seeds generates candidate document-item pairs,
and tiling computes the coverage of each pair. Document texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from curbcast.llm.arrays import (
    from_list_array,
    offsets_to_segment_ids,
    to_strings,
    iter_text_chunks,
    to_list_array,
)
from curbcast.llm.runtime import (
    ROW_KEY_TYPE,
    prepare_lookup_table,
    row_key,
    ship_package,
    materialize,
    left_join_as_struct,
)
from curbcast.llm.tiling import greedy_tiles
from curbcast.llm.words import ALPHANUMERIC, Words, character_codes

# Maximum number of 64-bit Bloom filter blocks. A fuller filter has more false positives but no false negatives.
MAX_BLOOM_BLOCKS = 1 << 22
_BLOOM_SHIFTS = (32, 38, 44, 50)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class TilingSettings:
    """Leak thresholds: tiles of at least ``min_match`` words must cover ``min_coverage`` of an item's words."""

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive and min_coverage lie in (0, 1]"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``spans`` for each benchmark item leaked into a document.

    ``benchmark`` has columns ``item_id`` and ``text``. Words are alphanumeric sequences, matched
    case-insensitively. ``spans`` holds the tiles as code point ranges in the document. The coverage
    threshold is inclusive. Texts are never truncated. On either side, null texts and texts shorter than
    ``min_match`` words never match. Null ids are preserved, duplicate rows are reported once, and
    the result is empty if either input is empty.
    """
    return _find_leaks_by_key(docs, benchmark, settings)[1].select(
        "key.doc_id", "item_id", "coverage", "spans"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``leaked_items``, ``coverage`` and ``worst_item`` for each row of ``docs``.

    ``coverage`` and ``worst_item`` describe the highest-coverage item from ``find_leaks``, with ties broken
    by the smallest id. They are 0 and null for an uncontaminated document.
    """
    keys, leaks = _find_leaks_by_key(docs, benchmark, settings)
    leak_summary = leaks.groupBy("key").agg(
        count("*").alias("leaked_items"),
        F.max("coverage").alias("coverage"),
        min_by("item_id", struct(-col("coverage"), "item_id")).alias("worst_item"),
    )
    return keys.join(
        prepare_lookup_table(leak_summary, "leaks"), "key", "left"
    ).selectExpr(
        "key.doc_id",
        "leaked_items IS NOT NULL AS contaminated",
        "coalesce(leaked_items, 0) AS leaked_items",
        "coalesce(coverage, 0) AS coverage",
        "worst_item",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` for which ``find_leaks`` reports a leak, leaving the rest unchanged."""
    leak_counts = (
        _find_leaks_by_key(docs, benchmark, settings)[1].groupBy("key").count()
    )
    joined_df, leaks_col = left_join_as_struct(
        docs, prepare_lookup_table(leak_counts, "leaks"), row_key()
    )
    return joined_df.filter(col(leaks_col).isNull()).drop(leaks_col)


def _find_leaks_by_key(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: the row keys of all documents, and the leaks by row key."""
    ship_package(docs.sparkSession)
    items = _tokenize_benchmark(benchmark, settings.min_match)
    excerpts = _extract_candidate_excerpts(
        docs, _build_bloom_filter(items), settings.min_match
    )
    candidate_docs = excerpts.filter(size("seeds") > 0).dropDuplicates(["key"])
    candidate_pairs = (
        candidate_docs.select("key", explode(array_distinct("seeds")).alias("seed"))
        .join(_select_join_seeds(items, settings), "seed")
        .groupBy("key", "item", "length", "unjoined")
        .agg(F.sum("reach").alias("reach"))
        .filter(
            (col("reach") + col("unjoined")) / col("length") >= settings.min_coverage
        )
    )
    patterns = items.select("item", col("words").alias("pattern"))
    pairs = (
        candidate_pairs.join(candidate_docs, "key")
        .join(prepare_lookup_table(patterns, "patterns", 8 * size("pattern")), "item")
        .select("key", "item.item_id", "pattern", "words", "starts", "ends")
    )
    return excerpts.select("key"), _tile_candidate_pairs(
        pairs, settings.min_match
    ).filter(col("coverage") >= settings.min_coverage)


def _words(chunk: pa.RecordBatch) -> Words:
    return Words(to_strings(chunk["text"]), character_codes(ALPHANUMERIC))


def _tokenize_benchmark(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _words(chunk)
            offsets, seeds = words.ngrams(min_match)
            list_arrays = [
                to_list_array(words.offsets, words.hashes.view(np.int64)),
                to_list_array(offsets, seeds.view(np.int64)),
            ]
            yield pa.record_batch(
                [chunk["item"], *list_arrays], ["item", "words", "seeds"]
            )

    keyed_df = benchmark.select(
        struct("item_id", xxhash64("text").alias("content")).alias("item"), "text"
    ).distinct()
    schema = f"item {dict(keyed_df.dtypes)['item']}, words array<bigint>, seeds array<bigint>"
    return materialize(keyed_df.mapInArrow(tokenize_batches, schema), "benchmark-items")


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's low bits select the block, and four 6-bit fields the bits to set."""
    seeds = items.select(explode("seeds").alias("seed"))
    blocks = np.zeros(min(8 << seeds.count().bit_length(), MAX_BLOOM_BLOCKS), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    block_masks = (
        seeds.groupBy(col("seed").bitwiseAND(len(blocks) - 1))
        .agg(bit_or(expr(mask_expr)))
        .toArrow()
    )
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return blocks


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    blocks = bloom_filter.take(seeds & (len(bloom_filter) - 1))
    hit_indices = np.flatnonzero(blocks)
    for shift in _BLOOM_SHIFTS:
        hit_indices = hit_indices[
            (blocks[hit_indices] >> (seeds[hit_indices] >> shift & 63)) & 1 == 1
        ]
    return hit_indices


def _extract_candidate_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return each row's seeds that pass the Bloom filter, with their word hashes and positions. Hash 0 marks a gap."""
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _words(chunk)
            seed_offsets, seeds = words.ngrams(min_match)
            hit_indices = _probe_bloom_filter(
                seeds.view(np.int64), bloom_broadcast.value
            )
            hit_offsets = np.searchsorted(hit_indices, seed_offsets)
            first_word_indices = (
                hit_indices
                + (words.offsets - seed_offsets)[offsets_to_segment_ids(hit_offsets)]
            )
            covered_indices = np.unique(
                first_word_indices[:, None] + np.arange(min_match)
            )
            excerpt_indices = np.union1d(covered_indices, covered_indices[:-1] + 1)
            offsets = np.searchsorted(excerpt_indices, words.offsets)
            text_starts = words.text_starts[offsets_to_segment_ids(offsets)]
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "seeds": to_list_array(
                        hit_offsets, seeds[hit_indices].view(np.int64)
                    ),
                    "words": to_list_array(
                        offsets,
                        words.hashes[excerpt_indices].view(np.int64)
                        * np.isin(excerpt_indices, covered_indices),
                    ),
                    "starts": to_list_array(
                        offsets, words.starts[excerpt_indices] - text_starts
                    ),
                    "ends": to_list_array(
                        offsets, words.ends[excerpt_indices] - text_starts
                    ),
                }
            )

    array_fields = ", ".join(
        f"{name} array<bigint>" for name in ("seeds", "words", "starts", "ends")
    )
    keyed_df = docs.select(row_key().alias("key"), "text")
    return materialize(
        keyed_df.mapInArrow(extract_excerpts, f"key {ROW_KEY_TYPE}, {array_fields}"),
        "excerpts",
    )


def _select_join_seeds(items: DataFrame, settings: TilingSettings) -> DataFrame:
    """Select each item's seeds to use as join keys, with ``reach``, an upper bound on the words they cover.

    A phrase shared by many items would pair all of them with every document that contains it. Each item's
    most frequent seeds are therefore excluded from the join, provided the words they cover (``unjoined``)
    cannot meet the threshold alone. Every leak must then contain a remaining seed, so none is missed.
    """
    ngram_size = settings.min_match
    min_coverage = settings.min_coverage
    seeds = items.select("item", posexplode("seeds").alias("position", "seed"))
    seed_counts = prepare_lookup_table(
        seeds.groupBy("seed").agg(count("*").alias("uses")).filter("uses > 1"),
        "common-seeds",
    )
    seeds_by_item = (
        seeds.join(seed_counts, "seed", "left")
        .fillna(1, ["uses"])
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("position", "seed", "uses"))).alias("seeds")
        )
        .withColumn("length", size("seeds") + ngram_size - 1)
    )
    covering_seed_counts = f"slice(seeds, greatest(word - {ngram_size - 1}, 1), least(word, {ngram_size})).uses"
    word_uses = sort_array(
        expr(
            f"transform(sequence(1, length), word -> array_max({covering_seed_counts}))"
        ),
        asc=False,
    )
    join_seeds = (
        seeds_by_item.withColumn("word_uses", word_uses)
        .withColumn(
            "cutoff",
            expr(f"word_uses[greatest(int(length * {min_coverage!r}D) - 1, 0)]"),
        )
        .select(
            "item",
            "length",
            "cutoff",
            expr("array_position(word_uses, cutoff) - 1 AS unjoined"),
            "seeds",
        )
        .select("item", "length", "cutoff", "unjoined", inline("seeds"))
        .filter("uses <= cutoff")
        .groupBy("seed", "item", "length", "unjoined")
        .agg((count("*") * ngram_size).alias("reach"))
    )
    return prepare_lookup_table(join_seeds, "joined-seeds")


def _tile_candidate_pairs(pairs: DataFrame, min_match: int) -> DataFrame:
    def to_row_arrays(column: pa.Array) -> list[np.ndarray]:
        offsets, values = from_list_array(column)
        return np.split(values, offsets[1:-1])

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coverage, spans = [], []
            for pattern, words, starts, ends in zip(
                *map(to_row_arrays, batch.columns[2:]), strict=True
            ):
                tiles = greedy_tiles(
                    pattern.view(np.uint64), words.view(np.uint64), min_match
                )
                coverage.append(sum(tile.length for tile in tiles) / len(pattern))
                spans.append(
                    sorted(
                        (starts[word_index], ends[word_index + length - 1])
                        for _, word_index, length in tiles
                    )
                )
            columns = [
                *batch.columns[:2],
                pa.array(coverage, pa.float64()),
                pa.array(spans, _SPANS_TYPE),
            ]
            yield pa.record_batch(columns, ["key", "item_id", "coverage", "spans"])

    result_fields = "coverage double, spans array<struct<start: bigint, end: bigint>>"
    return pairs.mapInArrow(
        tile_batches,
        f"key {ROW_KEY_TYPE}, item_id {dict(pairs.dtypes)['item_id']}, {result_fields}",
    )
