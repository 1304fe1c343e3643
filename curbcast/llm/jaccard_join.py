"""Self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

Exact duplicates are first collapsed into one node. Nodes that share a band hash are candidates. They
are partitioned into blocks of bounded size, and a node's text is shuffled once to each *tile* (a pair
of blocks) in which it has a candidate. Each tile compares full n-gram sets and returns link counts
and a spanning forest instead of the matching pairs. A bucket of any size is therefore fully verified,
with the work split into evenly sized tasks.

Deduplication needs the duplicate classes but not the link counts. In that case, each block of an
oversized bucket is first compared with its neighbours on a ring, which groups near-duplicates into a
cluster (the ``clan`` column) at linear cost. Only tiles within a single cluster are skipped, since
they cannot change any class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from curbcast.llm.arrays import (
    chunk_bounds,
    from_matrix,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    to_strings,
    iter_text_chunks,
)
from curbcast.llm.components import connected_components, local_connected_components
from curbcast.llm.runtime import (
    ROW_KEY_TYPE,
    prepare_lookup_table,
    row_key,
    ship_package,
    materialize,
    left_join_as_struct,
)
from curbcast.llm.words import NON_SPACE, Words, character_codes

# Every text counts as at least this many words, which bounds both the text count and the word count of a block.
_WORDS_PER_BLOCK_SLOT = 1024
_NGRAMS_PER_MATMUL = 4096
_NO_CLUSTER = -1


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and LSH parameters for the join.

    ``recall`` is the probability that a pair at exactly ``threshold`` becomes a candidate; it rises
    steeply above the threshold. ``block_size`` is the number of typical-length texts per block.
    """

    ngram_size: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_size: int = 512

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) that meets the target recall within ``max_hashes``."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows
            bands = (
                1
                if collision_prob == 1
                else math.log1p(-self.recall) / math.log1p(-max(collision_prob, 1e-300))
            )
            if math.ceil(bands) * rows <= self.max_hashes:
                return math.ceil(bands), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot give a recall of {self.recall} at {self.threshold}"
        )


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size`` and ``links``.

    Two documents are linked if the Jaccard similarity of their n-gram sets is at least ``threshold``.
    Words are split on whitespace and compared case-insensitively. ``links`` counts the other documents
    linked to this one. A class is a connected component of the links, identified by its smallest id.

    A text shorter than an n-gram is treated as a single n-gram, so it links only to exact duplicates,
    and all texts without words are duplicates of each other. A null text has no links. Long texts are
    not truncated. Repeated rows are linked as exact duplicates. A class whose ids are all null has a
    null ``class_id``. Empty input produces empty output.
    """
    signatures = _compute_signatures(docs, settings)
    nodes = _nodes(signatures)
    classes = _build_duplicate_classes(
        nodes, _find_all_links(docs, _find_lsh_candidates(nodes), settings)
    )
    return signatures.join(classes, "fingerprint", "left").select(
        "key.doc_id",
        coalesce("keeper", "key")["doc_id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("links", lit(0)).alias("links"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each ``jaccard_join`` class.

    The schema is unchanged, and all rows with a null text are kept. Ties on the smallest id are broken
    by a hash of the text; if the text is also identical, an arbitrary one of those rows is kept.
    """
    signatures = _compute_signatures(docs, settings)
    nodes = _nodes(signatures)
    classes = _build_duplicate_classes(
        nodes, _find_spanning_links(docs, _find_lsh_candidates(nodes), settings)
    )
    duplicate_keys = prepare_lookup_table(
        signatures.join(classes, "fingerprint")
        .groupBy("key", "keeper")
        .agg(count("*").alias("rows"))
        .filter("key <> keeper OR rows > 1")
        .select("key", when(col("key") == col("keeper"), col("key")).alias("repeated")),
        "duplicates",
    )
    joined, duplicate_col = left_join_as_struct(docs, duplicate_keys, row_key())
    deduplicated = joined.filter(col(duplicate_col).isNull())
    if not duplicate_keys.filter("repeated IS NOT NULL").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(col(duplicate_col)["repeated"].isNotNull()).dropDuplicates(
                [duplicate_col]
            )
        )
    return deduplicated.drop(duplicate_col)


def _words(texts: pa.Array | pa.ChunkedArray) -> Words:
    return Words(to_strings(texts), character_codes(NON_SPACE))


def _compute_signatures(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each row's key, 128-bit fingerprint of its words, word count and LSH band hashes."""
    ship_package(docs.sparkSession)
    bands, rows_per_band = settings.banding()
    multipliers = mix64(
        np.arange(1, bands * rows_per_band + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _words(chunk["text"])
            offsets, ngrams = words.ngrams(settings.ngram_size, whole_if_shorter=True)
            ngrams32 = ngrams.astype(np.uint32)
            minhashes = np.stack(
                [
                    np.minimum.reduceat(ngrams32 * factor, offsets[:-1])
                    for factor in multipliers
                ],
                axis=1,
            )
            buckets = mix64(np.arange(1, bands + 1, dtype=np.uint64))
            for band_row in np.hsplit(minhashes, rows_per_band):
                buckets = mix64(buckets + band_row)
            digests = [
                xxhash.xxh3_128_digest(words.hashes[start:end])
                for start, end in pairwise(words.offsets)
            ]
            fingerprints = pa.array(
                digests,
                pa.binary(),
                mask=chunk["text"].is_null().to_numpy(zero_copy_only=False),
            )
            columns = [
                chunk["key"],
                fingerprints,
                pa.array(words.counts),
                from_matrix(buckets.view(np.int64)),
            ]
            yield pa.record_batch(columns, ["key", "fingerprint", "words", "buckets"])

    schema = (
        f"key {ROW_KEY_TYPE}, fingerprint binary, words bigint, buckets array<bigint>"
    )
    return materialize(
        docs.select(row_key().alias("key"), "text").mapInArrow(hash_batches, schema),
        "signatures",
    )


def _min_key_nulls_last() -> Column:
    return F.min(struct(col("key.doc_id").isNull(), "key"))["key"]


def _nodes(signatures: DataFrame) -> DataFrame:
    """Collapse exact duplicates into one ``node`` per fingerprint, with its smallest key and row count (``copies``)."""
    return materialize(
        signatures.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            _min_key_nulls_last().alias("key"),
            count("*").alias("copies"),
            first("words").alias("words"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "nodes",
    )


def _find_components(found: DataFrame) -> DataFrame:
    return connected_components(
        found.filter("node <> root").selectExpr("node AS a", "root AS b")
    )


def _build_duplicate_classes(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """Return ``fingerprint``, ``keeper``, ``class_size`` and ``links`` for texts with a duplicate or a link in ``found``."""
    linked_nodes = (
        _find_components(found)
        .unionByName(found.select("node", "links"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("component").alias("component"), F.sum("links").alias("links"))
    )
    members = materialize(
        nodes.join(linked_nodes, "node", "left")
        .filter("copies > 1 OR links > 0")
        .selectExpr(
            "fingerprint",
            "key",
            "copies",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS links",
        ),
        "members",
    )
    representatives = members.groupBy("component").agg(
        _min_key_nulls_last().alias("keeper"), F.sum("copies").alias("class_size")
    )
    classes = members.join(
        prepare_lookup_table(representatives, "class-heads"), "component"
    )
    return prepare_lookup_table(
        classes.select("fingerprint", "keeper", "class_size", "links"), "classes"
    )


def _find_lsh_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share LSH ``buckets``, with ``clan`` unassigned and ``home`` the smallest node id in those buckets."""
    entries = nodes.select(
        "node", "key", "copies", "words", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    return materialize(
        entries.join(
            prepare_lookup_table(shared_buckets.drop("size"), "shared-buckets"),
            "bucket",
        )
        .groupBy("node", "key", "copies", "words")
        .agg(F.min("leader").alias("home"), collect_list("bucket").alias("buckets"))
        .withColumn("clan", lit(_NO_CLUSTER).cast("long")),
        "candidates",
    )


def _find_all_links(
    docs: DataFrame, candidates: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Verify all candidate pairs except those within the same cluster."""
    return _verify(
        docs,
        _find_partner_blocks(_assign_blocks(candidates, settings.block_size)),
        settings,
    )


def _find_spanning_links(
    docs: DataFrame, candidates: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find a subset of links sufficient to connect every duplicate class."""
    multi_block_nodes = _assign_blocks(candidates, settings.block_size).filter(
        "blocks > 1"
    )
    if multi_block_nodes.isEmpty():
        return _find_all_links(docs, candidates, settings)
    adjacent_blocks = array_distinct(
        array(_block_at_offset(-1), _block_at_offset(1))
    ).alias("partners")
    ring_links = _verify(
        docs,
        multi_block_nodes.select("node", "key", "copies", "block", adjacent_blocks),
        settings,
    )
    components = materialize(_find_components(ring_links), "ring-components")
    large_components = (
        components.groupBy("component")
        .count()
        .filter(col("count") > settings.block_size // 2)
        .select("component")
    )
    clusters = components.join(
        prepare_lookup_table(large_components, "clans"), "component"
    )
    regrouped = candidates.join(clusters, "node", "left").withColumns(
        {name: coalesce("component", name) for name in ("home", "clan")}
    )
    return ring_links.union(
        _find_all_links(
            docs, materialize(regrouped.drop("component"), "candidates"), settings
        )
    )


def _assign_blocks(candidates: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each (``home``, ``clan``) group into as many ``blocks`` as its size requires."""
    total_slots = F.sum(greatest(col("words") / _WORDS_PER_BLOCK_SLOT, lit(1.0)))
    block_counts = candidates.groupBy("home", "clan").agg(
        ceil(total_slots / block_size).alias("blocks")
    )
    return candidates.join(
        prepare_lookup_table(block_counts, "homes"), ["home", "clan"]
    ).withColumn("block", _block_at_offset(0))


def _block_at_offset(offset: int) -> Column:
    """Return the id of the block ``offset`` positions from a node's own, wrapping around within its group."""
    return xxhash64(
        "home", "clan", pmod(pmod(xxhash64("key"), "blocks") + offset, "blocks")
    )


def _find_partner_blocks(blocked_nodes: DataFrame) -> DataFrame:
    """For each node with candidates outside its cluster, return its ``block`` and their blocks as ``partners``."""
    entries = blocked_nodes.select(
        "node", "key", "copies", "block", "clan", explode("buckets").alias("bucket")
    )
    partners_expr = f"flatten(filter(clans, other -> other.clan = {_NO_CLUSTER} OR other.clan <> clan).blocks)"
    bucket_partners = (
        entries.groupBy("bucket", "clan")
        .agg(collect_set("block").alias("blocks"))
        .groupBy("bucket")
        .agg(collect_list(struct("clan", "blocks")).alias("clans"))
        .selectExpr("bucket", "clans", "explode(clans.clan) AS clan")
        .selectExpr("bucket", "clan", f"{partners_expr} AS partners")
        .filter("size(partners) > 0")
    )
    return (
        entries.join(
            prepare_lookup_table(
                bucket_partners, "bucket-blocks", 8 * size("partners")
            ),
            ["bucket", "clan"],
        )
        .groupBy("node", "key", "copies", "block")
        .agg(array_distinct(flatten(collect_list("partners"))).alias("partners"))
    )


def _verify(docs: DataFrame, routes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Verify candidates by exact similarity, returning each linked node's ``links`` count and component ``root`` per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        adjacency = (
            pairwise_jaccard(tile["text"], settings.ngram_size) >= settings.threshold
        )
        np.fill_diagonal(adjacency, False)
        if tile["low"][0] != tile["high"][0]:
            adjacency &= blocks[:, None] != blocks
        link_counts = adjacency @ copies
        roots = nodes[local_connected_components(len(nodes), *np.nonzero(adjacency))]
        return pa.table(
            {
                "node": nodes[link_counts > 0],
                "links": link_counts[link_counts > 0],
                "root": roots[link_counts > 0],
            }
        )

    routes = prepare_lookup_table(routes, "routes", 8 * size("partners"))
    texts = (
        docs.select(row_key().alias("key"), "text")
        .join(routes, "key")
        .dropDuplicates(["node"])
    )
    return materialize(
        texts.select(
            "node", "copies", "block", "text", explode("partners").alias("partner")
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("low", "high")
        .applyInArrow(verify_tile, "node bigint, links bigint, root bigint"),
        "links",
    )


def pairwise_jaccard(texts: pa.Array | pa.ChunkedArray, ngram_size: int) -> np.ndarray:
    """Compute exact pairwise n-gram Jaccard similarities for a small batch of texts, using incidence matrix products."""
    chunks = [
        _words(texts[start:end]).ngrams(ngram_size, whole_if_shorter=True)
        for start, end in chunk_bounds(texts)
    ]
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(bounds) for bounds, _ in chunks])
    )
    num_texts = len(texts)
    ngrams = np.concatenate([hashes for _, hashes in chunks])
    entries = np.sort(
        np.unique(ngrams, return_inverse=True)[1] * num_texts
        + offsets_to_segment_ids(offsets)
    )
    ngram_ids, text_ids = np.divmod(entries[run_offsets(entries)[:-1]], num_texts)
    set_sizes = np.bincount(text_ids, minlength=num_texts)

    is_shared = np.bincount(ngram_ids) > 1
    column_ids = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    text_ids = text_ids[is_shared[ngram_ids]]
    intersections = np.zeros((num_texts, num_texts))
    for start, end in pairwise(run_offsets(column_ids // _NGRAMS_PER_MATMUL)):
        incidence = np.zeros(
            (num_texts, column_ids[end - 1] - column_ids[start] + 1), np.float32
        )
        incidence[text_ids[start:end], column_ids[start:end] - column_ids[start]] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)
