"""Train the content extraction model on labelled pages and apply it to a crawl."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from curbcast.llm.arrays import (
    chunk_bounds,
    from_list_array,
    to_strings,
    iter_text_chunks,
    to_list_array,
)
from curbcast.llm.html import tree_crf
from curbcast.llm.html.dom import Forest, Role, parse_pages
from curbcast.llm.html.features import (
    FEATURE_COUNT,
    VALUES_PER_FEATURE,
    extract_node_features,
)
from curbcast.llm.runtime import sample_by_hash, ship_package, materialize

_NUM_WEIGHT_TABLES = FEATURE_COUNT * VALUES_PER_FEATURE
_FOREST_CHUNK_BYTES = 1 << 20
_TREE_SCHEMA = "page bigint, features array<smallint>, rise array<bigint>, depths array<bigint>, states array<bigint>"


def fit_content_model(labelled_df: DataFrame, max_pages: int = 2000) -> np.ndarray:
    """Fit the weights for ``extract_main_text`` from ``html`` and its main ``text`` (one block per line).

    Executors convert the pages to feature trees, and the model is fitted on a hash-based sample of
    up to ``max_pages`` of them. Rows with a null in either column are dropped. With no training
    pages, the weights are all zero and the model predicts no content.
    """
    ship_package(labelled_df.sparkSession)

    def build_feature_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, "html", _FOREST_CHUNK_BYTES):
            forest = parse_pages(to_strings(chunk["html"]))
            offsets = np.append(forest.roots, len(forest.texts))
            yield pa.record_batch(
                {
                    "page": chunk["page"],
                    "features": to_list_array(
                        offsets * FEATURE_COUNT, extract_node_features(forest).ravel()
                    ),
                    "rise": to_list_array(
                        offsets, np.arange(offsets[-1]) - forest.parents
                    ),
                    "depths": to_list_array(offsets, forest.depths),
                    "states": to_list_array(
                        offsets, _label_node_states(forest, to_strings(chunk["text"]))
                    ),
                }
            )

    pages_df = (
        labelled_df.select("html", "text")
        .dropna()
        .withColumn("page", xxhash64("html", "text"))
    )
    trees = sample_by_hash(
        materialize(
            pages_df.mapInArrow(build_feature_trees, _TREE_SCHEMA), "page-trees"
        ),
        col("page"),
        max_pages,
    ).toArrow()
    if not len(trees):
        return np.zeros((_NUM_WEIGHT_TABLES, tree_crf.NUM_STATES, tree_crf.NUM_STATES))
    features, parent_offsets, depths, states = (
        from_list_array(column)[1] for column in trees.columns[1:]
    )
    return tree_crf.fit_weights(
        features.reshape(len(parent_offsets), -1),
        np.arange(len(parent_offsets)) - parent_offsets,
        depths,
        states,
        _NUM_WEIGHT_TABLES,
    )


def extract_main_text(
    pages_df: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the main content extracted from each row's full ``html``.

    Text blocks whose marginal probability of being content exceeds ``threshold`` are joined in
    document order, one per line. Null pages, empty pages and pages without content yield an empty
    string. Malformed markup is tolerated, duplicate rows yield the same text, and empty input
    returns an empty DataFrame. No shuffle is required.
    """
    ship_package(pages_df.sparkSession)
    broadcast_weights = pages_df.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in chunk_bounds(batch, _FOREST_CHUNK_BYTES):
                forest = parse_pages(to_strings(batch[start:end]))
                potentials = tree_crf.log_potentials(
                    broadcast_weights.value, extract_node_features(forest)
                )
                _, marginals = tree_crf.sum_product(
                    potentials, forest.parents, forest.depths
                )
                is_content = (
                    (marginals[:, tree_crf.CONTENT] > threshold)
                    & (forest.roles == Role.TEXT)
                ).tolist()
                page_slices = (
                    slice(*bounds)
                    for bounds in pairwise([*forest.roots.tolist(), len(is_content)])
                )
                yield pa.array(
                    [
                        "\n".join(
                            compress(forest.texts[page_slice], is_content[page_slice])
                        )
                        for page_slice in page_slices
                    ]
                )

    return pages_df.withColumn("text", extract.asNondeterministic()("html"))


def _label_node_states(forest: Forest, main_texts: list[str]) -> np.ndarray:
    """Return the target CRF state of each node.

    Text blocks that match a line of the main text are content, as are their ancestors up to the
    article container. Nodes above the container are wrappers, and the rest are boilerplate.
    """
    lines_by_page = [
        {" ".join(line.split()) for line in text.split("\n")} - {""}
        for text in main_texts
    ]
    page_ids = forest.pages
    content_counts = forest.below(
        np.array(
            [
                text in lines_by_page[page_id]
                for text, page_id in zip(forest.texts, page_ids, strict=True)
            ]
        )
    )
    states = np.where(content_counts > 0, tree_crf.CONTENT, tree_crf.BOILERPLATE)
    contains_all_content = (content_counts > 0) & (
        content_counts == content_counts[forest.roots[page_ids]]
    )
    states[
        forest.parents[
            contains_all_content & (forest.roles >= Role.CELL) & (forest.depths > 0)
        ]
    ] = tree_crf.WRAPPER
    states[forest.below(states == tree_crf.WRAPPER) > 0] = tree_crf.WRAPPER
    return states
