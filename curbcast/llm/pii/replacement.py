"""Assign a unique surrogate to each PII entity in a corpus and rewrite the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    octet_length,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from curbcast.llm.pii.entities import find_mentions, build_mention_pattern
from curbcast.llm.pii.surrogates import generate_surrogate, apply_mention_format
from curbcast.llm.runtime import (
    prepare_lookup_table,
    row_key,
    materialize,
    left_join_as_struct,
)

MAX_ATTEMPTS = 60


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add their count as ``replacements``.

    Covers names, email and IP addresses, phone, card, account and social security numbers, and
    access keys. All mentions of an entity get the same surrogate across documents and formats, and
    no two entities share one. Anyone with ``key`` can test guesses against the output, so keep it
    secret. The raw mentions are written to shared storage while the job runs.

    Null, empty and PII-free texts are returned unchanged, and long texts are not truncated. Duplicate
    rows are rewritten identically, ids may be null, and empty input produces empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    mentions = materialize(
        find_mentions(docs.select(row_key().alias("key"), "text")), "mentions"
    )
    surrogates = assign_surrogates(mentions.select("kind", "value").distinct(), key)
    replacement = concat(
        "lead", apply_mention_format(col("written"), col("kind"), col("surrogate"))
    )
    edits = (
        mentions.join(
            prepare_lookup_table(
                surrogates, "surrogates", 2 * octet_length("surrogate")
            ),
            ["kind", "value"],
        )
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("position", replacement.alias("text"))))[
                "text"
            ].alias("texts"),
            collect_set(
                when(col("kind").isin("given_name", "surname"), col("written"))
            ).alias("names"),
        )
    )
    row_bytes = octet_length(concat_ws(" " * 16, "texts", "names"))
    joined, edits_col = left_join_as_struct(
        docs, prepare_lookup_table(edits, "edits", row_bytes), row_key()
    )
    replacements = col(edits_col)["texts"]
    non_pii_spans = split("text", build_mention_pattern(col(edits_col)["names"]))
    rewritten = array_join(
        zip_with(
            non_pii_spans,
            replacements,
            lambda span, surrogate: concat_ws("", span, surrogate),
        ),
        "",
    )
    return joined.withColumns(
        {
            "text": when(replacements.isNull(), col("text")).otherwise(rewritten),
            "replacements": coalesce(array_size(replacements), lit(0)),
        }
    ).drop(edits_col)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a unique ``surrogate`` to distinct ``entities`` (``kind``, ``value``).

    A candidate collides if it equals a real value of the same kind, is already assigned, or is also
    generated for a smaller value in the same attempt. Entities with a collision are retried. Given
    names come from a fixed list that a corpus may exhaust, so they are permuted within that list
    and need no collision check.
    """
    entities = pending = materialize(entities, "entities")
    real_values = entities.filter("kind <> 'given_name'").selectExpr(
        "kind", "value AS surrogate"
    )
    assigned = entities.limit(0).withColumn("surrogate", col("value"))
    for attempt in range(MAX_ATTEMPTS):
        if pending.isEmpty():
            return assigned
        candidates = pending.select(
            "kind", "value", generate_surrogate(col("kind"), col("value"), key, attempt)
        )
        candidates = materialize(candidates.toDF("kind", "value", "surrogate"), "draws")
        accepted = materialize(
            candidates.groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
            .join(
                real_values.unionByName(assigned.drop("value")),
                ["kind", "surrogate"],
                "left_anti",
            ),
            "assigned",
        )
        assigned = assigned.unionByName(accepted)
        pending = candidates.join(accepted, ["kind", "value"], "left_anti")
    raise RuntimeError(
        f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )
