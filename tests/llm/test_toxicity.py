"""Tests for the toxicity classifier. The abusive sentences and words are synthetic test data."""

import numpy as np
import pytest

from curbcast.execution import small_table
from curbcast.llm import queries
from curbcast.llm.toxicity.classifier import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from curbcast.llm.toxicity.features import (
    FEATURES,
    PASSAGE_WORDS,
    extract_dense_features,
)
from curbcast.llm.toxicity.lexicon import NUM_FOLDS, Lexicon, normalise_words
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_clashing_columns_survive,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_pandas, assert_same_rows, run_sql, collect_sorted_tuples

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_TEXT = "zzyxa zzyxo"


def extract_features(*texts):
    empty_lexicon = Lexicon(np.zeros(0, np.int64), np.zeros((0, 1)))
    return [
        dict(zip(FEATURES, row))
        for row in extract_dense_features(
            list(texts), empty_lexicon, np.zeros(len(texts), int)
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a synthetic corpus in which every fifth document is toxic.

    The toxic words share one invented stem, and the first document has 50 duplicates.
    """
    docs = [
        (
            n,
            generate_text(n, 20)
            + f" zzyx{generate_text(n, 1)} {TOXIC_TEXT}" * (n % 5 == 0),
        )
        for n in range(300)
    ]
    docs += [(1000 + 5 * n, docs[0][1]) for n in range(50)] + [
        (301, None),
        (302, ""),
        (None, TOXIC_TEXT),
        docs[1],
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id, _ in docs if doc_id is not None
    ]
    labels += [(0, 0), (1, None), (None, 1), (9999, 1)]
    docs, labels = (
        with_clashing_columns(small_table(spark, *args))
        for args in ((docs, DOCS_SCHEMA), (labels, LABELS_SCHEMA))
    )
    return fit_toxicity(docs, labels, ToxicitySettings(trees=5))


def test_features_measure_direct_address_capitalisation_and_obfuscation():
    targeted, untargeted, obfuscated, empty = extract_features(
        "YOU big IDIOT!!", "idiot", "1d10t $tupid a b c noooo", ""
    )
    assert (
        targeted["insult_density"],
        targeted["address_proximity"],
        targeted["addressed_terms"],
    ) == (1 / 3, 0.5, 1)
    assert (
        targeted["capital_rate"],
        targeted["exclamation_rate"],
        targeted["punctuation_rate"],
    ) == (0.5, 0.125, 0.125)
    assert (untargeted["strong_terms"], untargeted["address_proximity"]) == (1, 0)
    assert (obfuscated["obfuscated_terms"], obfuscated["obfuscated_word_rate"]) == (
        2,
        2 / 6,
    )
    assert (obfuscated["spaced_letter_rate"], obfuscated["stretched_letter_rate"]) == (
        1 / 6,
        2 / 25,
    )
    assert not any(empty.values())
    assert not any(extract_features("")[0].values())


def test_max_passage_density_ignores_text_length_and_does_not_span_texts():
    padding = "word " * (PASSAGE_WORDS - 2)
    texts = [
        f"idiot {padding} fool",
        f"idiot {padding} word fool",
        "fool",
        "",
        f"{padding * 50} idiot fool",
    ]
    assert [
        row["insult_passage_density"] * PASSAGE_WORDS
        for row in extract_features(*texts)
    ] == [2, 1, 1, 0, 2]


def test_lexicon_excludes_words_specific_to_heavily_duplicated_text(model):
    term_hashes = normalise_words([f"{TOXIC_TEXT} {generate_text(0, 20)}"]).hashes.view(
        np.int64
    )
    weights = model.lexicon.weigh(term_hashes, np.full(len(term_hashes), NUM_FOLDS))
    assert weights[:2].min() > 0.8
    assert weights[2:].max() == 0


def test_scores_edge_case_rows_on_full_text(table, model):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(-3, 40_000)),
        (4, f"{generate_text(-3, 40_000)} {TOXIC_TEXT}"),
    ]
    rows += [(None, f"{generate_text(-5, 20)} {TOXIC_TEXT.upper()}!")] * 2
    docs_df = with_clashing_columns(table(rows, DOCS_SCHEMA)).selectExpr(
        "*", "'own' AS toxicity"
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_toxicity(docs_df, model), "doc_id", "toxicity"
        )
    ]
    assert [score >= 0.5 for score in scores] == [False] * 3 + [True] * 3
    assert 0 <= scores[0] == scores[1] < scores[4] == scores[5] <= 1
    assert_clashing_columns_survive(score_toxicity(docs_df, model))
    assert collect_sorted_tuples(drop_toxic(docs_df, model)) == collect_sorted_tuples(
        docs_df.where("doc_id <= 3")
    )
    assert score_toxicity(table([], DOCS_SCHEMA), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_predicts_base_rate_when_a_class_is_missing(table, labels, score):
    docs_df = table([(1, "text")], DOCS_SCHEMA)
    assert collect_sorted_tuples(
        score_toxicity(docs_df, fit_toxicity(docs_df, table(labels, LABELS_SCHEMA))),
        "toxicity",
    ) == [(score,)]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    result_df = queries.toxicity_scores(spark, sample_dir)
    held_out = to_pandas(result_df.where("held_out")).merge(
        run_sql(sample_dir, "FROM labels").to_pandas()
    )
    assert (held_out.predicted == held_out.toxic).mean() >= 0.95
    assert ((held_out.score - held_out.toxic) ** 2).mean() < 0.5 * held_out.toxic.var()

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flip_labels_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    queries.table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flip_labels_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), result_df)
