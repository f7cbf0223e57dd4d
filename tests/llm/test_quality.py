"""Test the quality classifier on held-out labels, and shrinkage on sites with known rates."""

import os
import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col

from reviewmill.llm.quality import classify_quality, url_levels, with_site_rate
from reviewmill.llm.recipes import classify_document_quality
from reviewmill.llm.text_evidence import fit_classifiers
from reviewmill.operators.staging import create_small_table
from reviewmill.sources.tables import read_balanced, read_table
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    drop_null_doc_ids,
    generate_text,
    words,
)
from tests.support.compare import assert_rows_equal, index_by_key, collect_records

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
BINARY_LABEL_SCHEMA = "doc_id bigint, fine boolean"
VOTE_SCHEMA = "host int, path int, truth double, vote double"


def compute_site_rates(spark, votes: list[tuple]) -> list[dict]:
    votes_df = create_small_table(spark, votes, VOTE_SCHEMA)
    return collect_records(
        with_site_rate(votes_df, ["host", "path"], col("vote"), "rate")
    )


def test_drops_low_quality_and_toxic_and_keeps_clean_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels_df = read_table(spark, data_dir, "labels")
    is_held_out = col("doc_id") % 3 == 0
    predictions_df = classify_document_quality(
        read_balanced(spark, data_dir, "documents"), labels_df.filter(~is_held_out)
    )
    held_out_rows = collect_records(
        predictions_df.join(labels_df.filter(is_held_out), "doc_id")
    )
    clean_keep_rate = mean(
        row["kept"] for row in held_out_rows if row["quality"] and not row["toxic"]
    )
    junk_keep_rate = mean(row["kept"] for row in held_out_rows if not row["quality"])
    toxic_keep_rate = mean(row["kept"] for row in held_out_rows if row["toxic"])
    assert (
        clean_keep_rate > 0.99 and junk_keep_rate < 0.05 and toxic_keep_rate < 0.05
    ), (clean_keep_rate, junk_keep_rate, toxic_keep_rate)


def test_detects_unseen_variant_of_indicator_term_despite_punctuation(spark):
    # The toxic term and its suffixes are synthetic, and each suffix occurs only once.
    texts = [
        f"{generate_text(i, 30)} {f'wretch{i}' if i % 4 == 0 else 'sha'}"
        for i in range(400)
    ]
    texts += [
        f"{generate_text(400, 30)} (wretchish)",
        f"{generate_text(401, 30)} (wrenish)",
    ]
    documents_df = create_documents_df(
        spark, [make_document(*case) for case in enumerate(texts)]
    )
    labels_df = create_small_table(
        spark, [(i, i % 4 > 0) for i in range(400)], BINARY_LABEL_SCHEMA
    )
    predictions_df = classify_quality(
        documents_df, fit_classifiers(documents_df, labels_df), ["source"]
    )
    predictions_by_id = index_by_key(collect_records(predictions_df), "doc_id")
    assert not predictions_by_id[400]["kept"] and predictions_by_id[401]["kept"]


def test_spurious_indicator_terms_do_not_reject_documents(spark):
    rng = random.Random(2)
    documents_df = create_documents_df(
        spark, [make_document(i, generate_text(i, 300)) for i in range(600)]
    )
    labels = [(i, rng.random() > 0.33) for i in range(600)]
    classifiers = fit_classifiers(
        documents_df, create_small_table(spark, labels, BINARY_LABEL_SCHEMA)
    )
    assert len(classifiers["fine"].telltales) > 20
    assert (
        mean(
            row["kept"]
            for row in collect_records(
                classify_quality(documents_df, classifiers, ["source"])
            )
        )
        > 0.97
    )


def test_site_prior_decides_only_ambiguous_texts(spark):
    def generate_junk_text(seed: int) -> str:
        return generate_text(seed, 40).upper().replace(" ", "!! ")

    ambiguous_text = generate_text(0, 20) + generate_junk_text(0)[:150]
    texts_by_site = {
        "good": [generate_text(seed, 40) for seed in range(200)]
        + [generate_junk_text(1)],
        "bad": [generate_junk_text(seed) for seed in range(200, 400)]
        + [generate_text(1, 40)],
        "mixed": [ambiguous_text] * 80,
    }
    cases = [
        (text, "en", site)
        for site, site_texts in texts_by_site.items()
        for text in site_texts
    ]
    labels = [True] * 200 + [False] * 201 + [True] + [False, True] * 40
    cases += [(ambiguous_text, "en", site) for site in ("good", "bad", "new")]
    documents_df = create_documents_df(
        spark, [make_document(i, *case) for i, case in enumerate(cases)]
    )
    labels_df = create_small_table(spark, list(enumerate(labels)), BINARY_LABEL_SCHEMA)
    predictions_df = classify_quality(
        documents_df, fit_classifiers(documents_df, labels_df), ["source", "lang"]
    )
    predictions_by_id = index_by_key(collect_records(predictions_df), "doc_id")

    good_site_row, bad_site_row, new_site_row = (
        predictions_by_id[len(labels) + i] for i in range(3)
    )
    assert (
        good_site_row["fine_text"]
        == bad_site_row["fine_text"]
        == pytest.approx(0.5, abs=0.2)
    )
    assert good_site_row["kept"] and not bad_site_row["kept"]
    assert new_site_row["fine_site"] == pytest.approx(0.5, abs=0.05)
    assert not predictions_by_id[200]["kept"] and predictions_by_id[401]["kept"]


def test_shrinkage_has_lower_mse_than_raw_and_global_rates(spark):
    rng, votes = random.Random(0), []
    for host in range(150):
        host_rate = rng.betavariate(4, 2)
        for path in range(rng.randint(1, 6)):
            true_rate = rng.betavariate(15 * host_rate, 15 * (1 - host_rate))
            n_votes = rng.choice([2, 3, 5, 40])
            votes += [
                (host, path, true_rate, float(rng.random() < true_rate))
                for _ in range(n_votes)
            ]
    rate_rows = [tuple(row.values()) for row in compute_site_rates(spark, votes)]
    host, path, true_rate, vote, rate = np.array(rate_rows).T
    site = (host * 10 + path).astype(int)
    raw_rate = (np.bincount(site, vote)[site] - vote) / (np.bincount(site)[site] - 1)
    shrinkage_mse, raw_mse, global_mse = (
        np.mean((estimate - true_rate) ** 2)
        for estimate in (rate, raw_rate, vote.mean())
    )
    assert shrinkage_mse < 0.5 * raw_mse and shrinkage_mse < 0.25 * global_mse


def test_sites_with_equal_true_rates_shrink_to_global_rate(spark):
    rng = random.Random(1)
    votes = [(i % 50, i % 150, 0.7, float(rng.random() < 0.7)) for i in range(6000)]
    rates = compute_site_rates(
        spark, [*votes, (None, None, 0.7, 0.0), (99, 0, 0.7, None)]
    )
    assert [row["rate"] for row in rates] == pytest.approx([0.7] * 6002, abs=0.05)


def test_drops_only_blank_documents_without_usable_labels(spark, awkward, awkward_rows):
    unusable_labels = [(500, 1, None), (500, 1, None), (None, 0, 1), (7777, 0, 1)]
    labels_df = create_small_table(spark, unusable_labels, LABEL_SCHEMA)
    expected = [
        {**row, "kept": bool(words(row["text"]))}
        for row in drop_null_doc_ids(awkward_rows)
    ]
    assert_rows_equal(
        classify_document_quality(awkward, labels_df).select("doc_id", "kept"), expected
    )


def test_edge_case_documents_get_valid_probabilities(spark, awkward, awkward_rows):
    labels = [(row["doc_id"], i % 2, i % 3 // 2) for i, row in enumerate(awkward_rows)]
    predictions_df = classify_document_quality(
        awkward, create_small_table(spark, labels, LABEL_SCHEMA)
    )
    predictions = collect_records(predictions_df.drop("doc_id"))
    assert len(predictions) == len(drop_null_doc_ids(awkward_rows))
    assert all(0 <= value <= 1 for row in predictions for value in row.values())


def test_url_levels_extracts_host_and_first_directory(spark):
    urls = [
        "https://WWW.Example.org/de/a/b?x=1",
        "http://example.org/index",
        "not a url",
        None,
    ]
    urls_df = create_small_table(spark, [(url,) for url in urls], "url string")
    expected = [("example.org", "de"), ("example.org", ""), (None, None), (None, None)]
    assert urls_df.select(*url_levels("url")).collect() == expected
