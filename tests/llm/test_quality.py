"""Test the quality filter against a brute-force reference and held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from cartledger.llm import quality, queries
from cartledger.llm.quality import drop_low_quality, fit_log_ratios, score_quality
from tests.llm import plain
from tests.llm.corpora import (
    make_docs_df,
    generate_text,
    read_sample_rows,
    with_colliding_values,
)
from tests.support import assert_same_rows, get_physical_plan


def test_only_base_rules_apply_without_trusted_documents(spark, odd_rows, odd_docs):
    log_ratios = fit_log_ratios(odd_docs, make_docs_df(spark, [(None, ""), (404, "")]))
    metrics = [plain.compute_quality_metrics(text) for _, text in odd_rows]
    expected = [
        (doc_id, *counts, 0.0, failed, not failed)
        for (doc_id, _), (*counts, failed) in zip(odd_rows, metrics)
    ]
    passing_rows = [
        row for row, row_metrics in zip(odd_rows, metrics) if not row_metrics[-1]
    ]

    assert_same_rows(score_quality(odd_docs, log_ratios), expected)
    assert_same_rows(
        drop_low_quality(odd_docs, log_ratios), with_colliding_values(passing_rows)
    )


def test_sample_metrics_match_reference(spark, sample_dir):
    expected = [
        (doc_id, *plain.compute_quality_metrics(text))
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    assert_same_rows(
        queries.quality_filter_results(spark, sample_dir).drop("kept", "score"),
        expected,
    )


def test_base_rule_boundary_values(spark):
    def make_text(num_filler_words: int) -> str:
        return " ".join(["a b c d e", *map(str, range(num_filler_words)), "a b c d e"])

    rows = [
        (1, make_text(40)),
        (2, make_text(39)),
        (3, " ".join("0123456789")),
        (4, " ".join("123456789")),
    ]
    scored_df = score_quality(make_docs_df(spark, rows), np.zeros(quality.BUCKETS))
    assert {row.doc_id for row in scored_df.filter("kept").collect()} == {1, 3}


def test_predictions_match_held_out_labels(spark, sample_dir):
    docs_df = queries.documents(spark, sample_dir)
    is_held_out = col("doc_id") % 2 == 0
    log_ratios = fit_log_ratios(
        docs_df, queries.trusted_ids(spark, sample_dir).filter(~is_held_out)
    )
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").filter(is_held_out)

    scored_df = (
        score_quality(docs_df, log_ratios)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )

    pass_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_scores_are_independent_of_length_and_join_strategy(spark, monkeypatch):
    spam = "BUY!! NOW$$$ | "
    rows = [
        *((n, generate_text(n, 2000)) for n in range(20)),
        (20, spam * 500),
        (21, spam * 5000),
    ]
    docs_df = make_docs_df(spark, rows)
    trusted_df = make_docs_df(spark, rows[:10] * 2)

    log_ratios = fit_log_ratios(docs_df, trusted_df)
    monkeypatch.setattr(quality, "BROADCAST_IDS", 0)
    assert (fit_log_ratios(docs_df.repartition(3), trusted_df) == log_ratios).all()

    scores = dict(
        score_quality(docs_df, log_ratios).select("doc_id", "score").collect()
    )
    assert scores[20] == pytest.approx(scores[21], rel=0.01)
    assert scores[20] < quality.MIN_SCORE < scores[15]


def test_filter_evaluates_udf_once_without_shuffle(spark, sample_dir):
    docs_df = queries.documents(spark, sample_dir)
    plan = get_physical_plan(drop_low_quality(docs_df, np.zeros(quality.BUCKETS)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
