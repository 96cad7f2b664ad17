"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from unittest.mock import Mock, patch

from pyspark.sql.functions import col, length

from cartledger.llm.tasks import stored
from corpus_pipeline import STAGES, run
from tests.llm.corpora import make_docs_df, generate_text
from tests.support import assert_same_rows


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 1500)) for n in range(40)]
    passage = generate_text("passage", 120)
    injected_rows = [
        (100, " ".join(f"WIN{n}$$$ NOW!!! |" for n in range(900))),
        (101, None),
        (-1, clean_rows[1][1]),
        (102, f"{clean_rows[2][1]} and one more line"),
        (103, f"{generate_text(103, 80)}<{passage}>"),
        (104, f"{generate_text(104, 80)}[{passage}]"),
    ]
    docs_df = make_docs_df(spark, clean_rows + injected_rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.range(20).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    stage_spies = [(name, Mock(wraps=stage)) for name, stage in STAGES]

    with patch("corpus_pipeline.STAGES", stage_spies):
        sequences = run(spark, str(tmp_path)).collect()

    *filtered_dfs, deduplicated_df = (
        stage.call_args.args[1] for _, stage in stage_spies[1:]
    )
    remaining_ids = {doc_id for doc_id, _ in clean_rows + injected_rows}
    for result_df, dropped_ids in zip(
        filtered_dfs, [{100, 101}, {-1}, {102}], strict=True
    ):
        remaining_ids -= dropped_ids
        assert_same_rows(result_df, docs_df.filter(col("doc_id").isin(remaining_ids)))
    expected_texts = [
        *clean_rows,
        (103, f"{generate_text(103, 80)}<>"),
        (104, f"{generate_text(104, 80)}[]"),
    ]
    assert_same_rows(
        deduplicated_df, [(doc_id, text, len(text)) for doc_id, text in expected_texts]
    )
    packed_token_counts = Counter()
    for row in sequences:
        packed_token_counts[row.doc_id] += row.length
    assert (
        packed_token_counts == {row.doc_id: row.doc_tokens for row in sequences}
        and packed_token_counts.keys() == remaining_ids
    )


def test_every_stage_handles_edge_case_inputs(spark, sample_dir, odd_rows, odd_docs):
    *cleaned_dfs, packed_df = (
        stored(stage(spark, odd_docs, sample_dir), name) for name, stage in STAGES
    )

    assert all(df.dtypes == odd_docs.dtypes for df in cleaned_dfs)
    assert all(df.isEmpty() == (not odd_rows) for df in [*cleaned_dfs, packed_df])
