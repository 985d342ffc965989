import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retailmart.llm.frames import read_table, store
from retailmart.llm.token_files import read_token_files
from tests.compare import assert_same_rows
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table
from tests.llm.test_token_files import expected_listing

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
TOXIC = set(range(1000, 1040))
COPIES = {2000, 2001}
CONTAMINATED = {3000}


@pytest.fixture
def planted(spark, tmp_path) -> str:
    """Write a corpus with one dominant source, edge-case rows and documents that each stage must drop."""
    benchmark_text = generate_text(7777, 40)
    rows = [(i, generate_text(i, 80), "web" if i % 9 else "books") for i in range(360)]
    # Made-up words stand in for toxic terms.
    rows += [
        (i, f"{generate_text(i, 40)} zork {generate_text(-i - 1, 40)} grue", "web")
        for i in TOXIC
    ]
    rows += [
        (2000, rows[5][1].upper(), "web"),
        (2001, f"{rows[6][1]} and more", "books"),
    ]
    rows += [
        (3000, f"{generate_text(3000, 200)} {benchmark_text}", "web"),
        (3001, f"{generate_text(3001, 2000)} {benchmark_text}", "web"),
    ]
    rows += [
        *((4000 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "no id", None),
        rows[1],
    ]
    tables = {
        "documents": support.with_conflicting_columns(
            table(spark, rows, DOCUMENTS_SCHEMA), "score", "slot", "n_words", "ids"
        ),
        "labels": table(
            spark,
            [(i, int(i in TOXIC)) for i in (*range(200), *TOXIC)],
            "doc_id long, toxic int",
        ),
        "benchmark": table(spark, [(0, benchmark_text)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_pipeline_drops_expected_documents_per_stage_and_tokenizes_the_rest(
    spark, planted
):
    docs = read_table(spark, planted, "documents")
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = store(stage(spark, docs, planted))
        input_rows = set(docs.collect())
        output_rows = set(filtered_df.collect())
        assert filtered_df.dtypes == docs.dtypes and output_rows <= input_rows
        dropped_by_stage.append(input_rows - output_rows)
        docs = filtered_df
    assert [{row.doc_id for row in rows} for rows in dropped_by_stage[:3]] == [
        TOXIC,
        COPIES,
        CONTAMINATED,
    ]
    source_counts = dict(docs.groupBy("source").count().collect())
    assert (
        source_counts[None] == len(EDGE_CASE_TEXTS) + 1
        and 2 < source_counts["web"] / source_counts["books"] < 4
    )
    mixed_rows = docs.orderBy("doc_id").select("doc_id", "text").collect()
    assert_same_rows(corpus_pipeline.run(spark, planted), expected_listing(mixed_rows))


def test_single_null_source_row_has_little_effect_on_mixture_size(spark):
    source_expr = "IF(id % 3 = 0, 'web', concat('src', id % 19)) AS source"
    docs = spark.range(200_000).selectExpr("id AS doc_id", "'' AS text", source_expr)
    docs_with_null_source = docs.union(table(spark, [(-1, "", None)], DOCUMENTS_SCHEMA))
    count_before, count_after = (
        corpus_pipeline.mix_sources(spark, df, "").count()
        for df in (docs, docs_with_null_source)
    )
    assert count_before > 150_000 and abs(count_after - count_before) < 200, (
        count_before,
        count_after,
    )


def test_every_stage_handles_empty_input(spark, generated_exports):
    empty_df = read_table(spark, generated_exports, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert store(stage(spark, empty_df, generated_exports)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, planted, generated_exports, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    failing_predicate = F.raise_error("stopped halfway").isNull()

    def patch_filter_stages(**predicates):
        filter_stages = [
            (name, lambda _, docs, __, predicate=predicate: docs.filter(predicate))
            for name, predicate in predicates.items()
        ]
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [*filter_stages, corpus_pipeline.STAGES[-1]]
        )

    patch_filter_stages(first="doc_id BETWEEN 2 AND 9", second=failing_predicate)
    with pytest.raises(Exception, match="stopped halfway"):
        corpus_pipeline.run(spark, planted, str(output_dir))
    assert sorted(entry.name for entry in output_dir.glob("[!.]*")) == [
        "_SOURCE",
        "first",
    ]

    patch_filter_stages(first=failing_predicate, second="doc_id > 6")
    corpus_pipeline.main([planted, str(output_dir)])
    assert_same_rows(
        read_token_files(spark, str(output_dir / "token_output")).select("doc_id"),
        [(7,), (8,), (9,)],
    )
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run(spark, generated_exports, str(output_dir))
