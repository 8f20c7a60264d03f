import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import samples
from tests.llm.samples import to_row_multiset, create_documents_df, generate_text
from tripstar.llm import queries
from tripstar.sources.scratch import materialize

QUERIES = (
    queries.benchmark_contamination,
    queries.suffix_tree_scores,
    queries.bpe_round_trip,
    queries.simhash_groups,
    queries.warc_round_trip,
    queries.deduplicated_lines,
    queries.nearest_vectors,
    queries.toxicity_scores,
    queries.unigram_token_counts,
    queries.quality_resampling,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def without_rows(tmp_path_factory, small_folder):
    folder = tmp_path_factory.mktemp("without_rows")
    for table_name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{small_folder}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{table_name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(spark, without_rows, query):
    assert query(spark, without_rows).collect() == []


def test_each_stage_removes_targeted_content_and_keeps_clean_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    shared_line = generate_text("line", 20)
    texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(40)}
    texts |= {
        40: f"{generate_text(40, 3000)}\n{shared_line}",
        41: "BUY!! NOW$$$ " * 300,
        42: f"{shared_line}\n{generate_text(42, 300)}",
        43: f"{generate_text(40, 3000)} w1",
        44: f"{generate_text(44, 300)} {benchmark_text}",
    }
    docs_df = create_documents_df(spark, texts).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    labels_df = docs_df.where("doc_id < 20").selectExpr("doc_id", "1 AS quality")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark_df = create_documents_df(spark, {1: benchmark_text}).toDF(
        "item_id", "text"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    expected = dict(texts)
    expected_changes = [
        {41: None},
        {42: generate_text(42, 300)},
        {43: None},
        {44: None},
    ]
    for (_, stage), change in zip(corpus_pipeline.STAGES, expected_changes):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        expected = {
            doc_id: text for doc_id, text in (expected | change).items() if text
        }
        assert to_row_multiset(docs_df, "*") == {
            (doc_id, text, len(text)): 1 for doc_id, text in expected.items()
        }
    encoded_df = corpus_pipeline.encode(spark, docs_df, str(tmp_path))
    assert {
        row.doc_id for row in encoded_df.where("n_tokens > 300").collect()
    } == expected.keys()


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, without_rows):
    docs_df = samples.with_conflicting_columns(
        create_documents_df(spark, samples.make_edge_case_rows())
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, without_rows))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
    # The only duplicates are the documents with no words, and the first of them is kept.
    assert (
        encode(spark, docs_df, without_rows).count()
        == len(samples.make_edge_case_rows()) - 3
    )
