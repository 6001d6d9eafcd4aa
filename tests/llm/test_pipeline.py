import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    keeps_clashes,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_rows
from wickline import cli
from wickline.llm import jobs
from wickline.llm.simhash import find_near_duplicate_groups
from wickline.sources.tables import read_table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def test_each_stage_consumes_previous_stage_output(spark, tables, tmp_path):
    encoded_df = corpus_pipeline.run(spark, tables, str(tmp_path))
    filtered_df, line_deduped_df, near_deduped_df, mixed_df = (
        read_table(spark, str(tmp_path), name) for name, _ in corpus_pipeline.STAGES[:4]
    )

    def count_ids(df):
        return Counter(row.doc_id for row in df.select("doc_id").collect())

    assert (
        filtered_df.dtypes
        == line_deduped_df.dtypes
        == near_deduped_df.dtypes
        == mixed_df.dtypes
    )
    assert filtered_df.dtypes == read_table(spark, tables, "documents").dtypes
    assert count_ids(filtered_df) == count_ids(
        jobs.quality_verdicts(spark, tables).filter("kept")
    )
    assert (
        count_ids(line_deduped_df) < count_ids(filtered_df)
        and line_deduped_df.exceptAll(filtered_df).count() > 0
    )
    assert line_deduped_df.filter("n_chars != length(text)").isEmpty()
    assert count_ids(near_deduped_df) == count_ids(
        find_near_duplicate_groups(line_deduped_df).filter("doc_id = component_id")
    )
    assert (
        count_ids(mixed_df).keys() < count_ids(near_deduped_df).keys()
        and 1 < max(count_ids(mixed_df).values()) <= 3
    )
    assert count_ids(encoded_df.filter("lossless AND n_pieces > 0")) == count_ids(
        mixed_df
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_tables, name, stage
):
    text = generate_prose(random.Random(0), 100_000)
    rows = [(1, text, None, None, None)] * 2 + [
        (None, edge_case, None, "s", None) for edge_case in EDGE_CASE_TEXTS
    ]
    result = collect_rows(
        stage(
            spark,
            with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)),
            small_tables,
        )
    )
    assert any(row["doc_id"] == 1 for row in result)
    assert all(
        row["lossless"] if name == "encode_pieces" else keeps_clashes(row)
        for row in result
    )
    assert (
        stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), small_tables).collect()
        == []
    )


@pytest.mark.parametrize("name", cli.discover_jobs([jobs]))
def test_each_job_runs_from_cli_on_empty_tables(spark, tmp_path, name):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id BIGINT, quality INT",
        "embeddings": EMBEDDINGS_SCHEMA,
    }
    for table_name, schema in schemas.items():
        pq.write_table(
            create_df(spark, [], schema).limit(0).toArrow(),
            tmp_path / f"{table_name}.parquet",
        )
    args = [name, "--data-dir", str(tmp_path), "--result-dir", str(tmp_path)]
    cli.run(spark, cli.build_parser([jobs]).parse_args(args))
    assert read_table(spark, str(tmp_path), name).isEmpty()
