"""Test that every pipeline stage takes effect. The documents and email address are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    replace_random_words,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_TEXTS = {n: generate_text(n, 150) for n in range(40)}
BENCHMARK_ITEM = generate_text(99, 20)

pytestmark = pytest.mark.usefixtures("tokenizer")


def write_tables(spark, directory, docs_df):
    docs_df.write.parquet(f"{directory}/documents.parquet")
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
    )
    benchmark_df.write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    low_quality = {50: None, 51: "", 52: "spam " * 100}
    duplicates = {60: CLEAN_TEXTS[0], 61: replace_random_words(CLEAN_TEXTS[1], 0, 2)}
    contaminated = {70: f"{generate_text(70, 100)} {BENCHMARK_ITEM}"}
    with_pii = {80: f"{generate_text(80, 150)} Quillon ann@example.org"}
    texts = CLEAN_TEXTS | low_quality | duplicates | contaminated | with_pii
    input_rows = [
        (n, text, "xx", str(n % 5), len(text or "")) for n, text in texts.items()
    ]
    long_doc = 90, generate_text(90, 100_000), None, None, None
    edge_case_rows = [
        input_rows[0],
        (None, generate_text(91, 50), "xx", "0", 0),
        long_doc,
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, CORPUS_SCHEMA, input_rows + edge_case_rows),
        "kept spans component_id finding",
    )
    input_dir = write_tables(spark, tmp_path, docs_df)
    output_dir = str(tmp_path / "stages")
    packed_df = corpus_pipeline.run(spark, input_dir, output_dir)

    remaining_ids = {*texts, 90}
    for (name, _), dropped in zip(
        corpus_pipeline.STAGES, (low_quality, duplicates, contaminated, {})
    ):
        stage_df = spark.read.parquet(f"{output_dir}/{name}")
        remaining_ids = remaining_ids - set(dropped)
        actual = collect_by_id(stage_df)
        assert stage_df.dtypes == docs_df.dtypes and set(actual) == remaining_ids
    assert {n: actual[n].text for n in CLEAN_TEXTS} == CLEAN_TEXTS
    # The surname is unique to this document, so it is removed. Two words near the email address
    # occur in only one other document, so they are generalised.
    generalised = (
        generate_text(80, 150).replace("sulévi", "sul*").replace("tatavi", "tat*")
    )
    assert actual[80].text == f"{generalised}  [EMAIL]"
    assert actual[80].n_chars == len(actual[80].text)
    assert {
        doc_id for (doc_id,) in rows(packed_df.where("bin_id IS NOT NULL"), "doc_id")
    } == remaining_ids

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    assert (
        corpus_pipeline.run(spark, input_dir, output_dir).count() == packed_df.count()
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path, create_df(spark, CORPUS_SCHEMA, []))
    assert corpus_pipeline.run(spark, input_dir).isEmpty()
