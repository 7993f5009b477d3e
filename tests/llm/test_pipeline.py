"""Corpus pipeline tests. All test documents, including the embedded password, are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from struct import pack
from threading import Event

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from studbook.llm.__main__ import main
from studbook.llm.queries import read_documents
from studbook.operators.rows import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    random_words,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(0)


def random_text(n_words: int = 80) -> str:
    return " ".join(random_words(RNG, n_words))


@contextmanager
def losing_shuffles(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    Each job is disrupted at most once, because Spark aborts a stage after repeated failures.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    preexisting_jobs = set(status_tracker.getActiveJobsIds())
    disrupted_jobs = set()
    stop_event = Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.01):
            if (
                active_jobs := set(status_tracker.getActiveJobsIds()) - preexisting_jobs
            ) and not active_jobs & disrupted_jobs:
                map_output_tracker.removeOutputsOnExecutor("driver")
                disrupted_jobs.update(active_jobs)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stages = {
        stage
        for job in disrupted_jobs
        for stage in status_tracker.getJobInfo(job).stageIds
    }
    assert any(
        info and info.currentAttemptId
        for info in map(status_tracker.getStageInfo, stages)
    )


@pytest.mark.parametrize("trouble", [nullcontext, losing_shuffles])
def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, tokenizer_path, trouble
):
    bodies = [random_text() for _ in range(9)] + [random_text(5000)]
    footer = random_text(12)
    texts = [(n, f"{bodies[n]}\n{footer}") for n in range(5)]
    texts += [
        (5, bodies[5]),
        (5, bodies[5]),
        (6, bodies[0] + " more"),
        (None, bodies[6]),
    ]
    texts += [(7, f"{bodies[7]} password: letmein"), (8, bodies[9])]
    texts += [(9, None), (10, ""), (11, "42")]
    rows = [(n, text, None if n == 7 else "xx", None, None) for n, text in texts]
    docs = with_clashing_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA)
    ).coalesce(2)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    with trouble(spark):
        pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.count() for df in stage_outputs[:-1]] == [11, 11, 9, 9]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    assert_extra_columns_preserved(stage_outputs[-2])

    clean_texts = dict(enumerate(bodies[:4])) | {
        4: f"{bodies[4]}\n{footer}",
        5: bodies[5],
    }
    clean_texts |= {7: f"{bodies[7]} password: [SECRET]", 8: bodies[9], None: bodies[6]}
    expected = [(doc_id, text, len(text)) for doc_id, text in clean_texts.items()]
    assert (
        collect_sorted_rows(stage_outputs[-2], "doc_id", "text", "n_chars") == expected
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    piece_rows = collect_sorted_rows(pieces, "doc_id", "piece", "ids")
    for doc_id, text in clean_texts.items():
        ids = [*tokenizer.encode(text).ids, 1]
        assert b"".join(
            token_bytes for i, _, token_bytes in piece_rows if i == doc_id
        ) == pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, stage):
    stage_fn = dict(corpus_pipeline.STAGES)[stage]
    assert stage_fn(spark, create_local_df(spark, [], DOCUMENTS_SCHEMA), "").isEmpty()


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], {"b", "c"}

    def make_append_stage(letter):
        def stage(spark, docs, sf_dir):
            started_stages.append(letter)
            suffix = (
                F.raise_error("interrupted")
                if letter in failing_stages
                else F.lit(letter)
            )
            failing_stages.discard(letter)
            return docs.withColumn("text", F.concat("text", suffix))

        return letter, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_append_stage(letter) for letter in "abc"]
    )
    docs = create_local_df(spark, [(1, "")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    def run_pipeline(output, previous_output=None):
        resume_from = previous_output and str(tmp_path / previous_output)
        return corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / output), resume_from
        )

    with pytest.raises(Exception, match="interrupted"):
        run_pipeline("first")
    with pytest.raises(Exception, match="interrupted"):
        run_pipeline("second", "first")
    assert collect_sorted_rows(run_pipeline("third", "second"), "doc_id", "text") == [
        (1, "abc")
    ]
    assert collect_sorted_rows(run_pipeline("fourth", "third"), "doc_id", "text") == [
        (1, "abc")
    ]
    assert started_stages == ["a", "b", "b", "c", "c"]
    with pytest.raises(FileNotFoundError):
        run_pipeline("fifth", "mistyped")


def test_cli_writes_query_output(spark, corpus_dir, tmp_path):
    main(["document_shards", corpus_dir, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.count() == read_documents(spark, corpus_dir).count()
