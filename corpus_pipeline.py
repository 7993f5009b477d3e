"""Turn raw documents into packed training sequences in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--resume-from EARLIER_OUTPUT_DIR]

Each stage is checkpointed to Parquet and read back by the next, so losing an executor recomputes
at most part of one stage. Every stage but the last preserves its input columns, regardless of
their names, and keeps ``n_chars`` in sync with the text. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studbook.llm.batches import use_small_batches
from studbook.llm.bpe import encode_texts, resolve_tokenizer_path
from studbook.llm.columns import named
from studbook.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from studbook.llm.line_dedup import dedup_lines
from studbook.llm.near_dedup import drop_near_duplicates
from studbook.llm.packing import split_into_pieces, pack_pieces
from studbook.llm.queries import END_OF_DOCUMENT, TOKENIZER, read_documents
from studbook.llm.secret_model import build_training_samples, train_secret_model
from studbook.llm.secret_scan import redact_secrets, scan_secrets
from studbook.session import scratch_folder, session_builder
from studbook.sources.folders import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently identified as one of the languages in ``lang``.

    Texts that are null, empty or contain no letters are dropped too. The filter uses the predicted
    language, so a document's own ``lang`` may be null. If it is null for every document, there are
    no known languages and all rows are dropped.
    """
    model = train_language_model(docs)
    return _restore_columns(
        filter_by_language(identify_languages(_nest_passthrough_columns(docs), model))
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in five or more documents. Rows are kept even if their text is emptied."""
    with use_small_batches(spark):
        return _restore_columns(
            dedup_lines(_nest_passthrough_columns(docs)), recount=True
        )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, plus all rows that have no words."""
    with use_small_batches(spark):
        return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret with a placeholder, preserving all rows, other text and nulls."""
    model = train_secret_model(build_training_samples(docs))
    return _restore_columns(
        redact_secrets(scan_secrets(_nest_passthrough_columns(docs), model)),
        recount=True,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token ids, sequence and offset.

    A document without text yields only the end-of-document token.
    """
    encoded = encode_texts(
        docs.select("doc_id", "text"), resolve_tokenizer_path(TOKENIZER)
    )
    with use_small_batches(spark):
        return pack_pieces(split_into_pieces(encoded, END_OF_DOCUMENT))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the last stage's output.

    Each stage writes a new subfolder of ``output_dir``, which defaults to a folder in the session's
    shared scratch space. ``resume_from`` is the ``output_dir`` of an interrupted run over the same
    documents. It is never modified, and only the stages after its last completed stage are run.
    """
    output_dir = output_dir or scratch_folder(spark, "pipeline")
    n_completed = (
        _count_completed_stages(Folder(spark, resume_from)) if resume_from else 0
    )
    if n_completed:
        docs = spark.read.parquet(f"{resume_from}/{STAGES[n_completed - 1][0]}")
    else:
        docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[n_completed:]:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


def _count_completed_stages(run_folder: Folder) -> int:
    """Return how many stages a run completed. Spark writes ``_SUCCESS`` once all files commit."""
    if not run_folder.exists():
        raise FileNotFoundError(f"There is no run to resume in {run_folder.uri}.")
    completed = [
        n
        for n, (name, _) in enumerate(STAGES, 1)
        if run_folder.exists(f"{name}/_SUCCESS")
    ]
    return max(completed, default=0)


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest the passthrough columns in a struct so operator outputs cannot overwrite them."""
    fields = [
        F.lit(0).alias(name) if name == "text" else named(name) for name in docs.columns
    ]
    return docs.select("doc_id", "text", F.struct(*fields).alias("given"))


def _restore_columns(rows: DataFrame, recount: bool = False) -> DataFrame:
    overrides = {"text": F.col("text")}
    if recount:
        overrides["n_chars"] = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    names = rows.schema["given"].dataType.names
    return rows.select(
        *(overrides.get(name, F.col("given")[name]).alias(name) for name in names)
    )


def main() -> None:
    """Run the pipeline from the command line and print the token and sequence counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="a new folder, which gets one subfolder per stage"
    )
    parser.add_argument("--resume-from", help="the output folder of an interrupted run")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    pieces = run(spark, args.data_dir, args.output_dir, args.resume_from)
    n_tokens, max_id = pieces.agg(
        F.zeroifnull(F.sum("length")), F.max("sequence_id")
    ).first()
    print(f"{n_tokens} tokens in {0 if max_id is None else max_id + 1} sequences")


if __name__ == "__main__":
    main()
