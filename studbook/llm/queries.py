"""Queries that run the corpus operators on a directory's ``documents`` and ``embeddings`` tables.

Each query applies one operator to a whole table. Large outputs, such as texts and token ids, are
reported as digests so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studbook.llm.bpe import encode_texts, round_trip, resolve_tokenizer_path
from studbook.llm.columns import text_or_empty
from studbook.llm.embedding_dedup import find_embedding_duplicates
from studbook.llm.language import identify_languages, train_language_model
from studbook.llm.license_scan import UNKNOWN, scan_licenses
from studbook.llm.line_dedup import dedup_lines
from studbook.llm.near_dedup import SimilarityConfig, find_near_duplicates
from studbook.llm.neighbours import find_nearest_neighbours
from studbook.llm.packing import split_into_pieces, pack_pieces
from studbook.llm.secret_model import build_training_samples, train_secret_model
from studbook.llm.secret_scan import PATTERN_KINDS, scan_secrets
from studbook.llm.sharding import assign_shards, shard_for_key

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a pattern-span digest."""
    docs = read_documents(spark, data_dir)
    scanned = scan_secrets(docs, train_secret_model(build_training_samples(docs)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_spans("random")).cast("long").alias("n_random"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    pieces = split_into_pieces(
        encode_texts(read_documents(spark, data_dir), path), END_OF_DOCUMENT
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    return round_trip(read_documents(spark, data_dir), path).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate and return each document's total and dropped line counts and digest."""
    return dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences and the ids of the supporting legal sentences."""
    unknown_ids = F.filter("sentence_ids", lambda sentence_id: sentence_id == UNKNOWN)
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "licenses",
        "sentence_ids",
        F.size(unknown_ids).cast("long").alias("n_unknown"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_documents(spark, data_dir)
    return identify_languages(
        docs, train_language_model(docs.filter(fold != 2))
    ).select("doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's duplicate links and group per label, at 0.93 cosine similarity."""
    return find_embedding_duplicates(read_embeddings(spark, data_dir), within="label")


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after one more shard is added."""
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = shard_for_key(F.col("doc_id"), n_shards + 1)
    return assign_shards(records, n_shards).withColumn("grown_shard", new_shard)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate group, at 80% similarity over 4-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


# DuckDB SQL equivalent of ``shared_line_removal``.
SHARED_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no)
        FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY row_no, doc_id
"""
