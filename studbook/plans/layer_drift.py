"""Snapshot reconciliation across the fetch log, the raw folder and the landing table.

Payloads and records are compared by digest. A mismatched record is shuffled only if it may need
deduplication. Payloads are read once. The landing table is scanned twice: once for the comparison
and once to extract the mismatched records.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studbook.functions.hashing import fingerprint
from studbook.functions.paths import is_snapshot
from studbook.operators.joins import BloomKeyFilter, broadcast_if_small, join_lookup
from studbook.plans.fetching import latest_accepted, response_verdicts
from studbook.plans.landing import (
    A_RECORD,
    BROKEN_FILE,
    file_digests,
    records_in,
    snapshot_entries,
)
from studbook.session import scratch_table
from studbook.sources.schemas import LANDING, LEAF_FIELDS

_RECORD_KEY = ["source_file", "content"]
_SIGNED_COLUMNS = [*LANDING.names, "content", "sign"]


class LayerDrift(NamedTuple):
    """Reconciliation result: a ``report`` with one row per snapshot, and the unmatched ``records``.

    Each record has a ``side`` (``raw`` or ``landing``) and ``n_rows``, that side's extra row count.
    """

    report: DataFrame
    records: DataFrame


def layer_drift(
    responses: DataFrame, files: DataFrame, landing: DataFrame
) -> LayerDrift:
    """Compare each snapshot's latest accepted response, its raw file and its landing rows."""
    entries = scratch_table(
        _with_sign_and_digest(
            _entries_with_checksums(files), 1, F.col("entry") == A_RECORD
        )
    )
    raw_summary = scratch_table(_summarize_raw_files(entries))
    valid_files = broadcast_if_small(
        raw_summary.filter(~F.col("is_broken")).select("source_file").distinct()
    )
    tagged_landing = landing.join(
        valid_files.withColumn("is_sound", F.lit(True)), "source_file", "left"
    )
    tagged_landing = _with_sign_and_digest(tagged_landing, -1, F.col("is_sound"))
    raw_records = records_in(entries).select(*_SIGNED_COLUMNS)
    combined = raw_records.union(tagged_landing.select(*_SIGNED_COLUMNS))
    record_counts = scratch_table(
        combined.groupBy(*_RECORD_KEY).agg(
            F.count_if(F.col("sign") > 0).alias("n_raw"),
            F.count_if(F.col("sign") < 0).alias("n_landing"),
        )
    ).withColumn("surplus", F.col("n_raw") - F.col("n_landing"))

    diffs_by_side = {
        "only_in_raw": F.col("surplus"),
        "only_in_landing": -F.col("surplus"),
    }
    counts_by_file = record_counts.groupBy("source_file").agg(
        F.sum("n_landing").alias("landing_rows"),
        *(
            F.sum(F.greatest(count_diff, F.lit(0))).alias(name)
            for name, count_diff in diffs_by_side.items()
        ),
    )
    raw_state = (
        F.when(F.isnull("is_broken"), "missing")
        .when(F.col("is_broken"), "broken")
        .when(F.isnull("response_id"), "unlogged")
        .when(F.col("sha256") == F.col("fetched_sha256"), "current")
        .otherwise("different")
    )
    report = (
        raw_summary.join(
            counts_by_file.filter(is_snapshot("source_file")), "source_file", "full"
        )
        .withColumnRenamed("source_file", "file_path")
        .join(_expected_responses(responses), "file_path", "full")
        .select(
            "file_path",
            "response_id",
            raw_state.alias("raw_state"),
            F.zeroifnull("landing_rows").alias("landing_rows"),
            *(
                F.when(~F.col("is_broken"), F.zeroifnull(c)).alias(c)
                for c in ["raw_rows", *diffs_by_side]
            ),
        )
    )
    landing_records = tagged_landing.filter("is_sound").select(*_SIGNED_COLUMNS)
    return LayerDrift(
        report,
        _unmatched_records(
            raw_records, landing_records, record_counts.filter(F.isnotnull("content"))
        ),
    )


def _entries_with_checksums(files: DataFrame) -> DataFrame:
    """Return ``snapshot_entries`` with the ``file_no`` and ``sha256`` of each source file."""
    hashed_files = file_digests(files, keep=["payload"])
    numbered_files = hashed_files.withColumn("file_no", F.monotonically_increasing_id())
    return snapshot_entries(numbered_files, keep=["file_no", "sha256"])


def _summarize_raw_files(entries: DataFrame) -> DataFrame:
    """Return one row per raw file, combining the statistics of files that share a path."""
    file_stats = entries.groupBy("source_file", "file_no", "sha256").agg(
        F.bool_or(F.col("entry") == BROKEN_FILE).alias("is_broken"),
        F.count_if(F.col("entry") == A_RECORD).alias("raw_rows"),
    )
    path_window = Window.partitionBy("source_file")
    return file_stats.select(
        "source_file",
        "sha256",
        F.bool_or("is_broken").over(path_window).alias("is_broken"),
        F.sum("raw_rows").over(path_window).alias("raw_rows"),
    )


def _expected_responses(responses: DataFrame) -> DataFrame:
    """Return the latest accepted response for each ``file_path``, with its payload digest."""
    digest_col = "fetched_sha256"
    hashed_responses = responses.withColumn(digest_col, F.sha2("payload", 256))
    latest_responses = latest_accepted(
        response_verdicts(hashed_responses, keep=[digest_col]), keep=[digest_col]
    )
    return latest_responses.filter(F.isnotnull("response_id")).select(
        "file_path", "response_id", digest_col
    )


def _with_sign_and_digest(
    df: DataFrame, sign: int, should_compare: Column
) -> DataFrame:
    """Add ``sign`` and a ``content`` digest, which is null for rows counted but not compared."""
    content_digest = F.when(should_compare, fingerprint(*LEAF_FIELDS))
    return df.withColumns({"content": content_digest, "sign": F.lit(sign).cast("long")})


def _unmatched_records(
    raw_records: DataFrame, landing_records: DataFrame, record_counts: DataFrame
) -> DataFrame:
    """Return each file's distinct records whose counts differ between raw and landing."""
    join_key = _RECORD_KEY
    count_diff = F.col("surplus")
    repeated_key_filter = BloomKeyFilter(
        record_counts.filter(F.col("n_raw") + F.col("n_landing") > 1), join_key
    )
    mismatches = record_counts.filter(count_diff != 0).select(*join_key, "surplus")
    lookup_keys = broadcast_if_small(
        repeated_key_filter.possible(mismatches, also=count_diff < 0)
    )
    # This filter covers every key with extra landing rows, so one scan serves both uses below.
    lookup_filter = BloomKeyFilter(lookup_keys, join_key)
    combined = raw_records.union(scratch_table(lookup_filter.possible(landing_records)))
    unique_records = repeated_key_filter.excluded(combined).withColumn(
        "surplus", F.col("sign")
    )

    repeated_key_diffs = lookup_keys.filter("is_possible").drop("is_possible")
    possible_duplicates = join_lookup(
        repeated_key_filter.possible(lookup_filter.possible(combined)),
        repeated_key_diffs,
        join_key,
    )
    side_has_extra_rows = count_diff * F.col("sign") > 0
    deduplicated = possible_duplicates.filter(side_has_extra_rows).dropDuplicates(
        join_key
    )
    side = F.when(count_diff > 0, "raw").otherwise("landing").alias("side")
    return unique_records.unionByName(deduplicated).select(
        *LANDING.names, side, F.abs(count_diff).alias("n_rows")
    )
