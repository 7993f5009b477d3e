import random
import string
from collections import Counter, defaultdict

import duckdb
import pytest

from studbook.llm.line_dedup import dedup_lines, build_keep_bitmaps
from studbook.llm.queries import SHARED_LINE_REMOVAL_SQL, shared_line_removal
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_numbered_documents,
    with_clashing_columns,
)

FOOTER = "This footer stands below every page of the site."


def brute_force_line_dedup(
    rows: list[tuple], min_chars: int, min_documents: int
) -> Counter:
    def normalise_line(line: str) -> str:
        return line.strip(string.whitespace).encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalise_line(line)].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalise_line(line)]
        return (
            len(normalise_line(line)) < min_chars
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids)
        )

    results = Counter()
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize(
    ("min_documents", "broadcast_limit"), [(1, 0), (5, 0), (12, 10**6)]
)
def test_matches_brute_force_when_lines_span_batches_and_partitions(
    spark, in_small_pieces, monkeypatch, min_documents, broadcast_limit
):
    monkeypatch.setattr("studbook.llm.line_dedup.MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(min_documents)
    lines = ["hot line"] * 30 + [
        " HOT line\r",
        "\xa0hot line",
        "éééé",
        "ÉÉÉÉ",
        "🐕🐕🐕",
        "",
    ] * 2
    lines += [f"line {n}" for n in range(60)]
    sizes = [150] + [rng.randint(1, 9) for _ in range(90)]
    rows = [
        (rng.randrange(-5, 80), "\n".join(rng.choices(lines, k=size))) for size in sizes
    ]
    rows += rows[:5]
    deduplicated = dedup_lines(make_documents(spark, rows), 4, min_documents)
    assert Counter(collect_sorted_rows(deduplicated)) == brute_force_line_dedup(
        rows, 4, min_documents
    )


def test_counts_document_frequency_across_partitions(spark, in_small_pieces):
    deduplicated = dedup_lines(make_numbered_documents(spark, [FOOTER] * 5))
    assert [row.n_dropped for row in deduplicated.orderBy("doc_id").collect()] == [
        1,
        1,
        1,
        1,
        0,
    ]


@pytest.mark.parametrize("n_others", [3, 4])
def test_doc_id_spanning_batches_is_counted_once(spark, in_small_pieces, n_others):
    rows = [(0, f"{n}\n{FOOTER}") for n in range(60)] + [(0, "\n".join([FOOTER] * 200))]
    rows += [(1 + n, FOOTER) for n in range(n_others)]
    assert Counter(
        collect_sorted_rows(dedup_lines(make_documents(spark, rows)))
    ) == brute_force_line_dedup(rows, 40, 5)


def test_keep_bitmap_omits_words_with_all_bits_set(spark):
    docs = make_numbered_documents(spark, ["\n" * 1_000_003 + FOOTER] + [FOOTER] * 4)
    bitmaps = {row.document: row.keep for row in build_keep_bitmaps(docs).collect()}
    assert bitmaps == {0: {15_625: ~0b1000}, 1: {0: ~1}, 2: {0: ~1}, 3: {0: ~1}}


def test_handles_edge_case_rows(spark):
    rows = [
        (None, FOOTER),
        (1, None),
        (2, ""),
        (3, FOOTER),
        (3, FOOTER),
        (3, f"a\n{FOOTER}"),
    ]
    rows += [(4, f"{FOOTER}\n{FOOTER}")]
    deduplicated = dedup_lines(
        with_clashing_columns(make_documents(spark, rows)), min_documents=3
    )
    assert collect_sorted_rows(
        deduplicated, "doc_id", "text", "n_lines", "n_dropped"
    ) == [
        (1, None, 1, 0),
        (2, "", 1, 0),
        *[(3, "", 1, 1)] * 2,
        (3, "a", 2, 1),
        (4, f"{FOOTER}\n{FOOTER}", 2, 0),
        (None, "", 1, 1),
    ]
    assert_extra_columns_preserved(deduplicated, "n_lines", "n_dropped")
    assert dedup_lines(make_documents(spark, [])).isEmpty()


def test_shared_line_removal_query_matches_duckdb(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = sorted(connection.sql(SHARED_LINE_REMOVAL_SQL).fetchall())
    assert collect_sorted_rows(shared_line_removal(spark, corpus_dir)) == expected
    assert any(n_dropped for _, _, n_dropped, _ in expected)
