"""Small test inputs. All data is synthetic, including the corrupted strings."""

import json
import os
import random
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studbook.plans.staging import stage_records
from studbook.sources.inputs import (
    ALLOWED_VALUES,
    API_RESPONSES,
    BREED_RECORDS,
    RAW_FILES,
    InputTable,
)

NOON = datetime(2024, 1, 2, 12)


def snapshot_file_path(run_date: str, shard: str = "a") -> str:
    return f"raw/shard={shard}/run_date={run_date}/breeds.json"


def breed(id, name="Alder", life_span="10-12", kg="10", cm="40", **fields) -> dict:
    """Build a breed record whose default values pass every data quality check."""
    sizes = {"weight": {"metric": kg}, "height": {"metric": cm}}
    id_str = None if id is None else str(id)
    return {"id": id_str, "name": name, "life_span": life_span, **sizes, **fields}


def valid_breeds(n: int = 3) -> list[dict]:
    """Return records from which all seven tables can be built."""
    return [
        breed(
            i,
            f"Breed {i}",
            f"{16 - i}-{18 - i}",
            str(9 * i),
            str(20 * i),
            temperament="calm",
        )
        for i in range(1, n + 1)
    ]


def make_landing_records(run_date: str, *records: dict, shard: str = "a") -> list[dict]:
    return [
        record | {"source_file": snapshot_file_path(run_date, shard)}
        for record in records
    ]


def raw_file(
    run_date: str, content: list | str, shard: str = "a", written_at=NOON
) -> dict:
    payload = content if isinstance(content, str) else json.dumps(content)
    return {
        "file_path": snapshot_file_path(run_date, shard),
        "written_at": written_at,
        "payload": payload,
    }


def response(response_id: int, content: list | str | None, **fields) -> dict:
    return {
        "response_id": response_id,
        "run_id": response_id,
        "shard": "a",
        "started_at": NOON,
        "attempt_no": 1,
        "received_at": NOON + timedelta(seconds=response_id),
        "http_status": 200,
        "payload": json.dumps(content) if isinstance(content, list) else content,
    } | fields


def _to_arrow_table(table: InputTable, rows: list[dict]) -> pa.Table:
    schema = (
        StructType.fromDDL(table.schema)
        if isinstance(table.schema, str)
        else table.schema
    )
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark: SparkSession, table: InputTable, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows))


def make_staged_df(spark: SparkSession, *records: dict) -> DataFrame:
    return stage_records(
        frame(spark, BREED_RECORDS, make_landing_records("2024-01-02", *records))
    )


def add_rows(
    data_dir: Path, table: InputTable, rows: list[dict], days_old: int = 0
) -> None:
    """Append one Parquet file to a table in `data_dir` atomically, as streaming reads require."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), tmp_file := table_dir / "_pending")
    os.utime(tmp_file, (time.time() - days_old * 86_400,) * 2)
    tmp_file.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def write_raw_files(raw_dir: Path, *files: dict) -> None:
    for file in files:
        path = raw_dir / file["file_path"].removeprefix("raw/")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["payload"].encode())


def write_unsharded_files(
    base_dir: Path, content_by_date: dict[str, list | str]
) -> None:
    for run_date, content in content_by_date.items():
        relative_path = f"run_date={run_date}/breeds.json"
        write_raw_files(
            base_dir / "raw", raw_file(run_date, content) | {"file_path": relative_path}
        )


EDGE_CASE_INTEGERS = [
    None,
    "",
    " ",
    " 7 ",
    "+7",
    "007",
    "6.5",
    "-2.5",
    "7.",
    ".5",
    "1e3",
    "n/a",
    "\t8\n",
]
EDGE_CASE_INTEGERS += [
    "\u00a09",
    "٣",
    "2147483647.5",
    "9223372036854775807",
    "9223372036854775808",
]
EDGE_CASE_TEXTS = [None, "", "  ", "\u00a0", "\t", " Elm\u3000"]
EDGE_CASE_TEXTS += ["Elm", "elm", "Élm", "Elms", "El🐕", "El\uffee"]
EDGE_CASE_LIFE_SPANS = [
    None,
    " ",
    "12",
    "15-12",
    "12 - 15",
    "10.5-12",
    "10-12-14",
    "12-15 years",
    "-12",
]
EDGE_CASE_LIFE_SPANS += [
    "\u20039-11\u00a0",
    "9\u00a0-11",
    "10–12",
    "11-11",
    "8-10",
    "13-14",
]
EDGE_CASE_MEASURES = [
    None,
    "",
    "unknown",
    "5",
    "10.",
    "25-20",
    "4,5-6",
    ".5",
    "up to 45",
    "-3",
]
EDGE_CASE_MEASURES += ["20–25 kg", "Male: 30-36; Female: 26-32"]
EDGE_CASE_MEASURES += ["\u00a0FEMALE: 7;3;\u2003male: n/a", "\tMale: 2; 9"]
EDGE_CASE_TRAITS = [
    "loyal",
    "LOYAL",
    " Friendly",
    "friendly\u00a0",
    "aloof",
    "calm",
    "\tcalm",
]
EDGE_CASE_TRAITS += ["élan", "", "very loyal", "bold", "x" * 30, "🐕" * 31]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "0",
    '"busy"',
    '{"id": 1}',
    "[]",
    "[1,]",
    "[{'id': 1}]",
]
EDGE_CASE_PAYLOADS += ['[{"id": 1}', "[1] junk", "[1] [2]", "<html></html>"]
EDGE_CASE_PAYLOADS += ["[null]", '[{"weight": "9"}]']


def edge_case_record(rng: random.Random) -> dict:
    """Generate a record in which every field is likely to be missing, padded or malformed."""

    def random_struct(**choices: list) -> dict | None:
        return rng.choice(
            [None, *[{key: rng.choice(values) for key, values in choices.items()}] * 5]
        )

    sparse_values = [None] * 60 + EDGE_CASE_TEXTS
    return {
        "id": rng.choice([*EDGE_CASE_INTEGERS, *["0"] * 20, *map(str, range(1, 30))]),
        "name": rng.choice([*EDGE_CASE_TEXTS, *(f"Breed {i}" for i in range(60))]),
        "species_id": rng.choice(["2", " 2", "3", None]),
        "life_span": rng.choice(EDGE_CASE_LIFE_SPANS),
        "temperament": rng.choice(
            [None, *[",".join(rng.choices(EDGE_CASE_TRAITS, k=6))] * 5]
        ),
        "country_code": rng.choice([None, "XA", "xa", " XB"]),
        "breed_group": rng.choice([None, "", "Spitz", "spitz", "Herding "]),
        **{
            field: rng.choice(sparse_values)
            for field in ("venom_code", "venom_name", "reference_image_id")
        },
        **{
            field: rng.choice(EDGE_CASE_TEXTS)
            for field in ("origin", "history", "bred_for")
        },
        "weight": random_struct(imperial=EDGE_CASE_MEASURES, metric=EDGE_CASE_MEASURES),
        "height": random_struct(imperial=EDGE_CASE_MEASURES, metric=EDGE_CASE_MEASURES),
        "image": random_struct(
            id=sparse_values, width=EDGE_CASE_INTEGERS, height=["480"]
        ),
    }


def write_edge_case_data(data_dir: Path, seed: int = 0) -> None:
    """Write all four input tables with duplicates, nulls, invalid paths and malformed payloads."""
    rng = random.Random(seed)
    record_pool = [edge_case_record(rng) for _ in range(90)]
    records_with_ids = [
        record for record in record_pool if record["id"] in map(str, range(30))
    ]
    records = [rng.choice(record_pool) | {"source_file": "loose/breeds.json"}]
    records += make_landing_records(
        "2026-02-30", *valid_breeds()
    ) + make_landing_records("2026-03-02", breed(1, kg=None))
    records += make_landing_records("0000-01-01", breed(2))
    for run_date in ("2026-03-03", "2026-03-04", "2026-03-06"):
        records += make_landing_records(
            run_date, *rng.choices(records_with_ids, k=40), shard=rng.choice("ab")
        )
    for run_date, shard in (
        ("2026-03-08", "a"),
        ("2026-03-09", "a"),
        ("2026-03-09", "c"),
    ):
        records += make_landing_records(
            run_date, *rng.choices(record_pool, k=70), shard=shard
        )
    rng.shuffle(records)
    add_rows(data_dir, BREED_RECORDS, records[:100])
    add_rows(data_dir, BREED_RECORDS, records[100:])

    drifted_records = [
        {"id": 5, "ID": 6, "name": True, "origin": ["XA"], "image": {"dpi": {"x": 1}}},
        {},
    ]
    files = [
        raw_file("2026-03-10", payload or "", f"x{i}")
        for i, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    files += [
        raw_file(run_date, record_pool)
        for run_date in ("2026-02-01", "2026-03-09", "2026-03-11")
    ]
    files += [raw_file("2026-03-02", []), raw_file("2026-03-08", "[{")]
    files += [raw_file("2026-03-12", drifted_records)]
    files += [
        raw_file("2026-03-13", record_pool)
        | {"file_path": snapshot_file_path("2026-03-13") + ".tmp"}
    ]
    add_rows(data_dir, RAW_FILES, files)

    complete_payloads = [
        json.dumps([{"id": i, "name": name} for i in range(500)])
        for name in ("Elm", "Fir")
    ]
    responses = [
        response(
            response_id,
            rng.choice(
                [
                    *EDGE_CASE_PAYLOADS,
                    *complete_payloads * 8,
                    complete_payloads[0] + "]",
                    json.dumps([0] * 499),
                ]
            ),
            run_id=rng.randrange(30),
            shard=rng.choice(["a", "a", "b", "../up", ""]),
            started_at=datetime(2026, 3, 7, 22) + timedelta(hours=rng.randrange(6)),
            attempt_no=rng.randint(1, 3),
            received_at=datetime(2026, 3, 8, rng.randrange(5), 30, 0, 1),
            http_status=rng.choice(
                [200, 200, 200, 200, 206, 404, 429, 503, None, None]
            ),
        )
        for response_id in range(90)
    ]
    add_rows(data_dir, API_RESPONSES, responses + rng.choices(responses, k=20))

    rules = [("breed_group", "Spitz")] * 2 + [("country_code", " XB")]
    rules += [("image.id", "x"), ("Name", "")]
    add_rows(
        data_dir,
        ALLOWED_VALUES,
        [{"field_name": f, "allowed_value": v} for f, v in rules],
    )


def write_empty_data(data_dir: Path) -> None:
    for table in (BREED_RECORDS, RAW_FILES, API_RESPONSES, ALLOWED_VALUES):
        add_rows(data_dir, table, [])
