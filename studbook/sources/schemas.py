"""Explicit schemas. Nothing is inferred, so upstream type changes cannot break a load."""

from pyspark.sql.types import StringType, StructField, StructType

# The fields of a catalogue record, in order, mapped to their nested field names, if any.
RECORD_FIELDS = {
    "id": (),
    "name": (),
    "species_id": (),
    "life_span": (),
    "temperament": (),
    "origin": (),
    "country_codes": (),
    "country_code": (),
    "description": (),
    "bred_for": (),
    "perfect_for": (),
    "breed_group": (),
    "history": (),
    "reference_image_id": (),
    "weight": ("imperial", "metric"),
    "height": ("imperial", "metric"),
    "venom_code": (),
    "venom_name": (),
    "image": ("id", "url", "width", "height"),
}

TEXT_FIELDS = [name for name, keys in RECORD_FIELDS.items() if not keys]
OBJECT_FIELDS = [name for name, keys in RECORD_FIELDS.items() if keys]
LEAF_FIELDS = [
    path
    for name, keys in RECORD_FIELDS.items()
    for path in ([f"{name}.{key}" for key in keys] or [name])
]
MEASURE_FIELDS = [
    "weight.imperial",
    "weight.metric",
    "height.imperial",
    "height.metric",
]


def _string_field(name: str, keys: tuple[str, ...] = ()) -> StructField:
    return StructField(
        name, StructType([_string_field(k) for k in keys]) if keys else StringType()
    )


RECORD = StructType([_string_field(name, keys) for name, keys in RECORD_FIELDS.items()])
LANDING = StructType([*RECORD, _string_field("source_file")])

FILE_LISTING = "file_path string, written_at timestamp_ntz"
RAW_FILES = f"{FILE_LISTING}, payload string"

RESPONSES = (
    "response_id bigint, run_id bigint, shard string, started_at timestamp_ntz, attempt_no int, "
    "received_at timestamp_ntz, http_status int, error_text string, payload string"
)

ALLOWED_VALUES = "field_name string, allowed_value string"
