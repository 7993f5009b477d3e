"""Batch and streaming readers for the four input tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studbook.sources import schemas

# Cap the micro-batch size when processing a backlog, to limit reprocessing after a failure.
MAX_BATCH_BYTES = 256 * 1024**3

# By default a stream skips files over a week older than its newest file, such as restored ones.
UNLIMITED_FILE_AGE = "36500d"

Data = str | Mapping[str, DataFrame]
"""A folder containing each table as ``<name>.parquet``, or a mapping of name to DataFrame."""


class MissingInputError(LookupError):
    """Raised when a table required by a query was not provided."""


@dataclass(frozen=True)
class InputTable:
    """An input table, stored in a data folder as one Parquet file or a folder of Parquet files."""

    name: str
    schema: StructType | str

    def read(self, spark: SparkSession, data: Data) -> DataFrame:
        """Read the full table."""
        if isinstance(data, Mapping):
            return self._among(data)
        return self.read_path(spark, f"{data}/{self.name}.parquet")

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from an explicit Parquet path."""
        return spark.read.schema(self.schema).parquet(path)

    def stream(self, spark: SparkSession, data: Data) -> DataFrame:
        """Read the table as a stream. A DataFrame passed in a mapping must already be streaming."""
        if isinstance(data, Mapping):
            if not self._among(data).isStreaming:
                raise MissingInputError(f"The query needs {self.name} as a stream.")
            return data[self.name]
        # The file source requires a folder or a glob; the braces let it match a single file too.
        return self.stream_path(spark, f"{data}/{{{self.name}.parquet}}")

    def stream_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Stream the table from the Parquet files that arrive at ``path``."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(path)

    def _among(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        if self.name not in tables:
            raise MissingInputError(
                f"The query needs {self.name}, but has only {sorted(tables)}."
            )
        return tables[self.name]


BREED_RECORDS = InputTable("breed_records", schemas.LANDING)
RAW_FILES = InputTable("raw_files", schemas.RAW_FILES)
API_RESPONSES = InputTable("api_responses", schemas.RESPONSES)
ALLOWED_VALUES = InputTable("allowed_values", schemas.ALLOWED_VALUES)
