"""Bucketing of numeric values into labelled bands."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Band labels and the cut points between them, ascending. Lower bounds are inclusive."""

    labels: tuple[str, ...]
    cuts: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.cuts) + 1 or list(self.cuts) != sorted(
            set(self.cuts)
        ):
            raise ValueError("Bands need rising cuts and one more label than cuts.")

    def label_of(self, value: Column) -> Column:
        """Return the label of the band containing ``value``, or null if ``value`` is null."""
        band_index = sum(((value >= cut).cast("int") for cut in self.cuts), F.lit(0))
        return F.get(F.lit(list(self.labels)), band_index)

    def ordinal_of(self, label: Column) -> Column:
        """Return a label's 1-based position for sorting in band order, or null if it is unknown."""
        return F.nullif(
            F.array_position(F.lit(list(self.labels)), label), F.lit(0)
        ).cast("int")
