"""Schema drift detection for incoming meter deliveries."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from curbside.errors import SchemaError
from curbside.operators.trips import YELLOW_TIMES
from curbside.schemas import METER_RECORD

SUMMARY_COLUMNS = (*YELLOW_TIMES, "passenger_count", "trip_distance", "total_amount")

# Maps each numeric type to the types it can be widened to.
_WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "double"},
    "smallint": {"int", "bigint", "double"},
    "int": {"bigint", "double"},
    "bigint": {"double"},
    "float": {"double"},
}


@dataclass(frozen=True)
class SchemaDrift:
    """A delivery's added, missing and retyped columns, with type changes as (expected, actual)."""

    added: list[str]
    missing: list[str]
    retyped: dict[str, tuple[str, str]]

    def require_lossless(self) -> None:
        """Raise ``SchemaError`` unless every retyped column can be widened to its expected type."""
        for name, (expected, actual) in self.retyped.items():
            if not _can_widen(actual, expected):
                raise SchemaError(
                    f"{name} came as {actual}, which does not fit {expected}"
                )

    def require_combinable(self) -> None:
        """Raise ``SchemaError`` if neither type of a retyped column can be widened to the other."""
        for name, (expected, actual) in self.retyped.items():
            if not (_can_widen(actual, expected) or _can_widen(expected, actual)):
                raise SchemaError(
                    f"{name} came as {actual}, which cannot join {expected}"
                )


def check_schema_drift(
    actual: StructType, expected: StructType = METER_RECORD
) -> SchemaDrift:
    """Compare schemas by column name; raise ``SchemaError`` if a summary input is missing."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    if missing_required := [
        name for name in SUMMARY_COLUMNS if name not in actual_types
    ]:
        raise SchemaError(f"meter records lack {', '.join(missing_required)}")
    return SchemaDrift(
        added=[name for name in actual_types if name not in expected_types],
        missing=[name for name in expected_types if name not in actual_types],
        retyped={
            name: (expected_type, actual_types[name])
            for name, expected_type in expected_types.items()
            if actual_types.get(name, expected_type) != expected_type
        },
    )


def _can_widen(from_type: str, to_type: str) -> bool:
    return to_type in _WIDER_TYPES.get(from_type, ())
