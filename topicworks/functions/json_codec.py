"""Column expressions for reading, validating and encoding typed JSON payloads.

Payloads are parsed as variants, which preserve each value's JSON type. `from_json` is too
permissive for validation: it coerces numbers to strings and treats missing fields as nulls.
"""

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted input pattern and output format for ISO 8601 local date-times.
DATE_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?\z"
DATE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


@dataclass(frozen=True)
class FieldType:
    """A field type: `read` extracts the typed value (or null) at a path; `allows` validates it."""

    read: Callable[[Column, str], Column]
    allows: Callable[[Column], Column] = F.isnotnull


def _read_text(document: Column, path: str) -> Column:
    # Any JSON value can be cast to string, but only a JSON string can be cast to binary.
    return F.try_variant_get(document, path, "binary").cast("string")


def _read_text_list(document: Column, path: str) -> Column:
    return F.try_variant_get(document, path, "array<binary>").cast("array<string>")


def _read_number(document: Column, path: str) -> Column:
    dtype = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    return F.when(
        ~dtype.isin("STRING", "BOOLEAN"), F.try_variant_get(document, path, "double")
    )


def _read_date_time(document: Column, path: str) -> Column:
    text = F.regexp_extract(
        F.try_variant_get(document, path, "string"), DATE_TIME_PATTERN, 0
    )
    return text.try_cast("timestamp_ntz")


def _is_finite(number: Column) -> Column:
    return number.isNotNull() & (F.abs(number) < math.inf)


def _has_no_nulls(items: Column) -> Column:
    # The null replacement only has an effect if there are nulls. Unlike `exists`, this uses codegen.
    return items.isNotNull() & (
        F.array_join(items, "") == F.array_join(items, "", "null")
    )


TEXT = FieldType(_read_text)
NUMBER = FieldType(_read_number, _is_finite)
TEXT_LIST = FieldType(_read_text_list, _has_no_nulls)
DATE_TIME = FieldType(_read_date_time)


@dataclass(frozen=True)
class Field:
    """A required payload field, mapping a JSON key to a typed column."""

    name: str
    column: str
    type: FieldType

    @property
    def path(self) -> str:
        return f'$["{self.name}"]'

    def read(self, document: Column) -> Column:
        """Extract the field as a typed column; null if it is missing or has the wrong type."""
        return self.type.read(document, self.path).alias(self.column)

    def raw(self, document: Column) -> Column:
        """Extract the field as a variant of any type; null only if it is missing."""
        return F.try_variant_get(document, self.path, "variant")


class PayloadSchema:
    """Schema of a topic's JSON payload. Undeclared fields are ignored."""

    def __init__(self, *fields: Field):
        self.fields = fields
        self.names = [field.name for field in fields]
        self.columns = [field.column for field in fields]

    def read(self, document: Column) -> Column:
        """Extract the typed columns from a parsed document as a struct."""
        return F.struct(*[field.read(document) for field in self.fields])

    def lacks_field(self, document: Column) -> Column:
        """Check whether any required field of a parsed document is missing or JSON null."""
        values = [field.raw(document) for field in self.fields]
        return reduce(operator.or_, [v.isNull() | F.is_variant_null(v) for v in values])

    def is_complete(self) -> Column:
        """Check whether a row's typed columns form a valid payload. Never returns null."""
        return reduce(
            operator.and_, [f.type.allows(F.col(f.column)) for f in self.fields]
        )

    def encode(self) -> Column:
        """Serialize a row's typed columns as compact JSON, with the fields in declared order."""
        payload = F.struct(
            *[F.col(field.column).alias(field.name) for field in self.fields]
        )
        return F.to_json(payload, {"timestampNTZFormat": DATE_TIME_FORMAT})


def json_members(document: Column) -> Column:
    """Return a document's top-level fields as a map of variants; null if it is not an object."""
    return document.try_cast("map<string, variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, array, object or null."""
    dtype = F.schema_of_variant(value)
    return (
        F.when(dtype == "STRING", "string")
        .when(dtype == "BOOLEAN", "boolean")
        .when(dtype == "VOID", "null")
        .when(dtype.startswith("ARRAY"), "array")
        .when(dtype.startswith("OBJECT"), "object")
        .otherwise("number")
    )
