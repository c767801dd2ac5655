"""Column expressions for plain-text record values: comma-separated lines and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_second_field(line: Column) -> Column:
    """Check whether a line has a non-empty field anywhere after its first comma."""
    return line.rlike(",[^,]")


def line_field(line: Column, index: int) -> Column:
    """Return the raw comma-separated field at zero-based `index`, or null if out of range."""
    return F.get(F.split(line, ",", index + 2), index)


def format_number_string(number: Column) -> Column:
    """Format a number as a string for writing to a topic.

    Doubles round-trip exactly, always include a fractional part (15.0) and use scientific
    notation from ten million upwards (1.25E7).
    """
    return number.cast("string")


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest, used to group identical payloads without shuffling them."""
    return F.unhex(F.sha2(text, 256))
