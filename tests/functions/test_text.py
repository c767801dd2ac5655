from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from topicworks.functions.text import has_second_field, line_field, format_number_string


def test_number_format_switches_from_decimal_to_scientific_at_ten_million(spark):
    expected = {
        -2.25: "-2.25",
        0.1: "0.1",
        15.0: "15.0",
        9999999.0: "9999999.0",
        1.25e7: "1.25E7",
    }
    result = create_df(spark, "n double", zip(expected)).select(
        "n", format_number_string(F.col("n"))
    )
    assert dict(collect_sorted_rows(result)) == expected


def test_has_second_field_requires_non_comma_character_after_first_comma(spark):
    lines = [
        None,
        "",
        "ann",
        "ann,",
        "ann,,,",
        ",teal",
        "ann,,teal",
        "ann, Red ,x",
        "ann,\n",
    ]
    line = F.col("line")
    valid_df = create_df(spark, "line string", zip(lines)).where(has_second_field(line))
    assert collect_sorted_rows(
        valid_df.select(line_field(line, 0), line_field(line, 1))
    ) == [
        ("", "teal"),
        ("ann", ""),
        ("ann", "\n"),
        ("ann", " Red "),
    ]
