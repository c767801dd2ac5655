"""Deduplication of repeated runs of lines, using only DataFrame functions.

Each document is encoded as a sequence of line ids. In the suffix array over all documents, every
suffix in an LCP interval except the earliest starts a duplicate of that interval's prefix. Adjacent
or overlapping duplicates are merged into maximal runs, which are removed from the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicworks.llm.frames import (
    ROW_STRUCT_COLUMN,
    pack_columns,
    bind_once,
    unpack_columns,
)
from topicworks.llm.suffix_array import (
    SEQUENCE_COLUMNS,
    SYMBOL_COLUMNS,
    build_suffix_array,
)
from topicworks.operators.lookup import skew_join
from topicworks.sources.scratch import materialize

MIN_LINES = 2
MIN_BYTES = 40


def dedup_lines(
    docs: DataFrame, *, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence by `doc_id` and line number.

    A run needs at least `min_lines` lines or `min_bytes` UTF-8 bytes to be removed, so a single
    short line that repeats by chance is kept. Lines are split on line feeds and matched exactly.
    Blank lines are ignored when matching and are only removed from inside a duplicate run.

    Returns every row with the deduplicated `text`, the count of non-blank `removed_lines`, and
    `removed_runs`. Each run has a zero-based `first_line` and `last_line`, a count of `lines`, and
    the `source_doc_id` where its longest match first occurred. Existing columns with these output
    names are overwritten; all others are preserved. Null and empty texts are unchanged. Null ids
    sort first. Rows with the same id and text are treated as one document, and different texts
    with the same id are ordered by hash.
    """
    return unpack_columns(
        _remove_duplicate_runs(docs, min_lines, min_bytes),
        text=F.col("text"),
        removed_lines=F.zeroifnull("lines"),
        removed_runs=F.coalesce("runs", F.array()),
    )


def drop_repeated_lines(
    docs: DataFrame, *, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Like `dedup_lines`, but return only the input columns and recompute `n_chars` if present.

    Documents that lose all their lines, such as exact duplicates, are dropped.
    """
    should_keep = F.isnull("runs") | _is_non_blank(F.col("text"))
    recomputed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    overrides = {
        name: column for name, column in recomputed.items() if name in docs.columns
    }
    return unpack_columns(
        _remove_duplicate_runs(docs, min_lines, min_bytes).where(should_keep),
        **overrides,
    )


def _remove_duplicate_runs(
    docs: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    """Return the packed rows with their duplicate `runs` (null if none) and deduplicated `text`."""
    lines_df = materialize(_explode_hashed_lines(docs))
    runs_df = _find_maximal_runs(
        build_suffix_array(lines_df, exact_to=min_lines), min_lines, min_bytes
    )
    text = F.col(f"{ROW_STRUCT_COLUMN}.text")
    deduped_text = F.when(F.isnull("runs"), text).otherwise(
        _delete_runs_from_text(text, F.col("runs"))
    )
    rows_df = pack_columns(docs, "doc_id", _text_version_hash()).toDF(
        ROW_STRUCT_COLUMN, "row_id", "row_version"
    )
    join_condition = (F.col("row_version") == F.col("version")) & F.col(
        "row_id"
    ).eqNullSafe(F.col("doc_id"))
    return skew_join(rows_df, runs_df, join_condition, "left").withColumn(
        "text", deduped_text
    )


def _text_version_hash() -> Column:
    return F.xxhash64("text").alias("version")


def _is_non_blank(text: Column) -> Column:
    # Fast path: the first character is usually enough, which avoids decoding for the regex.
    return (text >= "!") | text.rlike(r"\S")


def _explode_hashed_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, identified by two hashes (96 bits in total)."""
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(i.alias("number"), line.alias("text")),
    )
    non_blank_lines = F.filter(numbered_lines, lambda line: _is_non_blank(line["text"]))
    line = F.col("line.text")
    hashes = F.xxhash64(line), F.crc32(line.cast("binary"))
    return (
        docs.select("doc_id", _text_version_hash(), "text")
        .select(
            *SEQUENCE_COLUMNS, F.posexplode(non_blank_lines).alias("position", "line")
        )
        .select(
            *SEQUENCE_COLUMNS,
            "position",
            F.col("line.number").alias("line_number"),
            F.octet_length(line).alias("bytes"),
            *[
                value.alias(name)
                for value, name in zip(hashes, SYMBOL_COLUMNS, strict=True)
            ],
        )
    )


def _find_maximal_runs(
    suffixes_df: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    """Return the sorted duplicate `runs` and their total `lines` for each affected document."""
    position = F.col("position")
    match_length = F.col("copied")
    doc_window = Window.partitionBy(*SEQUENCE_COLUMNS).orderBy(position)
    match_bytes = sum(
        F.when(
            match_length > offset, F.lead("bytes", offset).over(doc_window)
        ).otherwise(0)
        for offset in range(min_lines)
    )
    meets_threshold = (match_length >= min_lines) | (match_bytes >= min_bytes)
    run = F.struct(
        F.min("line_number").alias("first_line"),
        F.max("line_number").alias("last_line"),
        F.count("*").alias("lines"),
        F.max_by("origin", F.struct(match_length, -position)).alias("source_doc_id"),
    )
    return (
        suffixes_df.withColumn(
            "copy_end", F.when(meets_threshold, position + match_length)
        )
        .withColumn("covered_to", F.max("copy_end").over(doc_window))
        .where(position < F.col("covered_to"))
        .withColumn("kept_before", position - F.row_number().over(doc_window))
        .groupBy(*SEQUENCE_COLUMNS, "kept_before")
        .agg(run.alias("run"))
        .groupBy(*SEQUENCE_COLUMNS)
        .agg(
            F.sort_array(F.collect_list("run")).alias("runs"),
            F.sum("run.lines").alias("lines"),
        )
    )


def _delete_runs_from_text(text: Column, runs: Column) -> Column:
    def build_mask_segment(run: Column, index: Column) -> Column:
        previous_end = F.coalesce(F.get(runs, index - 1)["last_line"], F.lit(-1))
        return F.concat(
            F.array_repeat(F.lit(True), run["first_line"] - previous_end - 1),
            F.array_repeat(F.lit(False), run["last_line"] - run["first_line"] + 1),
        )

    def filter_lines(keep_mask: Column) -> Column:
        return F.filter(
            F.split(text, "\n"),
            lambda _, i: F.coalesce(F.get(keep_mask, i), F.lit(True)),
        )

    return F.array_join(
        bind_once(F.flatten(F.transform(runs, build_mask_segment)), filter_lines), "\n"
    )
