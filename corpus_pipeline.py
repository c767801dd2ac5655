"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns. See each operator's docstring for how it handles
nulls, empty texts and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from topicworks.llm.jaccard import drop_near_duplicates
from topicworks.llm.line_dedup import drop_repeated_lines
from topicworks.llm.mixing import resample_documents
from topicworks.llm.parity_sketch import SimilarityConfig
from topicworks.llm.quality import filter_by_quality
from topicworks.llm.queries import quality_model, training_mix, training_sequences
from topicworks.sources.scratch import scratch_folder, scratch_scope
from topicworks.sources.topics import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on the labels in `sf_dir`."""
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that become empty."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target share of words."""
    return resample_documents(docs, training_mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document copy into 2048-token sequences, keeping token IDs."""
    return training_sequences(docs, keep_ids=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Each stage's output is written to `<output>/<stage>`, or to a scratch directory, and read back.
    """
    output_dir = output or scratch_folder(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
