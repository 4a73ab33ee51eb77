"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the source table
directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wagebasket.folders import resolve_output_folder
from wagebasket.jobs.common import overwrite_table
from wagebasket.llm import decontamination, line_dedup, packing, toxicity
from wagebasket.llm.jaccard_join import JaccardJoin
from wagebasket.llm.jobs import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only in the first document containing it; drop documents with no lines left."""
    cleaned = line_dedup.drop_shared_lines(docs)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin(docs).deduplicated()


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the packing plan.

    Each stage's output is written as Parquet under the stage name in `output_dir` (by default a new
    directory in `spark.checkpoint.dir`) and read back as the next stage's input. The plan refers to
    the texts in the `decontamination` output. Null and empty texts pass every filter and are packed
    as a single end token. An empty input table produces an empty plan.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), folder, name)
    return docs
