"""Jobs that run each corpus operator on a folder's full `documents` table with standard settings.

Deduplication jobs that rewrite text output a SHA-256 of the new text, which makes runs easy to
compare. The underlying operators return the text itself.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    count_if,
    crc32,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    when,
)

from wagebasket.llm import (
    decontamination,
    exact_dedup,
    language_model,
    licenses,
    line_dedup,
    packing,
    pseudonyms,
    substring_dedup,
    toxicity,
)
from wagebasket.llm.documents import (
    KEY,
    join_results,
    select_keyed_texts,
    text_or_empty,
)
from wagebasket.llm.expressions import count_alphanumeric_words
from wagebasket.llm.jaccard_join import JaccardJoin, SimilarityConfig
from wagebasket.llm.license_texts import BASE_PHRASES
from wagebasket.llm.tasks import checkpoint_and_free_shuffles

KEY_SETTING = "spark.wagebasket.pseudonyms.secret"
# For trial runs only: anyone can reverse pseudonyms generated with this key.
TRIAL_KEY = "trial-key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the corpus."""
    docs = read_table(spark, source_dir, "documents")
    return language_model.score_documents(docs, held_out=_assign_fold(10) == 0)


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate lines of 10+ characters, keeping each only in the first document containing it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.apply_keep_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(text_or_empty(), "kept_sha256")
    )


def exact_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, source_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every span of 35 or more words that occurs more than once in the corpus."""
    docs = read_table(spark, source_dir, "documents")
    cleaned = substring_dedup.remove_repeated_spans(docs, min_words=35)
    normalised_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text, "kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much of each document is covered by 13-grams from benchmark items."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ","), "items_sha256"),
        "contaminated",
    )


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonymise PII using the key configured in `spark.wagebasket.pseudonyms.secret`."""
    key = spark.conf.get(KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        warnings.warn(
            f"Anyone can undo these pseudonyms. Set {KEY_SETTING}.", stacklevel=2
        )
    pseudonymised = pseudonyms.pseudonymise(
        read_table(spark, source_dir, "documents"), key
    )
    return pseudonymised.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        _listed(array_distinct("pseudonyms.kind")).alias("kinds"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document by its nearest labelled neighbours, holding out 25% of the labels."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(4).eqNullSafe(2)
    nearest = get("evidence", 0)
    return toxicity.score_toxicity(docs, labels.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        nearest.doc_id.alias("nearest_id"),
        nearest.similarity.alias("nearest_similarity"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences with mixed sources and no duplicate texts."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"))


def license_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the licenses each document names or quotes, with the offsets of base phrase matches."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    base_ids = [
        licenses.template_id(lit(label), lit(text)) for label, text in BASE_PHRASES
    ]
    is_base = col("template_id").isin(base_ids)
    matches = licenses.find_licenses(docs, licenses.standard_templates(spark))
    match_stats = matches.groupBy(*KEY).agg(
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("first_word"))).alias("first_word"),
        F.max(when(is_base, col("first_word"))).alias("last_word"),
        _listed(collect_set(when(is_base, col("label")))).alias("base_labels"),
        _listed(collect_set("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    n_words = count_alphanumeric_words(col("text")).alias("n_words")
    word_counts = select_keyed_texts(docs).select(*KEY, n_words)
    summary = join_results(
        word_counts, checkpoint_and_free_shuffles(match_stats), "left"
    ).drop("text_key")
    return summary.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def near_copy_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicates linked by at least 90% Jaccard similarity on three-word shingles."""
    docs = read_table(spark, source_dir, "documents")
    return JaccardJoin(docs, SimilarityConfig(shingle_words=3, percent=90)).components()


def _assign_fold(num_folds: int) -> Column:
    """Hash `doc_id` to a fold in `[0, num_folds)`, deterministically across runs and engines."""
    return crc32(col("doc_id").cast("string")) % num_folds


def _sha256(text: Column, name: str) -> Column:
    return sha2(text, 256).alias(name)


def _listed(values: Column) -> Column:
    return array_join(sort_array(values), ",")
