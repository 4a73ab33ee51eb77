"""Detect license texts in documents by diagonal voting, using only built-in Spark functions.

Each word trigram in a document is hashed and joined to its occurrences in the templates. A hit
votes for its *diagonal*, the document position minus the template position. An exact copy puts all
its votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one,
so nearby diagonals are merged. A span with enough votes is then verified against the template by
word-level edit distance. Only hits are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    col,
    collect_list,
    collect_set,
    count_if,
    decode,
    floor,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wagebasket.llm.documents import (
    KEY,
    join_results,
    select_keyed_rows,
    select_keyed_texts,
)
from wagebasket.llm.expressions import alphanumeric_words, let, word_ngrams
from wagebasket.llm.license_texts import BASE_PHRASES, NOTICES
from wagebasket.llm.tasks import checkpoint_and_free_shuffles
from wagebasket.operators.joins import join_skewed
from wagebasket.operators.sizing import DEFAULT_LIMITS, Limits

# The first code point after the Basic Multilingual Plane. The next million are all valid.
_FIRST_SYMBOL = 0x10000


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching thresholds. A match may differ in `max_edit_percent` of a template's words.

    Templates shorter than `exact_below_words` are treated as license names and must match exactly.
    Diagonals are merged if they are at most `max_shift` words apart.
    """

    run_words: int = 3
    max_edit_percent: int = 20
    exact_below_words: int = 12
    max_shift: int = 8


DEFAULT_TOLERANCE = MatchTolerance()


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the `label` and `text` of the built-in phrases and notices."""
    entries = [
        struct(lit(label).alias("label"), lit(text).alias("text"))
        for label, text in (*BASE_PHRASES, *NOTICES)
    ]
    return spark.range(0, 1, numPartitions=1).select(inline(array(entries)))


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    tolerance: MatchTolerance = DEFAULT_TOLERANCE,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one row per verified document span that matches one of the `templates`.

    Each row has the document's key, the template's `label` and `template_id` (see `template_id`),
    the span's `first_word` (0-based) and `n_words`, and a `similarity` that is 1 for an exact
    match. Words are sequences of letters and digits, with A to Z lowercased.

    Null and empty texts never match, nor do templates shorter than one n-gram. Duplicate
    documents and duplicate templates are reported once. Other columns are ignored.
    """
    templates = checkpoint_and_free_shuffles(_prepare_templates(templates, tolerance))
    spans = _find_candidate_spans(docs, templates, tolerance, limits)
    span = struct("template_id", "readings")
    spans_by_doc = checkpoint_and_free_shuffles(
        spans.groupBy(*KEY).agg(collect_list(span).alias("spans"))
    )
    candidates = join_results(select_keyed_rows(docs), spans_by_doc, "inner", limits)
    return _verify_candidates(candidates, templates, limits)


def template_id(label: Column, text: Column) -> Column:
    return xxhash64(label, text)


def _prepare_templates(templates: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    length = size("template")
    edit_budget = floor(length * tolerance.max_edit_percent / 100).cast("int")
    max_edits = when(length < tolerance.exact_below_words, 0).otherwise(edit_budget)
    tokenized = templates.select(
        template_id(col("label"), col("text")).alias("template_id"),
        "label",
        alphanumeric_words(col("text")).alias("template"),
    )
    return tokenized.distinct().withColumns({"length": length, "max_edits": max_edits})


def _hash_ngrams(df: DataFrame, words_col: str, pos_col: str, n: int) -> DataFrame:
    """Explode `words_col` into one row per n-gram, with `run_hash` and a position in `pos_col`."""
    ngrams = df.select(
        "*", posexplode(word_ngrams(col(words_col), n)).alias(pos_col, "run")
    )
    return ngrams.withColumn("run_hash", xxhash64("run")).drop(words_col, "run")


def _find_candidate_spans(
    docs: DataFrame, templates: DataFrame, tolerance: MatchTolerance, limits: Limits
) -> DataFrame:
    """Return candidate alignments (`readings`) for each band of diagonals with enough votes."""
    ngram_size = tolerance.run_words
    tokenized = select_keyed_texts(docs).select(
        *KEY, alphanumeric_words(col("text")).alias("words")
    )
    hits = join_skewed(
        _hash_ngrams(tokenized, "words", "position", ngram_size),
        _hash_ngrams(templates.drop("label"), "template", "offset", ngram_size),
        ["run_hash"],
        limits=limits,
    )
    group_keys = [*KEY, "template_id", "length", "max_edits"]
    diagonal = col("diagonal")
    diagonals = hits.groupBy(
        *group_keys, (col("position") - col("offset")).alias("diagonal")
    ).agg(
        size(collect_set("offset")).alias("votes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )

    window = Window.partitionBy(group_keys).orderBy(diagonal)
    gap = diagonal - lag(diagonal).over(window)
    is_new_band = gap > least("max_edits", lit(tolerance.max_shift))
    bands = (
        diagonals.withColumn("is_apart", is_new_band)
        .withColumn("band", count_if("is_apart").over(window))
        .groupBy(*group_keys, "band")
        .agg(
            F.sum("votes").alias("votes"),
            max_by(diagonal, struct("votes", diagonal)).alias("winner"),
            max_by(diagonal, struct(-col("first_offset"), "votes", diagonal)).alias(
                "head"
            ),
            max_by(diagonal, struct("last_offset", "votes", diagonal)).alias("tail"),
        )
    )

    # The head or tail may be a spurious hit, so also try the top-voted diagonal at each end.
    alignments = [
        struct(
            greatest(col(start), lit(0)).alias("first_word"),
            (col(end) + col("length")).alias("stop_word"),
        )
        for start in ("head", "winner")
        for end in ("tail", "winner")
    ]
    # An edit changes at most `ngram_size` n-grams, so a span with fewer votes cannot match.
    min_votes = col("length") - ngram_size + 1 - ngram_size * col("max_edits")
    return bands.filter(col("votes") >= min_votes).select(
        *KEY, "template_id", array_distinct(array(alignments)).alias("readings")
    )


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, limits: Limits
) -> DataFrame:
    """Keep the best alignment of each span, if it is within `max_edits` of the template."""

    def attach_span_words(words: Column) -> Column:
        def attach_words(alignment: Column) -> Column:
            span_words = F.slice(
                words,
                alignment.first_word + 1,
                alignment.stop_word - alignment.first_word,
            )
            return alignment.withField("words", span_words)

        return transform(
            "spans",
            lambda span: span.withField(
                "readings", transform(span.readings, attach_words)
            ),
        )

    def score_alignment(alignment: Column) -> Column:
        edits = levenshtein(
            _encode_words(alignment.words), _encode_words(col("template"))
        )
        return struct(
            edits.alias("edits"),
            alignment.first_word.alias("first_word"),
            size(alignment.words).alias("n_words"),
        )

    spans = candidates.select(
        *KEY, inline(let(alphanumeric_words(col("row.text")), attach_span_words))
    )
    return (
        join_skewed(spans, templates, ["template_id"], limits=limits)
        .withColumn("best", array_min(transform("readings", score_alignment)))
        .filter(col("best.edits") <= col("max_edits"))
        .select(
            *KEY,
            "label",
            "template_id",
            col("best.first_word").cast("long").alias("first_word"),
            col("best.n_words").cast("long").alias("n_words"),
            (1 - col("best.edits") / col("length")).alias("similarity"),
        )
        .distinct()
    )


def _encode_words(words: Column) -> Column:
    """Encode each word as one character: unique per template word, shared by all other words."""
    code_points = transform(
        words, lambda word: array_position("template", word) + _FIRST_SYMBOL
    )
    hex_codes = transform(
        code_points, lambda code_point: lpad(F.hex(code_point), 8, "0")
    )
    return decode(unhex(array_join(hex_codes, "")), "UTF-32")
