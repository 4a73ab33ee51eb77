"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
}

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row text_key count node block shard word words lines kept score toxic label twice bits spans "
    "old new n_lines n_words keep_runs is_first pseudonyms copies cluster held_out _right_doc_id "
    "text_sha256 a.b `c"
).split()

Rows = list[tuple[int | None, str | None]]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1), vocabulary
        )
    return words


def generate_edge_case_rows(seed: int = 1) -> Rows:
    """Generate rows with many duplicate texts, lines and passages, and unusual characters and IDs."""
    rng = random.Random(seed)
    passages = [
        generate_words(rng, size, 300) for size in (3, 12, 13, 14, 34, 35, 36, 60, 200)
    ]
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\r\n",
            "\n\n",
            "one",
            "ONE",
            "two words",
            "Two\x0bwords",
        ),
        *("Ärger ÄRGER ärger", "ärger ärger ärger", "Kelvin İstanbul a b c d e\x1cf"),
        *(
            "ninechars\n ten chars. \néééééééééé\nééééééééé",
            "TEN CHARS.\r\nninechars\néééééééééé",
        ),
        *(
            "nul\x00byte 😀😀",
            "x" * 70_000,
            "x" * 70_000 + "y",
            "la " * 35,
            "lo " * 36,
            "a b " * 99,
        ),
        "Under the MIT License; CC BY-NC, cc by nc. Apache License, Version 2.0 or version 20",
        " ".join(generate_words(rng, 4000)),
    ]
    for _ in range(70):
        parts = [
            (
                apply_random_edits(
                    rng, rng.choice(passages), rng.choice((0, 0, 1, 2)), 300
                )
                if rng.random() < 0.6
                else generate_words(rng, rng.randint(1, 40), 300)
            )
            for _ in range(rng.choice((1, 1, 2, 4)))
        ]
        separators = ("\n", "\n", " ", ". ")
        texts.append("".join(" ".join(part) + rng.choice(separators) for part in parts))
    ids = rng.sample(range(-20, 500), len(texts))
    rows = list(zip(ids, texts))
    rows += rng.sample(rows, 8)
    rows += [(rng.choice(ids), text) for text in rng.sample(texts, 6)]
    rows += [(None, text) for text in rng.sample(texts, 6)]
    rows += [
        (None, None),
        (None, "a line without any id"),
        (None, "A line without any id\nmore"),
    ]
    rng.shuffle(rows)
    return rows


def generate_edge_case_benchmark(rows: Rows) -> Rows:
    """Generate items from excerpts of `rows`, plus short, empty, duplicate and null-ID items."""
    tokenized_texts = [
        split_on_whitespace(text)
        for _, text in rows
        if 20 < len(split_on_whitespace(text)) < 500
    ]
    items = [
        (i, ", ".join(words[2 : 5 + 2 * i])) for i, words in enumerate(tokenized_texts)
    ]
    edge_cases = [
        (40, "ONE"),
        (41, "ärger!"),
        (42, ""),
        (43, None),
        (44, "?"),
        (None, "two words"),
    ]
    return [*items[:12], items[10], (2, items[11][1]), (45, "la " * 20), *edge_cases]


def make_documents_table(rows: Rows) -> pa.Table:
    full_rows = [
        (
            doc_id,
            text,
            None,
            (None, "web", "web", "books")[len(text or "") % 4],
            len(text or ""),
        )
        for doc_id, text in rows
    ]
    return _table("documents", full_rows)


def documents(spark: SparkSession, rows: Rows, n_partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows)).repartition(n_partitions)


def numbered(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(_table(name, rows))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(
    folder: Path, rows: Rows, benchmark: Rows = (), labels: list[tuple] = ()
) -> str:
    pq.write_table(make_documents_table(rows), folder / "documents.parquet")
    pq.write_table(_table("benchmark", benchmark), folder / "benchmark.parquet")
    pq.write_table(_table("labels", labels), folder / "labels.parquet")
    return str(folder)


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as an unordered multiset of tuples, selecting only `columns` if given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def _table(name: str, rows: list[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
