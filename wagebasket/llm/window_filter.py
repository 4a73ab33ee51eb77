"""Single-pass prefilter for documents that may contain any of a large set of word windows.

Window (n-gram) hashes are stored in a Bloom filter of at most 32 MB. For up to four million windows
the false positive rate is about one in a billion. It rises beyond that, but there are never false
negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, collect_set, count, size, split

from wagebasket.llm.tasks import Columns, apply_text_model, map_chunks
from wagebasket.llm.words import ALPHANUMERIC, Words, chain, sliding_reduce

# The Bloom filter allocates one 64-bit cell per window, up to this limit.
_MAX_CELLS = 2**22
_PROBES = 12


def prefilter_documents(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` of rows containing any of `windows`, plus a few false positives.

    `windows` must be pinned and non-empty. Each `window` consists of alphanumeric words separated
    by single spaces.
    """
    width = size(split("window", " "))
    n_windows, widths = windows.agg(count("*"), collect_set(width)).first()
    cells = np.zeros(min(n_windows, _MAX_CELLS), np.int64)
    texts = windows.selectExpr("window AS text")
    bits = map_chunks(
        texts, partial(_compute_filter_bits, len(cells)), "cell bigint, bit bigint"
    )
    cell_masks = bits.groupBy("cell").agg(bit_or("bit").alias("bits")).toArrow()
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()

    predicate = partial(_check_membership, cells, widths)
    flagged = apply_text_model(
        docs.select("doc_id", "text"), predicate, "passes boolean", with_rows=True
    )
    return flagged.filter("passes").select("row.*")


def _probe(
    hashes: np.ndarray, seed: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's cell index and bit mask for the probe with the given `seed`."""
    bit_positions = (chain(hashes, np.uint64(seed)) % (64 * n_cells)).astype(np.int64)
    return bit_positions >> 6, 1 << (bit_positions & 63)


def _compute_filter_bits(n_cells: int, windows: pa.RecordBatch) -> Columns:
    words = Words(windows["text"], ALPHANUMERIC)
    word_hashes = words.hashes()
    starts = words.bounds[:-1]
    widths = words.counts()
    hashes = np.concatenate(
        [
            sliding_reduce(word_hashes, width)[starts[widths == width]]
            for width in np.unique(widths)
        ]
    )
    cells, bits = np.hstack([_probe(hashes, seed, n_cells) for seed in range(_PROBES)])
    return {"cell": cells, "bit": bits}


def _check_membership(cells: np.ndarray, widths: list[int], texts: pa.Array) -> Columns:
    words = Words(texts, ALPHANUMERIC)
    word_hashes = words.hashes()
    text_indices = words.owners()
    is_candidate = np.zeros(len(texts), bool)
    for width in widths:
        hashes = sliding_reduce(word_hashes, width)
        candidate_starts = np.arange(len(hashes))
        for seed in range(_PROBES):
            cell, bit = _probe(hashes[candidate_starts], seed, len(cells))
            candidate_starts = candidate_starts[(cells[cell] & bit) != 0]
        is_candidate[text_indices[candidate_starts]] = True
    return {"passes": is_candidate}
