"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index."""

import numpy as np

# Bounds and scores sum the same terms in different orders, so allow for floating-point error.
_DECIMALS = 9


class BlockMaxIndex:
    """Posting lists partitioned into blocks of examples, with a maximum weight per term and block.

    The maxima give an upper bound on the similarity of every example in a block. A search scans
    blocks in descending order of that bound and stops when no remaining block can affect the top k.
    """

    def __init__(
        self,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 64,
    ):
        """Build the index from three parallel arrays with one element per posting."""
        n_blocks = example_ids.max(initial=0) // block_size + 1
        cells = terms.astype(np.int64) * n_blocks + example_ids // block_size
        order = np.argsort(cells, kind="stable")
        maxima = np.zeros(n_terms * n_blocks)
        np.maximum.at(maxima, cells, weights)

        self._block_size = block_size
        self._maxima = maxima.reshape(n_terms, n_blocks)
        self._offsets = np.searchsorted(cells[order], np.arange(len(maxima) + 1))
        self._slots = (example_ids[order] % block_size).astype(np.int16)
        self._weights = weights[order]

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top `k` examples by dot product.

        Only positive scores are included. Ties are broken by lowest ID.
        """
        upper_bounds = weights @ self._maxima[terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        example_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 8
        while len(pending_blocks):
            batch_example_ids, batch_scores = self._score_blocks(
                terms, weights, pending_blocks[:batch_size]
            )
            example_ids = np.concatenate([example_ids, batch_example_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((example_ids, -scores))[:k]
            example_ids = example_ids[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            if len(top_k) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMALS
                ]
            batch_size *= 2
        return example_ids, scores

    def _score_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = (terms[:, None] * self._maxima.shape[1] + blocks).ravel()
        starts = self._offsets[cells]
        sizes = self._offsets[cells + 1] - starts
        cell_idx = np.repeat(np.arange(len(cells)), sizes)
        postings = (
            np.arange(len(cell_idx)) + (starts + sizes - np.cumsum(sizes))[cell_idx]
        )

        term_idx, block_idx = np.divmod(cell_idx, len(blocks))
        slots = block_idx * self._block_size + self._slots[postings]
        scores = np.bincount(slots, self._weights[postings] * weights[term_idx])
        (nonzero_slots,) = scores.nonzero()
        block_idx, slot_idx = np.divmod(nonzero_slots, self._block_size)
        return blocks[block_idx] * self._block_size + slot_idx, scores[
            nonzero_slots
        ].round(_DECIMALS)
