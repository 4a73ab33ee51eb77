"""Prefix-filter signatures: two sets with high Jaccard similarity must share at least one.

Tokens are sorted by document frequency and divided into three classes. A rare token is a signature
by itself. More frequent tokens would produce too many candidate pairs, so they are used only in
combinations of two or three. To limit the number of combinations, each class is hash-partitioned
into groups, and only tokens in the same group are combined.

A token is *covering* if it completes a combination with earlier tokens of its set. Consider the
first token at which two sets share a full combination. Before it, neither set has more covering
tokens than tokens missing from the other. The prefix is therefore extended until it has one more
covering token than a similar set can be missing, which guarantees it contains that combination.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np

from wagebasket.llm.words import mix_hashes


def min_overlap(size, threshold_pct: int):
    """Return the minimum number of tokens that a set of `size` shares with any similar set."""
    return -(-size * threshold_pct // 100)


def signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    size: int,
    threshold_pct: int,
    class_limits: tuple[int, ...],
) -> np.ndarray:
    """Return the signatures of a set of `size`, given its `tokens` that occur in other documents.

    `tokens` are hashes in ascending order. A token whose frequency exceeds k of the `class_limits`
    is combined with k others.
    """
    required_overlap = min_overlap(size, threshold_pct)
    coverage = len(tokens) - required_overlap + 1
    order = np.argsort(frequencies, kind="stable")
    tokens = tokens[order]
    freq_classes = np.searchsorted(class_limits, frequencies[order])
    n_rare = np.count_nonzero(freq_classes == 0)
    if coverage <= n_rare:
        return tokens[: max(coverage, 0)]

    # Both sets must partition the classes identically, so the smaller size sets the group count.
    signature_arrays = [tokens[:n_rare]]
    size_bands = range(required_overlap.bit_length(), size.bit_length() + 1)
    for n_groups in {
        _group_count(2 ** (band - 1), threshold_pct, len(class_limits))
        for band in size_bands
    }:
        if n_groups:
            frequent_tokens = zip(
                tokens[n_rare:].tolist(), freq_classes[n_rare:].tolist()
            )
            hash_sums = _generate_signatures(
                frequent_tokens, n_groups, coverage - n_rare
            )
            signature_arrays.append(mix_hashes(np.fromiter(hash_sums, np.uint64)))
        else:
            signature_arrays.append(tokens[n_rare:coverage])
    return np.unique(np.concatenate(signature_arrays))


def _group_count(size: int, threshold_pct: int, n_frequent_classes: int) -> int:
    """Return about half the standard prefix length, or 0 if the set is too small for combinations.

    A group can hold one token fewer than a combination needs without yielding a signature. The
    overlap must exceed the total number of such tokens across all groups.
    """
    overlap = min_overlap(size, threshold_pct)
    max_uncombined = n_frequent_classes * (n_frequent_classes + 1) // 2
    return min(max(1, (size - overlap) // 2), (overlap - 1) // max_uncombined)


def _generate_signatures(
    tokens: Iterator[tuple[int, int]], n_groups: int, coverage: int
) -> Iterator[int]:
    groups = defaultdict(list)
    for token, freq_class in tokens:
        group_tokens = groups[freq_class, token % n_groups]
        for other_tokens in combinations(group_tokens, freq_class):
            yield sum(other_tokens, token) % 2**64
        coverage -= len(group_tokens) >= freq_class
        if not coverage:
            return
        group_tokens.append(token)
