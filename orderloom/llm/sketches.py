"""Shingle sets, bottom-k sketches and near-duplicate clustering within a single task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    changes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from orderloom.llm.words import WHITESPACE_TRANSLATION, ngram_hashes, split_words


@dataclass(frozen=True)
class SimilarityRule:
    """Rule linking documents whose shingle sets have a Jaccard similarity of at least `percent`%.

    A sketch holds the `sketch_size` smallest shingle hashes. For a pair exactly at the threshold,
    the sketch estimate gives a false negative with probability at most `miss_chance`. This
    probability drops sharply for more similar pairs.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def least_overlap(self) -> int:
        """Minimum number of values in a full union sketch that must occur in both documents."""
        k, p = self.sketch_size, self.percent / 100
        binomial_pmf = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf)))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct 64-bit shingle hashes, sorted ascending so its sketch is a prefix."""
    words = split_words(texts, WHITESPACE_TRANSLATION)
    shingles = ngram_hashes(words.hashes(), words.offsets, shingle_words).view(np.int64)
    offsets = words.offsets.tolist()
    for start, stop in zip(offsets, offsets[1:]):
        first_shingle = max(start, min(start + shingle_words, stop) - 1)
        sorted_hashes = np.sort(shingles[first_shingle:stop])
        yield sorted_hashes[changes(sorted_hashes)]


def merge_linked(
    texts: pa.Array,
    labels: np.ndarray,
    rule: SimilarityRule,
    num_probes: int | None = None,
):
    """Return a copy of `labels` with the clusters of linked documents merged to their minimum label.

    If `num_probes` is set, only links between the first `num_probes` documents and the rest are
    checked. Documents that already share a label are never compared.
    """
    doc_shingles = list(shingle_sets(texts, rule.shingle_words))
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    offsets = sizes_to_offsets(sizes)
    unique_hashes, shingle_ids = np.unique(
        np.concatenate(doc_shingles), return_inverse=True
    )

    sketch_sizes = np.minimum(sizes, rule.sketch_size)
    values = shingle_ids[concat_ranges(offsets[:-1], sketch_sizes)]
    doc_idx = parent_indices(sizes_to_offsets(sketch_sizes))
    sketches = np.full((len(doc_shingles), rule.sketch_size), len(unique_hashes))
    sketches[doc_idx, concat_ranges(0, sketch_sizes)] = values
    postings = doc_idx[np.argsort(values, kind="stable")]
    posting_sizes = np.bincount(values)
    posting_offsets = sizes_to_offsets(posting_sizes)

    labels = labels.copy()
    min_overlap = rule.least_overlap
    probe_ranks = np.zeros(len(unique_hashes) + 1, np.int64)
    for probe in range(len(doc_shingles) - 1 if num_probes is None else num_probes):
        first_candidate = probe + 1 if num_probes is None else num_probes
        candidates = first_candidate + np.flatnonzero(
            labels[first_candidate:] != labels[probe]
        )
        if not len(candidates):
            continue
        probe_sketch = sketches[probe, : sketch_sizes[probe]]
        hits = postings[
            concat_ranges(posting_offsets[probe_sketch], posting_sizes[probe_sketch])
        ]
        required_overlap = min(
            min_overlap, math.ceil(rule.percent * sizes[probe] / 100)
        )
        candidates = candidates[
            np.bincount(hits, minlength=len(doc_shingles))[candidates]
            >= required_overlap
        ]

        probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
        probe_ranks[probe_shingles] = np.arange(1, len(probe_shingles) + 1)
        candidates = candidates[
            _shared_in_union_sketch(probe_ranks[sketches[candidates]])
            >= required_overlap
        ]
        if len(candidates):
            in_probe = (
                probe_ranks[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                > 0
            )
            overlap = np.add.reduceat(
                in_probe, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            linked = candidates[
                100 * overlap
                >= rule.percent * (sizes[probe] + sizes[candidates] - overlap)
            ]
            labels_to_merge = labels[np.append(linked, probe)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        probe_ranks[probe_shingles] = 0
    return labels


def _shared_in_union_sketch(ranks: np.ndarray) -> np.ndarray:
    """Count how many of the k smallest values in each pair's union occur in both sets.

    Each row of `ranks` corresponds to one sorted sketch and holds each value's 1-based rank in the
    probe set, or 0 if the value is absent from it.
    """
    sketch_size = ranks.shape[1]
    is_shared = ranks > 0
    rank_in_union = ranks + np.arange(1, sketch_size + 1) - np.cumsum(is_shared, axis=1)
    return (is_shared & (rank_in_union <= sketch_size)).sum(axis=1)
