"""Word shingling, MinHash signatures, and clustering by exact Jaccard similarity."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linesift.llm.arrays import (
    GOLDEN_GAMMA,
    mark_run_starts,
    find_words,
    flatten_bytes,
    hash_byte_ranges,
    mix64,
    runs,
    slices_by_bytes,
)
from linesift.operators.components import merge_roots

NUM_PERMUTATIONS = 128

_BATCH_BYTES = 2**19
_SHINGLES_PER_STEP = 1024
_PERMUTATIONS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_INVERSES = np.array(
    [pow(int(factor), -1, 2**32) for factor in _PERMUTATIONS], np.uint32
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``shingle_size`` words produces a single shingle, and a text with no words produces none.
    """
    for rows in slices_by_bytes(texts, _BATCH_BYTES):
        data, offsets = flatten_bytes(pc.ascii_lower(texts[rows]))
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        starts, lengths, word_offsets = find_words(in_word, offsets)
        word_hashes = hash_byte_ranges(data, starts, lengths)
        shingles = _hash_shingles(word_hashes, shingle_size)
        for start, stop in zip(word_offsets.tolist(), word_offsets[1:].tolist()):
            if stop - start >= shingle_size:
                text_shingles = np.sort(shingles[start : stop - shingle_size + 1])
                yield text_shingles[mark_run_starts(text_shingles)]
            else:
                yield _hash_shingles(word_hashes[start:stop], max(1, stop - start))


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature of ``NUM_PERMUTATIONS`` values.

    Each value holds 16 bits of the shingle that sorts first under one permutation. Two signatures
    match at a given position with probability equal to the Jaccard similarity of their sets.
    """
    min_hashes = np.full(NUM_PERMUTATIONS, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_STEP):
        chunk = shingles[start : start + _SHINGLES_PER_STEP].astype(np.uint32)
        np.minimum(
            min_hashes,
            np.multiply.outer(_PERMUTATIONS, chunk).min(axis=1),
            out=min_hashes,
        )
    return (min_hashes * _INVERSES >> 16).astype(np.int16)


def cluster_by_similarity(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the smallest index in its connected component.

    Two sets are connected if their Jaccard similarity is at least ``threshold``. All intersection
    sizes come from one matrix product over the shingles that appear in more than one set.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    _, doc_freqs = runs(shingles[order])
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    offset = 0
    for start in range(0, len(doc_freqs), _SHINGLES_PER_STEP):
        counts = doc_freqs[start : start + _SHINGLES_PER_STEP]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[set_indices[offset : offset + len(columns)], columns] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
        offset += len(columns)
    union = sizes[:, None] + sizes - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    return find_component_roots(is_similar & (intersection > 0))


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    merge_roots(roots, *np.nonzero(adjacency))
    return roots


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    count = max(0, len(word_hashes) - shingle_size + 1)
    hashes = word_hashes[:count]
    for offset in range(1, shingle_size):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[offset : offset + count]
    return mix64(hashes)
