"""Shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from footfall.llm.arrays import GOLDEN_GAMMA, find_run_starts, splitmix64

UNSET = np.iinfo(np.uint64).max


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the distinct `width`-word shingles as sorted 64-bit hashes. Fewer words form a single shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    num_shingles = max(1, len(word_hashes) - width + 1)
    shingles = word_hashes[:num_shingles]
    for shift in range(1, min(width, len(word_hashes))):
        shingles = shingles * GOLDEN_GAMMA + word_hashes[shift : shift + num_shingles]
    shingles = np.sort(shingles)
    return shingles[find_run_starts(shingles)]


def signatures(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Return a `size`-slot signature per set. Two sets match in a slot with probability equal to their Jaccard index.

    Each element seeds its own permutation of the slots and gives the slot at rank j a candidate value of
    j plus a random fraction. Each slot keeps its minimum. An element never gives two slots the same rank,
    which reduces variance. Each Fisher-Yates step is vectorised across elements, and a set stops early
    once all its slots are filled, because later ranks cannot produce smaller values.
    """
    min_hashes = np.full((len(sets), size), UNSET)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    seeds = np.concatenate(sets)

    def update_slots(
        rank: int, slots: np.ndarray, random_bits: np.ndarray
    ) -> np.ndarray:
        """Update one slot minimum per element, and return the indices of elements whose set has unfilled slots."""
        np.minimum.at(
            min_hashes.ravel(),
            set_ids * size + slots,
            np.uint64(rank << 40) | (random_bits >> 24),
        )
        return np.flatnonzero((min_hashes.max(axis=1) == UNSET)[set_ids])

    def sample_swaps(rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return random bits per element, and a swap index in [`rank`, `size`) derived from the lowest 24 bits."""
        random_bits = splitmix64(seeds + np.uint64(rank * int(GOLDEN_GAMMA) % 2**64))
        return random_bits, rank + (
            (random_bits & 0xFFFFFF) * (size - rank) >> 24
        ).astype(np.int64)

    # Large sets fill every slot at rank 0, so per-element permutations are only allocated for small sets.
    random_bits, swap_indices = sample_swaps(0)
    active = update_slots(0, swap_indices, random_bits)
    permutations = np.tile(np.arange(size, dtype=np.min_scalar_type(size)), len(active))
    offsets = np.arange(len(active)) * size
    permutations[offsets + swap_indices[active]] = 0
    for rank in range(1, size):
        if not len(active):
            break
        seeds, set_ids = seeds[active], set_ids[active]
        random_bits, swap_indices = sample_swaps(rank)
        slots = permutations[offsets + swap_indices]
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        active = update_slots(rank, slots, random_bits)
        offsets = offsets[active]
    return min_hashes


def hash_bands(min_hashes: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands, and hash each band together with its index."""
    bands = min_hashes.reshape(len(min_hashes), num_bands, -1)
    hashes = splitmix64(np.arange(num_bands, dtype=np.uint64))
    for row in range(bands.shape[2]):
        hashes = splitmix64(hashes + bands[:, :, row])
    return hashes
