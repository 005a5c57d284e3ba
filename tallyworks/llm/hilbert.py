"""Hilbert curve encoding (Skilling, 2004). Points with nearby keys are close in space."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2**bits``. Keys must fit in 63 bits."""
    axes = points.T.astype(np.int64)
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_bit_set = axis & mask > 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & mask - 1)
            axes[0] ^= np.where(is_bit_set, mask - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(points), np.int64)
    for mask in bit_masks:
        flip_mask ^= np.where(axes[-1] & mask, mask - 1, 0)
    axes ^= flip_mask

    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys
