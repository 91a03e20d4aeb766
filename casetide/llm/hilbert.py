"""Map grid cells to positions along a Hilbert curve of any dimension (Skilling, 2004)."""

import numpy as np


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``cells``, whose rows are coordinates below ``2**bits``.

    Cells with consecutive indexes are neighbours. A cell's coordinates may use up to 63 bits in total.
    """
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)

    gray_code = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            gray_code = gray_code << 1 | axis >> bit & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code
