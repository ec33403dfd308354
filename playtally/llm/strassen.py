"""Strassen matrix multiplication (1969) for 64-bit integers.

The algorithm uses only addition, subtraction and multiplication, so it is valid modulo 2**64. The result is
therefore exact whenever it fits in 64 bits, even if intermediate sums overflow.
"""

from __future__ import annotations

import numpy as np

_LEAF_WIDTH = 16
_MAX_LEVELS = 4


def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` for any compatible shapes, zero-padding both so each recursion level splits evenly."""
    levels = min(_MAX_LEVELS, (max(left.shape[1] - 1, 0) // _LEAF_WIDTH).bit_length())
    padded = (
        np.pad(matrix, [(0, -size % 2**levels) for size in matrix.shape])
        for matrix in (left, right)
    )
    return _strassen_multiply(*padded, levels)[: left.shape[0], : right.shape[1]]


def _strassen_multiply(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return left @ right
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    m1 = _strassen_multiply(a11 + a22, b11 + b22, levels - 1)
    m2 = _strassen_multiply(a21 + a22, b11, levels - 1)
    m3 = _strassen_multiply(a11, b12 - b22, levels - 1)
    m4 = _strassen_multiply(a22, b21 - b11, levels - 1)
    m5 = _strassen_multiply(a11 + a12, b22, levels - 1)
    m6 = _strassen_multiply(a21 - a11, b11 + b12, levels - 1)
    m7 = _strassen_multiply(a12 - a22, b21 + b22, levels - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row, mid_col = (size // 2 for size in matrix.shape)
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )
