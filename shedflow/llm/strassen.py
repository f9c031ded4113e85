"""Exact integer matrix multiplication using Strassen's algorithm ("Gaussian Elimination is not Optimal", 1969)."""

import numpy as np


def multiply(left: np.ndarray, right: np.ndarray, leaf: int = 16) -> np.ndarray:
    """Compute ``left @ right`` from seven half-size products, recursing until any dimension is at most ``leaf``.

    Uses only integer addition and multiplication. With 64-bit elements an intermediate sum may overflow, but the
    wraparound cancels out, so the result is exact as long as it fits in 64 bits.
    """
    rows, columns = len(left), right.shape[1]
    if min(rows, len(right), columns) <= leaf:
        return left @ right
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b12, b21, b22 = _split_quadrants(right)
    m1 = multiply(a11 + a22, b11 + b22, leaf)
    m2 = multiply(a21 + a22, b11, leaf)
    m3 = multiply(a11, b12 - b22, leaf)
    m4 = multiply(a22, b21 - b11, leaf)
    m5 = multiply(a11 + a12, b22, leaf)
    m6 = multiply(a21 - a11, b11 + b12, leaf)
    m7 = multiply(a12 - a22, b21 + b22, leaf)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[
        :rows, :columns
    ]


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split a matrix into four quadrants, zero-padding odd dimensions first."""
    rows, columns = matrix.shape
    mid_row = (rows + 1) // 2
    mid_col = (columns + 1) // 2
    if rows % 2 or columns % 2:
        unpadded = matrix
        matrix = np.zeros_like(matrix, shape=(2 * mid_row, 2 * mid_col))
        matrix[:rows, :columns] = unpadded
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )
