"""One-bit codes of vectors, and bounds of their inner products, inside a task.

A vector is rotated at random and replaced by the signs of its entries, one bit each,
times its alignment with these signs.  What that leaves over is coded again in the
same way, several times.  The product of two decoded vectors estimates their inner product,
and the lengths of what remains uncoded bound the error for certain (Cauchy-Schwarz).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Codes(NamedTuple):
    """``bits`` (vector, layer, 64-bit word), ``scales`` (vector, layer), and lengths of coded part, rest and whole."""

    bits: np.ndarray
    scales: np.ndarray
    coded: np.ndarray
    rest: np.ndarray
    length: np.ndarray


def rotation(width: int) -> np.ndarray:
    """The same random rotation for all vectors of ``width`` entries."""
    turned, _ = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))
    return turned


def encode(vectors: np.ndarray, layers: int) -> Codes:
    rest = vectors @ rotation(vectors.shape[1])
    length = np.linalg.norm(rest, axis=1)
    coded, bits, scales = np.zeros_like(rest), [], []
    for _ in range(layers):
        up = rest >= 0
        scale = np.abs(rest).mean(1)
        part = np.where(up, scale[:, None], -scale[:, None])
        coded, rest = coded + part, rest - part
        packed = np.packbits(up, axis=1)
        bits.append(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64))
        scales.append(scale)
    return Codes(np.stack(bits, 1), np.stack(scales, 1), np.linalg.norm(coded, axis=1), np.linalg.norm(rest, axis=1), length)


def decoded(codes: Codes, width: int) -> np.ndarray:
    """The vectors that the codes stand for: in each layer, every bit is the scale with a sign."""
    up = np.unpackbits(codes.bits.view(np.uint8), axis=2)[:, :, :width]
    return np.einsum("vl,vlw->vw", codes.scales, 2.0 * up - 1)


def bounds(a: Codes, b: Codes, vectors_a: np.ndarray, vectors_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of all ``a`` with all ``b``, estimated from their decoded vectors, and how far each may be off."""
    error = a.length[:, None] * b.rest + a.rest[:, None] * b.coded
    return vectors_a @ vectors_b.T, error + 1e-9 * (1 + a.length[:, None] * b.length)
