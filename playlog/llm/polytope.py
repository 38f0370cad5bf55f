"""Cross-polytope hashing of vectors.

A vector is turned by pseudo-random rotations (random signs and fast Hadamard
transforms, three times over) and belongs to the axis it is nearest to, with
its sign. Its next nearest axes are the ones where close vectors are most
likely found if not there, so they are probed too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def padded(dimensions: int) -> int:
    return 1 << max(dimensions - 1, 1).bit_length()


def rotations(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Random signs for ``count`` pseudo-rotations."""
    return np.random.default_rng(seed).choice([-1.0, 1.0], size=(count, 3, padded(dimensions)))


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply one pseudo-rotation to the rows; zeros fill up the dimensions."""
    width = signs.shape[1]
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    for flips in signs:
        turned *= flips
        span = 1
        while span < width:
            halves = turned.reshape(len(turned), -1, 2, span)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(turned), width)
            span *= 2
        turned /= np.sqrt(width)
    return turned


def nearest_axes(turned: np.ndarray, probes: int) -> np.ndarray:
    """Numbers (axis * 2 + sign) of the nearest signed axes, nearest first."""
    signed = np.stack([turned, -turned], axis=2).reshape(len(turned), -1)
    if probes == 1:
        return signed.argmax(axis=1)[:, None]
    best = np.argpartition(-signed, probes - 1, axis=1)[:, :probes]
    order = np.argsort(-np.take_along_axis(signed, best, axis=1), axis=1, kind="stable")
    return np.take_along_axis(best, order, axis=1)


def matrix(embeddings: pa.Array) -> np.ndarray:
    """Arrow lists of one length, without nulls, as rows in double precision."""
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(embeddings), -1) if len(embeddings) else values.reshape(0, 1)
