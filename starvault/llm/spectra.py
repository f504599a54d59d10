"""Eigendecompositions that grow by rank-one updates, many at a time.

Adding a vector v to a symmetric matrix with eigenvalues d and eigenvectors U moves the
eigenvalues to the roots of the secular equation 1 + sum z_j^2 / (d_j - x) = 0 with z = U'v, one
between every two old ones. Directions that v has no part in, and all but one of equal
eigenvalues, keep theirs and are left out of the equation (deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TINY = 8 * np.finfo(float).eps
_MOST_STEPS = 12  # four are usual; a rare root that needs more is off by a millionth of its room


@dataclass
class Spectra:
    """The scatter matrices of some separate sets of rows: number and mean of the rows, eigenvalues (rising), vectors (columns)."""

    count: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, sets: int, size: int) -> Spectra:
        return cls(np.zeros(sets), np.zeros((sets, size)), np.zeros((sets, size)), np.tile(np.eye(size), (sets, 1, 1)))

    def add_rows(self, rows: np.ndarray, use: np.ndarray) -> None:
        """One more row for every set with ``use`` 1."""
        away = rows - self.mean
        self.add(away * np.sqrt(use * self.count / (self.count + 1))[:, None])
        self.count = self.count + use
        self.mean = self.mean + away * (use / np.maximum(self.count, 1))[:, None]

    def add(self, vector: np.ndarray) -> None:
        """Add each vector's outer product to its set's matrix."""
        old, vectors = self.values, self.vectors
        part = np.einsum("sij,si->sj", vectors, vector)
        total = np.sqrt((part**2).sum(1))[:, None]
        scale = np.maximum(old[:, -1:], total**2)
        # Equal eigenvalues: turn their vectors so that only the last has a part in the update.
        for k in np.flatnonzero((np.diff(old) <= _TINY * scale).any(0)):
            turn = (old[:, k + 1] - old[:, k] <= _TINY * scale[:, 0]) & (part[:, k] != 0)
            length = np.where(turn, np.hypot(part[:, k], part[:, k + 1]), 1)
            c, s = np.where(turn, part[:, k + 1] / length, 1)[:, None], np.where(turn, part[:, k] / length, 0)[:, None]
            one, other = vectors[:, :, k].copy(), vectors[:, :, k + 1].copy()
            vectors[:, :, k], vectors[:, :, k + 1] = c * one - s * other, s * one + c * other
            part[:, k], part[:, k + 1] = np.where(turn, 0, part[:, k]), np.where(turn, length, part[:, k + 1])
        active = np.abs(part) * total > _TINY * scale
        part = np.where(active, part, 0)

        # The next eigenvalue that takes part bounds each root; the last is bounded by the vector's length.
        pole = np.where(active, old, np.inf)
        above = np.minimum.accumulate(pole[:, ::-1], 1)[:, ::-1]
        above = np.column_stack([above[:, 1:], np.full(len(old), np.inf)])
        last = np.isinf(above)
        room = np.where(active, np.where(last, total**2 * (1 + _TINY), above - np.where(active, old, 0)), 1.0)
        apart = np.where(active[:, None, :] & active[:, :, None], old[:, None, :] - old[:, :, None], np.inf)  # [set, root, pole]
        np.einsum("sii->si", apart)[...] = np.where(active, 0, np.inf)
        moved = self._roots(apart, part**2, room, last)

        # The vector for which these roots are exact gives orthogonal eigenvectors, however near the roots are.
        with np.errstate(invalid="ignore", divide="ignore"):
            ratio = np.where(np.isinf(apart), 1, (apart - moved[:, :, None]) / apart)
        np.einsum("sii->si", ratio)[...] = np.where(active, moved, 0)
        exact = np.sqrt(np.abs(ratio.prod(1))) * np.sign(part)
        turned = exact[:, None, :] / (apart - moved[:, :, None])
        np.einsum("sii->si", turned)[...] += ~active
        turned /= np.sqrt((turned**2).sum(2))[:, :, None]
        self.values = old + np.where(active, moved, 0)
        self.vectors = vectors @ turned.transpose(0, 2, 1)
        if (np.diff(self.values) < 0).any():
            order = np.argsort(self.values, 1)
            self.values = np.take_along_axis(self.values, order, 1)
            self.vectors = np.take_along_axis(self.vectors, order[:, None, :], 2)

    @staticmethod
    def _roots(apart: np.ndarray, weight: np.ndarray, room: np.ndarray, last: np.ndarray) -> np.ndarray:
        """How far each eigenvalue moves: a rational function through the two nearest poles gives each next guess, halving the bounds is the way out."""
        low, high, at = np.zeros_like(room), room.copy(), room / 2
        before = apart <= 0  # poles up to the root
        for _ in range(_MOST_STEPS):
            term = weight[:, None, :] / (apart - at[:, :, None])
            slope = term / (apart - at[:, :, None])
            value, size = 1 + term.sum(2), np.abs(term).sum(2)
            settled = (np.abs(value) <= 8 * _TINY * (1 + size)) | (size == 0)
            if settled.all():
                break
            low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
            left = (slope * before).sum(2)
            right = np.where(last, 0, slope.sum(2) - left)
            near, far = -at, room - at
            c = value - near * left - far * right
            a = (near + far) * value - near * far * (left + right)
            b = near * far * value
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            with np.errstate(invalid="ignore", divide="ignore"):
                step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
                step = np.where(last, near + near * near * left / c, step)  # there is no pole beyond the last root
            settled |= np.abs(step) <= 1e-14 * np.minimum(at, far)
            guess = at + step
            at = np.where(settled, at, np.where((guess > low) & (guess < high), guess, (low + high) / 2))
        return at

    def joined(self) -> Spectra:
        """All sets as one: set after set is added by its eigenvectors, half of the sets to the other half at once."""
        all_ = self
        while len(all_.count) > 1:
            half = len(all_.count) // 2
            one, other, rest = (all_.taken(x) for x in (slice(0, half), slice(half, 2 * half), slice(2 * half, None)))
            for k in range(one.values.shape[1]):
                if (weight := np.maximum(other.values[:, k], 0)).any():
                    one.add(other.vectors[:, :, k] * np.sqrt(weight)[:, None])
            count = np.maximum(one.count + other.count, 1)
            one.add((other.mean - one.mean) * np.sqrt(one.count * other.count / count)[:, None])
            one.mean = one.mean + (other.mean - one.mean) * (other.count / count)[:, None]
            one.count = one.count + other.count
            all_ = Spectra(*(np.concatenate([getattr(one, c), getattr(rest, c)]) for c in ("count", "mean", "values", "vectors")))
        return all_

    def taken(self, which: slice) -> Spectra:
        return Spectra(self.count[which], self.mean[which], self.values[which], self.vectors[which].copy())
