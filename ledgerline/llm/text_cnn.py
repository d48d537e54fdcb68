"""A convolutional text classifier in numpy.

A word's vector is the sum of hashed vectors of the word and of its beginnings, so that unseen forms
of a known stem still count. Filters over one, two and three neighbouring words slide over the whole
text, each keeps its strongest response, and a logistic layer weighs them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerline.llm.hashing import word_slices

BUCKET_BITS = 17
DIMENSIONS = 12
FILTERS = 8
WIDTHS = (1, 2, 3)
PREFIXES = (3, 4, 5, 6)


def features(texts: pa.Array):
    """Yield (first row, end row, hashed buckets of each word, each word's row)."""
    for first, end, hashes, row in word_slices(texts, prefixes=PREFIXES):
        hashes = hashes.reshape(len(row), -1)
        yield first, end, (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), row


class TextCnn:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.weights = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.offset = np.zeros(1, np.float32)
        # Sums of squared gradients, which scale the steps of each parameter.
        self.squares = [np.full_like(p, 1e-3) for p in self._parameters()]

    def _parameters(self) -> list[np.ndarray]:
        return [self.vectors, self.bias, self.weights, self.offset, *self.filters]

    def state(self) -> np.ndarray:
        """All that training changes, as one array."""
        return np.concatenate([a.ravel() for a in (*self._parameters(), *self.squares)])

    def load(self, state: np.ndarray) -> None:
        """Take over what ``state`` gave."""
        at = 0
        for a in (*self._parameters(), *self.squares):
            a[...] = state[at : at + a.size].reshape(a.shape)
            at += a.size

    def _embed(self, buckets: np.ndarray) -> np.ndarray:
        total = self.vectors[buckets[:, 0]]
        for column in buckets.T[1:]:
            total += self.vectors[column]
        return total

    def _respond(self, embedded: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Response of every filter at every word; past the end of a text there is nothing."""
        shifted = [embedded]
        for j in range(1, max(WIDTHS)):
            moved = np.zeros_like(embedded)
            same = row[j:] == row[:-j]
            moved[: len(row) - j][same] = embedded[j:][same]
            shifted.append(moved)
        return np.concatenate([sum(shifted[j] @ f[j] for j in range(len(f))) for f in self.filters], axis=1)

    def _pool(self, response: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
        pooled = np.full((n_rows, response.shape[1]), -np.inf, np.float32)
        if len(row):
            starts = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
            pooled[row[starts]] = np.maximum.reduceat(response, starts, axis=0)
        return pooled

    def logits(self, buckets: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
        """Log-odds of each text; a text without words only has the offset."""
        pooled = self._pool(self._respond(self._embed(buckets), row), row, n_rows)
        return np.maximum(pooled + self.bias, 0) @ self.weights + self.offset

    def start_from_odds(self, seen: np.ndarray, totals: np.ndarray, prior: float = 4.0) -> None:
        """Give each bucket's first dimension the log-odds of label 1 among texts that hold it.

        ``seen`` counts the texts of label 0 and 1 that hold each bucket, ``totals`` all texts of each.
        """
        share = totals[:, None] / totals.sum()
        rate = (seen + prior * share) / totals[:, None]
        self.vectors[:, 0] = np.log(rate[1] / rate[0]) / (1 + len(PREFIXES))
        for f in self.filters:
            f[:, 0] = np.abs(f[:, 0])
        self.offset[:] = np.log(totals[1] / totals[0])

    def fit(
        self, texts: list[np.ndarray], labels: np.ndarray, *, label_weights: np.ndarray, passes: int, batch: int = 32, rate: float = 0.03, seed: int = 0
    ) -> None:
        """Train on texts given as arrays of buckets, by gradient steps scaled per parameter."""
        rng = np.random.default_rng(seed)
        balance = label_weights[labels]
        vector_squares, bias_squares, weight_squares, offset_squares, *filter_squares = self.squares
        for _ in range(passes):
            for chosen in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
                buckets = np.concatenate([texts[i] for i in chosen])
                row = np.repeat(np.arange(len(chosen)), [len(texts[i]) for i in chosen])
                if not len(row):
                    continue
                embedded = self._embed(buckets)
                response = self._respond(embedded, row)
                pooled = self._pool(response, row, len(chosen))
                active = np.maximum(pooled + self.bias, 0)
                p = 1 / (1 + np.exp(-(active @ self.weights + self.offset)))
                error = ((p - labels[chosen]) * balance[chosen] / len(chosen)).astype(np.float32)
                back = error[:, None] * self.weights * (active > 0)
                hit, channel = np.nonzero(response == pooled[row])
                text, once = np.unique(row[hit] * len(self.bias) + channel, return_index=True)
                hit, channel, text = hit[once], channel[once], text // len(self.bias)
                slope = back[text, channel]
                hit, channel, text, slope = (a[slope != 0] for a in (hit, channel, text, slope))
                touched, pulls = [], []
                for k, f in enumerate(self.filters):
                    own = channel // FILTERS == k
                    gradient = np.zeros_like(f)
                    for j in range(len(f)):
                        at = hit[own] + j
                        inside = (at < len(row)) & (row[np.minimum(at, len(row) - 1)] == text[own])
                        at, c, s = at[inside], channel[own][inside] % FILTERS, slope[own][inside]
                        np.add.at(gradient[j].T, c, s[:, None] * embedded[at])
                        touched.append(buckets[at])
                        pulls.append(np.repeat((s[:, None] * f[j].T[c])[:, None], buckets.shape[1], axis=1))
                    filter_squares[k] += gradient**2
                    f -= rate * gradient / np.sqrt(filter_squares[k])
                rows, place = np.unique(np.concatenate(touched).ravel(), return_inverse=True)
                pull = np.zeros((len(rows), DIMENSIONS), np.float32)
                np.add.at(pull, place, np.concatenate(pulls).reshape(-1, DIMENSIONS))
                vector_squares[rows] += pull**2
                self.vectors[rows] -= rate * pull / np.sqrt(vector_squares[rows])
                for values, squares, gradient in (
                    (self.weights, weight_squares, error @ active),
                    (self.bias, bias_squares, back.sum(axis=0)),
                    (self.offset, offset_squares, error.sum()),
                ):
                    squares += gradient**2
                    values -= rate * gradient / np.sqrt(squares)
