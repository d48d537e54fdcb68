"""A bidirectional LSTM in numpy that tells a page's main text from everything around it."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from ledgerline.llm.example_pages import example_page
from ledgerline.llm.hashing import word_slices
from ledgerline.llm.html_blocks import Block, blocks

PATH_DIMENSIONS, WORD_DIMENSIONS, HIDDEN = 40, 8, 24
EXAMPLE_PAGES = 1_500
_BITS = 14


def _vectors(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, 1, (1 << _BITS, n)).astype(np.float32)


_PATH_VECTORS, _WORD_VECTORS = _vectors(PATH_DIMENSIONS, 1), _vectors(WORD_DIMENSIONS, 2)


def _mean_vectors(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """Mean of the hashed vectors of each text's words."""
    out = np.zeros((len(texts), vectors.shape[1]), np.float32)
    for first, _, hashes, row in word_slices(pa.array(texts, pa.string())):
        if len(row):
            starts = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
            total = np.add.reduceat(vectors[(hashes >> np.uint64(64 - _BITS)).astype(np.int64)], starts, axis=0)
            out[first + row[starts]] = total / np.diff(np.append(starts, len(row)))[:, None]
    return out


def block_features(found: list[Block]) -> np.ndarray:
    """One vector per block: its tag path, its words, its length and its share of link text."""
    paths = {p: i for i, p in enumerate(dict.fromkeys(b.path for b in found))}
    by_path = _mean_vectors(list(paths), _PATH_VECTORS) * 3
    length = np.array([len(b.text) for b in found], np.float32)
    links = np.array([b.link_chars for b in found], np.float32)
    return np.hstack([
        by_path[[paths[b.path] for b in found]],
        _mean_vectors([b.text for b in found], _WORD_VECTORS),
        np.log1p(length)[:, None] / 3,
        np.minimum(links / length, 1)[:, None],
    ]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Labels every block of a page with the whole page, before and after it, in view."""

    def __init__(self, words: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        n_in = PATH_DIMENSIONS + WORD_DIMENSIONS + 2
        self.parameters = {
            **{f"{way}{k}": rng.normal(0, n**-0.5, (n, 4 * HIDDEN)).astype(np.float32) for way in "fb" for k, n in (("x", n_in), ("h", HIDDEN))},
            **{f"{way}0": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN) for way in "fb"},
            "out": rng.normal(0, 0.1, 2 * HIDDEN).astype(np.float32),
            "out0": np.zeros(1, np.float32),
        }
        self._fit(words, random.Random(seed), rng)

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages as (step, page, feature), which steps exist, and the order that turns them round."""
        lengths = np.array([len(p) for p in pages])
        x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
        for i, page in enumerate(pages):
            x[: len(page), i] = page
        step = np.arange(len(x))[:, None]
        return x, step < lengths, np.where(step < lengths, lengths - 1 - step, step)

    def _run(self, way: str, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        wh, h = self.parameters[f"{way}h"], np.zeros((x.shape[1], HIDDEN), np.float32)
        c, out = h, np.empty((*x.shape[:2], HIDDEN), np.float32)
        driven = x @ self.parameters[f"{way}x"] + self.parameters[f"{way}0"]
        for t in range(len(x)):
            gates = driven[t] + h @ wh
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            before, c = c, f * c + i * g
            if keep is not None:
                keep.append((h, before, i, f, o, g, np.tanh(c)))
            h = o * np.tanh(c)
            out[t] = h
        return out

    def _back(self, way: str, x: np.ndarray, kept: list, d_out: np.ndarray, gradients: dict) -> None:
        wh, d_h, d_c = self.parameters[f"{way}h"], np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
        d_gates = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            _, before, i, f, o, g, squashed = kept[t]
            d_h = d_h + d_out[t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_gates[t] = np.hstack([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)])
            d_h, d_c = d_gates[t] @ wh.T, d_c * f
        flat = d_gates.reshape(-1, 4 * HIDDEN)
        gradients[f"{way}x"] = x.reshape(-1, x.shape[2]).T @ flat
        gradients[f"{way}h"] = np.vstack([k[0] for k in kept]).T @ flat
        gradients[f"{way}0"] = flat.sum(axis=0)

    def _forward(self, pages: list[np.ndarray], keep: tuple[list, list] | tuple[None, None] = (None, None)):
        x, real, turn = self._padded(pages)
        turned = np.take_along_axis(x, turn[:, :, None], axis=0)
        back = np.take_along_axis(self._run("b", turned, keep[1]), turn[:, :, None], axis=0)
        hidden = np.concatenate([self._run("f", x, keep[0]), back], axis=2)
        return x, turned, real, turn, hidden, hidden @ self.parameters["out"] + self.parameters["out0"]

    def _fit(self, words: list[str], chance: random.Random, rng: np.random.Generator, passes: int = 8, batch: int = 32) -> None:
        pages, labels = [], []
        while len(pages) < EXAMPLE_PAGES:
            page, before, inside = example_page(chance, words)
            if found := blocks(page):
                pages.append(block_features(found))
                labels.append((np.arange(len(found)) >= before) & (np.arange(len(found)) < before + inside))
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.parameters.items()}
        step, sizes = 0, np.array([len(p) for p in pages])
        for round_ in range(passes):
            order = np.argsort(sizes + rng.normal(0, 3, len(pages)))
            groups = [order[i : i + batch] for i in range(0, len(order), batch)]
            for k in rng.permutation(len(groups)):
                keep: tuple[list, list] = ([], [])
                x, turned, real, turn, hidden, logits = self._forward([pages[i] for i in groups[k]], keep)
                truth = np.zeros(real.shape, np.float32)
                for column, i in enumerate(groups[k]):
                    truth[: len(labels[i]), column] = labels[i]
                error = (_sigmoid(logits) - truth) * real / real.sum()
                d_hidden = error[:, :, None] * self.parameters["out"]
                gradients = {"out": np.tensordot(error, hidden, 2), "out0": error.sum(keepdims=True)[0]}
                self._back("f", x, keep[0], d_hidden[:, :, :HIDDEN], gradients)
                self._back("b", turned, keep[1], np.take_along_axis(d_hidden[:, :, HIDDEN:], turn[:, :, None], axis=0), gradients)
                step += 1
                rate = 0.01 * (1 - round_ / passes) * min(1, step / 20)
                for name, g in gradients.items():
                    mean, square = moments[name]
                    mean += 0.1 * (g - mean)
                    square += 0.01 * (g * g - square)
                    self.parameters[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def label(self, pages: list[list[Block]], cells: int = 50_000) -> list[np.ndarray]:
        """For every page, which blocks are main text. Pages of like length run side by side, as
        many as fit ``cells`` blocks."""
        out = [np.zeros(0, bool) for _ in pages]
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            group = order[-max(1, cells // len(pages[order[-1]])) :]
            del order[-len(group) :]
            features = block_features([b for i in group for b in pages[i]])
            split = np.split(features, np.cumsum([len(pages[i]) for i in group])[:-1])
            logits = self._forward(split)[-1]
            for column, i in enumerate(group):
                out[i] = logits[: len(pages[i]), column] > 0
        return out
