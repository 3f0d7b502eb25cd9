"""A character tagger in numpy: a bidirectional LSTM, and a CRF over its scores.

All windows of a batch advance together, both directions at once, so the work is a few array
operations per character column.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """``symbols`` different characters, ``tags`` different tags; tag 0 means nothing."""

    def __init__(self, symbols: int, tags: int, seed: int = 7):
        draw = np.random.default_rng(seed)

        def weights(*shape: int, scale: float) -> np.ndarray:
            return draw.normal(0, scale, shape).astype(np.float32)

        self.p = {
            "input": weights(2, symbols, 4 * HIDDEN, scale=0.3),
            "recur": weights(2, HIDDEN, 4 * HIDDEN, scale=HIDDEN ** -0.5),
            "output": weights(2, HIDDEN, tags, scale=HIDDEN ** -0.5),
            "bias": np.zeros(tags, np.float32),
            "follow": np.zeros((tags, tags), np.float32),
        }
        # Open forget gates at first, so that early characters are remembered.
        self.p["input"][..., HIDDEN:2 * HIDDEN] += 1

    def _run(self, x: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hidden states ``[direction, window, column]``, both in reading order, and the tag scores."""
        both = np.stack([x, x[:, ::-1]])
        n, width = x.shape
        h = c = np.zeros((2, n, HIDDEN), np.float32)
        states = np.empty((width, 2, n, HIDDEN), np.float32)
        for t in range(width):
            z = np.stack([self.p["input"][d][both[d, :, t]] for d in (0, 1)]) + h @ self.p["recur"]
            gates = 0.5 * np.tanh(0.5 * z[..., :3 * HIDDEN]) + 0.5
            new = np.tanh(z[..., 3 * HIDDEN:])
            before, c = c, gates[..., HIDDEN:2 * HIDDEN] * c + gates[..., :HIDDEN] * new
            squashed = np.tanh(c)
            if keep is not None:
                keep.append((h, before, gates, new, squashed))
            h = states[t] = gates[..., 2 * HIDDEN:] * squashed
        ahead, back = states[:, 0], states[::-1, 1]
        scores = ahead @ self.p["output"][0] + back @ self.p["output"][1] + self.p["bias"]
        return states, scores.transpose(1, 0, 2)

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window of ``x`` (``[window, column]``)."""
        _, scores = self._run(x)
        best, come = scores[:, 0], []
        for t in range(1, x.shape[1]):
            ways = best[:, :, None] + self.p["follow"]
            come.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        tags = np.empty(x.shape, np.int8)
        tag = tags[:, -1] = best.argmax(axis=1)
        for t in range(x.shape[1] - 2, -1, -1):
            tag = tags[:, t] = come[t][np.arange(len(x)), tag]
        return tags

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the negative log likelihood of the tags ``y``, per window."""
        kept: list = []
        states, scores = self._run(x, kept)
        n, width = x.shape
        follow, tags = self.p["follow"], self.p["bias"].size
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, width):
            ahead[:, t] = _logsum(ahead[:, t - 1, :, None] + follow, 1) + scores[:, t]
        for t in range(width - 2, -1, -1):
            back[:, t] = _logsum(follow + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
        total = _logsum(ahead[:, -1], 1)[:, None]
        true = np.eye(tags, dtype=np.float32)[y]
        d_scores = (np.exp(ahead + back - total[..., None]) - true) / n
        pairs = ahead[:, :-1, :, None] + follow + (scores[:, 1:] + back[:, 1:])[:, :, None] - total[..., None, None]
        out = {"follow": (np.exp(pairs).sum(axis=(0, 1)) - np.einsum("nti,ntj->ij", true[:, :-1], true[:, 1:])) / n,
               "bias": d_scores.sum(axis=(0, 1))}

        d_columns = np.stack([d_scores.transpose(1, 0, 2), d_scores.transpose(1, 0, 2)[::-1]], axis=1)
        out["output"] = np.einsum("tdnh,tdnk->dhk", states, d_columns)
        d_states = d_columns @ self.p["output"].transpose(0, 2, 1)
        out["input"], out["recur"] = np.zeros_like(self.p["input"]), np.zeros_like(self.p["recur"])
        marks = np.eye(self.p["input"].shape[1], dtype=np.float32)[np.stack([x, x[:, ::-1]])]
        dh = dc = np.zeros((2, n, HIDDEN), np.float32)
        for t in range(width - 1, -1, -1):
            h, c, gates, new, squashed = kept[t]
            take, forget, show = np.split(gates, 3, axis=-1)
            dh = dh + d_states[t]
            dc = dc + dh * show * (1 - squashed ** 2)
            dz = np.concatenate([np.concatenate([dc * new, dc * c, dh * squashed], axis=-1) * gates * (1 - gates), dc * take * (1 - new ** 2)], axis=-1)
            out["input"] += marks[:, :, t].transpose(0, 2, 1) @ dz
            out["recur"] += h.transpose(0, 2, 1) @ dz
            dh, dc = dz @ self.p["recur"].transpose(0, 2, 1), dc * forget
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 5, batch: int = 64, rate: float = 0.02, seed: int = 7) -> Tagger:
        """Adam over shuffled batches, with a rate that falls to zero."""
        draw = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        steps, step = epochs * -(-len(x) // batch), 0
        for _ in range(epochs):
            order = draw.permutation(len(x))
            for i in range(0, len(x), batch):
                step += 1
                at = order[i:i + batch]
                for k, g in self._gradients(x[at], y[at]).items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    size = np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8
                    self.p[k] -= (rate * (1 - step / (steps + 1)) * mean[k] / (1 - 0.9 ** step) / size).astype(np.float32)
        return self
