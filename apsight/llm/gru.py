"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

UNITS = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class AttentiveGRU:
    """Scores windows of word vectors.

    Two gated recurrent layers read each window, one forwards and one backwards; attention
    weighs their states, and a logistic unit reads the weighted mean. Arrays that concern
    both directions have them as first axis. ``mask`` is 1 for words and 0 for padding.
    """

    def __init__(self, inputs: int, units: int = UNITS, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.units = units
        self.params = {
            "w": draw(0, 0.4, (2, inputs, 3 * units)),
            "u": draw(0, 0.3, (2, units, 3 * units)),
            "b": np.zeros((2, 1, 3 * units)),
            "attend": draw(0, 0.3, (2 * units,)),
            "out": draw(0, 0.3, (2 * units,)),
            "bias": np.zeros(1),
        }
        self.params = {k: v.astype(np.float32) for k, v in self.params.items()}

    def _states(self, x: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        n, steps, units, p = len(x), x.shape[1], self.units, self.params
        both = np.stack((x, x[:, ::-1]))
        seen = np.stack((mask, mask[:, ::-1]))[..., None]
        ahead = both.reshape(2, n * steps, -1) @ p["w"] + p["b"]
        ahead = ahead.reshape(2, n, steps, 3 * units)
        state, out = np.zeros((2, n, units), np.float32), np.empty((2, n, steps, units), np.float32)
        for t in range(steps):
            back = state @ p["u"]
            gates = _sigmoid(ahead[:, :, t, : 2 * units] + back[..., : 2 * units])
            z, r = gates[..., :units], gates[..., units:]
            fresh = np.tanh(ahead[:, :, t, 2 * units :] + r * back[..., 2 * units :])
            if keep is not None:
                keep.append((state, z, r, fresh, back[..., 2 * units :], seen[:, :, t]))
            state = (fresh + z * (state - fresh)) * seen[:, :, t]
            out[:, :, t] = state
        return np.concatenate((out[0], out[1][:, ::-1]), axis=2)

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        score = np.where(mask > 0, states @ self.params["attend"], -1e9)
        weight = np.exp(score - score.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = np.einsum("nt,nth->nh", weight, states)
        return pooled @ self.params["out"] + self.params["bias"], weight, pooled

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return self._pool(self._states(x, mask, None), mask)[0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss by backpropagation through time."""
        p, units, kept = self.params, self.units, []
        states = self._states(x, mask, kept)
        logit, weight, pooled = self._pool(states, mask)
        error = ((_sigmoid(logit) - target) / len(x)).astype(np.float32)
        found = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["out"]
        d_score = weight * (np.einsum("nth,nh->nt", states, d_pooled) - np.sum(pooled * d_pooled, axis=1, keepdims=True))
        found["attend"] = np.einsum("nt,nth->h", d_score, states)
        d_states = weight[..., None] * d_pooled[:, None] + d_score[..., None] * p["attend"]
        d_out = np.stack((d_states[..., :units], d_states[:, ::-1, units:]))
        both = np.stack((x, x[:, ::-1]))
        found |= {k: np.zeros_like(p[k]) for k in ("w", "u", "b")}
        d_next = np.zeros((2, len(x), units), np.float32)
        for t in range(len(kept) - 1, -1, -1):
            state, z, r, fresh, back, seen = kept[t]
            d = (d_out[:, :, t] + d_next) * seen
            d_fresh = d * (1 - z) * (1 - fresh * fresh)
            d_z, d_r = d * (state - fresh) * z * (1 - z), d_fresh * back * r * (1 - r)
            ahead = np.concatenate((d_z, d_r, d_fresh), axis=2)
            behind = np.concatenate((d_z, d_r, d_fresh * r), axis=2)
            found["w"] += both[:, :, t].transpose(0, 2, 1) @ ahead
            found["b"] += ahead.sum(axis=1, keepdims=True)
            found["u"] += state.transpose(0, 2, 1) @ behind
            d_next = d * z + behind @ p["u"].transpose(0, 2, 1)
        return found

    def fit(self, x: np.ndarray, mask: np.ndarray, target: np.ndarray, epochs: int, rate: float = 0.01, batch: int = 128, seed: int = 1) -> None:
        """Adam on shuffled batches."""
        draw, moments, step = np.random.default_rng(seed), {k: [0.0, 0.0] for k in self.params}, 0
        for _ in range(epochs):
            order = draw.permutation(len(x))
            for at in range(0, len(x), batch):
                rows, step = order[at : at + batch], step + 1
                for k, g in self.gradients(x[rows], mask[rows], target[rows]).items():
                    m = moments[k]
                    m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
                    change = m[0] / (1 - 0.9**step) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
                    self.params[k] -= (rate * change).astype(np.float32)
