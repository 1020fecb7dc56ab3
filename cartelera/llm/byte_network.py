"""A bidirectional gated recurrent network over bytes, in numpy.

Each direction keeps a small hidden state. At every byte an update gate mixes the old state with a
candidate computed from the byte and the old state; gates and candidates are piecewise linear, which
keeps a step cheap. Both directions' states together label every byte. Training is backpropagation
through time with Adam.

Sequences are windows of ``WINDOW`` bytes that run side by side, so long texts cost no more per byte.
"""

from __future__ import annotations

import numpy as np

WINDOW = 96
#: Windows that run side by side: their states stay in the processor's cache.
LANES = 2048


class ByteNetwork:
    """``(window, lane)`` byte arrays in, class probabilities of every byte out."""

    def __init__(self, classes: int, hidden: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"head": rng.normal(0, 0.3, (2 * hidden, classes)), "bias": np.zeros(classes)}
        for way in ("forward", "backward"):
            self.weights[f"{way}_input"] = rng.normal(0, 0.3, (256, 2 * hidden))
            self.weights[f"{way}_state"] = rng.normal(0, 0.5 / np.sqrt(hidden), (hidden, 2 * hidden))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, text: np.ndarray, way: str, kept: list | None = None) -> np.ndarray:
        """Hidden states ``(window, lane, hidden)`` after each byte, in the order given."""
        inputs, state, h = self.weights[f"{way}_input"], self.weights[f"{way}_state"], self.hidden
        states = np.empty((*text.shape, h), np.float32)
        now = np.zeros((text.shape[1], h), np.float32)
        for t, column in enumerate(text):
            both = inputs.take(column, axis=0)
            both += now @ state
            gate, candidate = np.clip(both[:, :h], -0.5, 0.5) + np.float32(0.5), np.clip(both[:, h:], -1, 1)
            if kept is not None:
                kept.append((both, gate, candidate, now))
            now = np.add(now, gate * (candidate - now), out=states[t])
        return states

    def probabilities(self, text: np.ndarray) -> np.ndarray:
        head, h = self.weights["head"], self.hidden
        scores = self._run(text, "forward") @ head[:h]
        scores += self._run(text[::-1], "backward")[::-1] @ head[h:]
        scores += self.weights["bias"]
        np.exp(np.minimum(scores, 30), out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores

    def gradients(self, text: np.ndarray, labels: np.ndarray, valid: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy of the valid bytes and its gradients; one label per lane."""
        h, kept = self.hidden, {"forward": [], "backward": []}
        states = np.concatenate([self._run(text, "forward", kept["forward"]), self._run(text[::-1], "backward", kept["backward"])[::-1]], axis=2)
        scores = states @ self.weights["head"] + self.weights["bias"]
        scores -= scores.max(axis=2, keepdims=True)
        p = np.exp(scores)
        p /= p.sum(axis=2, keepdims=True)
        lanes = np.arange(text.shape[1])
        loss = -float((np.log(p[:, lanes, labels] + 1e-9) * valid).sum() / valid.sum())
        p[:, lanes, labels] -= 1
        p *= (valid / valid.sum())[:, :, None]
        found = {"head": np.einsum("tbh,tbc->hc", states, p, optimize=True), "bias": p.sum(axis=(0, 1))}
        back = p @ self.weights["head"].T
        for way, part, seen in (("forward", back[:, :, :h], text), ("backward", back[::-1, :, h:], text[::-1])):
            state = self.weights[f"{way}_state"]
            d_state, d_both = np.zeros_like(state), np.empty((*text.shape, 2 * h), np.float32)
            later = np.zeros((text.shape[1], h), np.float32)
            for t in reversed(range(len(text))):
                both, gate, candidate, before = kept[way][t]
                d = part[t] + later
                d_both[t, :, :h] = d * (candidate - before) * (np.abs(both[:, :h]) < 0.5)
                d_both[t, :, h:] = d * gate * (np.abs(both[:, h:]) < 1)
                d_state += before.T @ d_both[t]
                later = d * (1 - gate) + d_both[t] @ state.T
            d_input = np.zeros_like(self.weights[f"{way}_input"])
            np.add.at(d_input, seen.ravel(), d_both.reshape(-1, 2 * h))
            found |= {f"{way}_state": d_state, f"{way}_input": d_input}
        return loss, found

    def fit(self, text: np.ndarray, labels: np.ndarray, valid: np.ndarray, steps: int = 300, lanes: int = 256, rate: float = 0.02, seed: int = 1) -> float:
        """Train on ``(window, example)`` bytes; returns the mean loss of the last steps."""
        rng, losses = np.random.default_rng(seed), []
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(labels), lanes)
            loss, found = self.gradients(text[:, pick], labels[pick], valid[:, pick])
            losses.append(loss)
            norm = np.sqrt(sum(float((g**2).sum()) for g in found.values()))
            for k, g in found.items():
                g = g / max(1.0, norm)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g**2 - square[k])
                pace = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
                self.weights[k] -= (pace * mean[k] / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return float(np.mean(losses[-20:]))


def windows(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows: ``(window, lane)`` bytes padded by 0, each lane's text, and its length."""
    size = np.array([len(b) for b in bodies], np.int64)
    lanes = -(-size // WINDOW)
    owner = np.repeat(np.arange(len(bodies)), lanes)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    length = np.minimum(size[owner] - number * WINDOW, WINDOW)
    padded = np.zeros(len(owner) * WINDOW, np.uint8)
    begin = (np.cumsum(lanes) - lanes) * WINDOW
    flat = np.frombuffer(b"".join(bodies), np.uint8)
    padded[np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(len(flat))] = flat
    return padded.reshape(-1, WINDOW).T.copy(), owner, length


def pooled(network: ByteNetwork, bodies: list[bytes]) -> np.ndarray:
    """Mean class probabilities over all bytes of each text; 0 for empty texts."""
    text, owner, length = windows(bodies)
    sums = np.zeros((len(bodies), len(network.weights["bias"])))
    for at in range(0, text.shape[1], LANES):
        part = slice(at, at + LANES)
        found = network.probabilities(text[:, part])
        found *= (np.arange(WINDOW)[:, None] < length[part])[:, :, None]
        np.add.at(sums, owner[part], found.sum(axis=0))
    return sums / np.maximum(np.array([len(b) for b in bodies]), 1)[:, None]
