"""A small character tagger: a bidirectional LSTM whose scores feed a linear-chain CRF, in numpy."""

from __future__ import annotations

import numpy as np

# Characters the model tells apart: letters by case, each digit as one, and these signs.
_SIGNS = " \n\t@.-+()_%/:,;#'\"="
_UPPER, _LOWER_CASE, _DIGIT, _OTHER_LETTER, _OTHER = range(1, 6)
N_CLASSES = 6 + len(_SIGNS)
_ASCII = np.full(128, _OTHER)
_ASCII[0x41:0x5B], _ASCII[0x61:0x7B], _ASCII[0x30:0x3A] = _UPPER, _LOWER_CASE, _DIGIT
_ASCII[[ord(c) for c in _SIGNS]] = 6 + np.arange(len(_SIGNS))


def classes(text: str) -> np.ndarray:
    """The class of each character; 0 is kept for padding."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.where(codes < 128, _ASCII[np.minimum(codes, 127)], _OTHER_LETTER)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Scores tags from both directions of a text and decodes the best sequence.

    Inputs are arrays of character classes, one row per window, all of one length. The two
    directions run as one batch of recurrent steps.
    """

    def __init__(self, n_tags: int, hidden: int = 20, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.hidden = hidden
        self.weights = {
            "inputs": draw(0, 0.3, (2, N_CLASSES, 4 * hidden)),
            "recurrent": draw(0, hidden**-0.5, (2, hidden, 4 * hidden)),
            "output": draw(0, 0.3, (2, hidden, n_tags)),
            "bias": np.zeros(n_tags),
            "transitions": np.zeros((n_tags, n_tags)),
        }
        self.weights["inputs"][:, :, hidden : 2 * hidden] += 1.0  # remember by default

    def _run(self, x: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        n, length = x.shape
        h = c = np.zeros((2, n, self.hidden))
        both, states, steps = np.stack([x, x[:, ::-1]]), [], []
        side = np.arange(2)[:, None]
        for t in range(length):
            z = self.weights["inputs"][side, both[:, :, t]] + h @ self.weights["recurrent"]
            i, f, o = (_sigmoid(z[..., k * self.hidden : (k + 1) * self.hidden]) for k in range(3))
            g = np.tanh(z[..., 3 * self.hidden :])
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            steps.append((h, before, i, f, o, g, squashed))
            h = o * squashed
            states.append(h)
        return np.stack(states), steps  # length, side, window, hidden

    def _scores(self, states: np.ndarray) -> np.ndarray:
        forward, backward = states[:, 0], states[::-1, 1]
        return forward @ self.weights["output"][0] + backward @ self.weights["output"][1] + self.weights["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of every window."""
        scores = self._scores(self._run(x)[0])
        best, back = scores[0], []
        for score in scores[1:]:
            options = best[:, :, None] + self.weights["transitions"]
            back.append(options.argmax(axis=1))
            best = options.max(axis=1) + score
        tags = [best.argmax(axis=1)]
        for pointers in reversed(back):
            tags.append(pointers[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags `y`, and its derivatives."""
        (n, length), w = x.shape, self.weights
        states, steps = self._run(x)
        scores, tags = self._scores(states), y.T
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for score in scores[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + w["transitions"], 1) + score)
        for score in scores[:0:-1]:
            behind.append(_log_sum(w["transitions"] + (score + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)
        rows = np.arange(n)
        right = sum(score[rows, tag] for score, tag in zip(scores, tags))
        right = right + sum(w["transitions"][a, b] for a, b in zip(tags[:-1], tags[1:]))

        d_scores = np.exp(np.stack(ahead) + np.stack(behind) - total[:, None])
        d_transitions = np.zeros_like(w["transitions"])
        for t in range(1, length):
            pairs = ahead[t - 1][:, :, None] + w["transitions"] + (scores[t] + behind[t])[:, None, :]
            d_transitions += np.exp(pairs - total[:, None, None]).sum(axis=0)
            np.subtract.at(d_transitions, (tags[t - 1], tags[t]), 1)
        d_scores[np.arange(length)[:, None], rows, tags] -= 1

        forward, backward = states[:, 0], states[::-1, 1]
        grads = {
            "bias": d_scores.sum(axis=(0, 1)), "transitions": d_transitions,
            "output": np.stack([np.einsum("tnh,tnk->hk", s, d_scores) for s in (forward, backward)]),
            "inputs": np.zeros_like(w["inputs"]), "recurrent": np.zeros_like(w["recurrent"]),
        }
        d_states = np.stack([d_scores @ w["output"][0].T, (d_scores @ w["output"][1].T)[::-1]], axis=1)
        both, d_h, d_c = np.stack([x, x[:, ::-1]]), 0.0, 0.0
        for t in reversed(range(length)):
            h, before, i, f, o, g, squashed = steps[t]
            d_h = d_h + d_states[t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_z = np.concatenate(
                [d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], -1
            )
            for side in range(2):
                one_hot = both[side, :, t][None, :] == np.arange(N_CLASSES)[:, None]
                grads["inputs"][side] += one_hot @ d_z[side]
            grads["recurrent"] += h.transpose(0, 2, 1) @ d_z
            d_h, d_c = d_z @ w["recurrent"].transpose(0, 2, 1), d_c * f
        return float((total - right).mean()), {name: g / n for name, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 200, batch: int = 64, rate: float = 0.02, seed: int = 7) -> None:
        """Train by Adam on random batches; the rate falls to zero over the steps."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(v) for name, v in self.weights.items()}
        square = {name: np.zeros_like(v) for name, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(x), batch)
            _, grads = self.gradients(x[chosen], y[chosen])
            size = np.sqrt(sum((g**2).sum() for g in grads.values()))
            for name, g in grads.items():
                g = g * min(1.0, 5.0 / max(size, 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= rate * (1 - (step - 1) / steps) * change
