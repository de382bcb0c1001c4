"""A character-level bidirectional LSTM with a CRF on top, in numpy.

Characters are ASCII symbols or one of a few classes; tags are O, and B and I for
every kind of span.  Training and tagging work on batches of windows of one
length.  The model is small: it is trained in seconds and shipped to every task.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
_NEVER = -1e4  # score of tag sequences that make no sense
_SYMBOLS = 131


def symbols(text: str, length: int) -> np.ndarray:
    """Symbol numbers of a text, cut or padded to ``length``."""
    codes = np.frombuffer(text[:length].encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.zeros(length, np.int64)
    out[: len(codes)] = np.where(codes < 128, codes + 1, np.where(codes < 0x250, 129, 130))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharTagger:
    """Tags characters with spans of ``kinds``."""

    def __init__(self, kinds: tuple[str, ...], seed: int = 3) -> None:
        self.kinds, self.tags = kinds, 1 + 2 * len(kinds)
        draw = np.random.default_rng(seed).normal
        self.weights = {"out": draw(0, 0.1, (2 * HIDDEN, self.tags)), "bias": np.zeros(self.tags), "steps": np.zeros((self.tags, self.tags))}
        for side in ("ahead", "back"):
            self.weights[f"{side}_in"] = draw(0, 0.2, (_SYMBOLS, 4 * HIDDEN))
            self.weights[f"{side}_in"][:, HIDDEN : 2 * HIDDEN] += 1  # remember at first
            self.weights[f"{side}_own"] = draw(0, 0.2, (HIDDEN, 4 * HIDDEN))
        self.barred = np.zeros((self.tags, self.tags))
        for kind in range(len(kinds)):
            begin, inside = 1 + 2 * kind, 2 + 2 * kind
            self.barred[[t for t in range(self.tags) if t not in (begin, inside)], inside] = _NEVER

    # -- the LSTM, over arrays of shape (time, window, ...)

    def _run(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        own, n = self.weights[f"{side}_own"], HIDDEN
        entering = self.weights[f"{side}_in"][x]
        h = c = np.zeros((x.shape[1], n))
        out, trace = np.empty((*x.shape, n)), []
        for t in range(len(x)):
            z = entering[t] + h @ own
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before, last = c, h
            c = gates[:, n : 2 * n] * c + gates[:, :n] * new
            bent = np.tanh(c)
            h = out[t] = gates[:, 2 * n :] * bent
            trace.append((gates, new, before, bent, last))
        return out, trace

    def _learn(self, side: str, x: np.ndarray, trace: list, above: np.ndarray, slopes: dict) -> None:
        own, n = self.weights[f"{side}_own"], HIDDEN
        into, d_own = np.zeros((*x.shape, 4 * n)), np.zeros_like(own)
        dh = dc = np.zeros((x.shape[1], n))
        for t in reversed(range(len(x))):
            gates, new, before, bent, last = trace[t]
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            dh = dh + above[t]
            dc = dc + dh * o * (1 - bent**2)
            dz = np.hstack([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)])
            into[t], dc = dz, dc * f
            d_own += last.T @ dz
            dh = dz @ own.T
        slopes[f"{side}_own"] = d_own
        slopes[f"{side}_in"] = np.zeros_like(self.weights[f"{side}_in"])
        np.add.at(slopes[f"{side}_in"], x, into)

    def _emissions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, trace_ahead = self._run("ahead", x)
        back, trace_back = self._run("back", x[::-1])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both, trace_ahead, trace_back

    # -- the CRF

    def _slopes(self, x: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean negative log probability of the gold tags."""
        scores, both, trace_ahead, trace_back = self._emissions(x)
        steps = self.weights["steps"] + self.barred
        start = np.where(np.arange(self.tags) % 2 == 0, _NEVER, 0.0)
        start[0] = 0
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0] + start
        for t in range(1, len(x)):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + steps, 1)
        for t in reversed(range(len(x) - 1)):
            behind[t] = _log_sum(steps + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + behind - total[None, :, None])
        pairs = np.exp(ahead[:-1, :, :, None] + steps + (scores[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None])
        slopes = {"steps": pairs.sum(axis=(0, 1))}
        np.subtract.at(slopes["steps"], (gold[:-1], gold[1:]), 1)
        d_scores -= np.eye(self.tags)[gold]
        slopes["bias"] = d_scores.sum(axis=(0, 1))
        slopes["out"] = np.einsum("tbh,tbk->hk", both, d_scores)
        above = d_scores @ self.weights["out"].T
        self._learn("ahead", x, trace_ahead, above[:, :, :HIDDEN], slopes)
        self._learn("back", x[::-1], trace_back, above[::-1, :, HIDDEN:], slopes)
        return {name: slope / x.shape[1] for name, slope in slopes.items()}

    def train(self, windows: np.ndarray, gold: np.ndarray, steps: int = 160, batch: int = 48, rate: float = 0.03) -> None:
        """Adam over random batches of ``windows`` and their tags, both (window, time)."""
        draw = np.random.default_rng(5)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        spread = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(windows), batch)
            for name, slope in self._slopes(windows[rows].T, gold[rows].T).items():
                slope = np.clip(slope, -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                spread[name] = 0.99 * spread[name] + 0.01 * slope**2
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= rate * (1 - 0.9 * step / steps) * move

    def spans(self, windows: np.ndarray) -> list[list[tuple[str, int, int]]]:
        """Spans (kind, start, end) of the likeliest tag sequence of every window."""
        if not len(windows):
            return []
        scores = self._emissions(windows.T)[0]
        steps = self.weights["steps"] + self.barred
        best, came = scores[0] + np.where((np.arange(self.tags) % 2 == 0) & (np.arange(self.tags) > 0), _NEVER, 0.0), []
        for t in range(1, len(scores)):
            ways = best[:, :, None] + steps
            came.append(ways.argmax(axis=1))
            best = scores[t] + ways.max(axis=1)
        tags = [best.argmax(axis=1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(windows)), tags[-1]])
        found = []
        for row in np.array(tags[::-1]).T:
            begins = np.flatnonzero(row % 2 == 1)
            spans = []
            for start in begins:
                rest = row[start + 1 :]
                other = np.flatnonzero(rest != row[start] + 1)
                spans.append((self.kinds[row[start] // 2], int(start), int(start + 1 + (other[0] if len(other) else len(rest)))))
            found.append(spans)
        return found
