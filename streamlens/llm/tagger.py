"""A small character tagger: a bidirectional LSTM with a CRF over its outputs, in numpy."""

from __future__ import annotations

import numpy as np

# Characters fall into few classes, so that little training text suffices.
_PUNCTUATION = "@.-+()[]{}_:;,/\\'\"=#%&*!?<>|~^$`"
CLASSES = 7 + len(_PUNCTUATION)
_ASCII = np.full(128, 6, np.uint8)
_ASCII[ord("a"):ord("z") + 1] = 1
_ASCII[ord("A"):ord("Z") + 1] = 2
_ASCII[ord("0"):ord("9") + 1] = 3
_ASCII[[ord(c) for c in " \t\n\r"]] = 4
for _i, _c in enumerate(_PUNCTUATION):
    _ASCII[ord(_c)] = 7 + _i


def character_classes(text: str, apart: str = "") -> np.ndarray:
    """A class per code point; 0 is left for padding and 5 for letters beyond ASCII.

    The ASCII characters of ``apart`` get classes of their own, from ``CLASSES`` on.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    ascii_classes = _ASCII.copy()
    ascii_classes[[ord(c) for c in apart]] = np.arange(CLASSES, CLASSES + len(apart))
    return np.where(points < 128, ascii_classes[np.minimum(points, 127)], 5).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tags every character of windows of any length; tag 0 means outside."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 7, classes: int = CLASSES):
        r = np.random.default_rng(seed)
        self.hidden, self.classes = hidden, classes
        # "in" and "re" hold the weights of both directions: forwards, then backwards.
        self.p = {"out": r.normal(0, 0.3, (2 * hidden, tags)), "bias": np.zeros(tags),
                  "step": np.eye(tags) * 1.0,
                  "in": r.normal(0, 0.4, (2, classes, 4 * hidden)),
                  "re": r.normal(0, 0.5 / hidden ** 0.5, (2, hidden, 4 * hidden))}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _run(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time, window, both directions), and what the way back needs."""
        n, (many, long) = self.hidden, x.shape
        h = c = np.zeros((2, many, n), np.float32)
        states, tape = np.empty((long, many, 2 * n), np.float32), []
        for t in range(long):
            z = np.stack([self.p["in"][0][x[:, t]], self.p["in"][1][x[:, -1 - t]]]) + h @ self.p["re"]
            gates, new = _sigmoid(z[..., :3 * n]), np.tanh(z[..., 3 * n:])
            before, c = c, gates[..., :n] * c + gates[..., n:2 * n] * new
            out = np.tanh(c)
            tape.append((t, h, before, gates, new, out))
            h = gates[..., 2 * n:] * out
            states[t, :, :n], states[-1 - t, :, n:] = h
        return states, tape

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Scores (time, window, tag).

        Both directions take each step together: one runs from the front and
        one from the back, so a step looks up the pair of classes there.
        Padding leaves their states at zero, so it changes no score.
        """
        n, (many, long) = self.hidden, x.shape
        table = np.zeros((4, self.classes, self.classes, 2 * n), np.float32)
        step = np.zeros((4, 2 * n, 2 * n), np.float32)
        for gate in range(4):
            part = slice(gate * n, gate * n + n)
            forwards, backwards = self.p["in"][:, :, part].copy()
            forwards[0] = backwards[0] = -40 if gate < 2 else 0
            table[gate, :, :, :n], table[gate, :, :, n:] = forwards[:, None], backwards[None]
            step[gate, :n, :n], step[gate, n:, n:] = self.p["re"][:, :, part]
        table[:3] *= 0.5  # a sigmoid is a tanh of half its input
        step[:3] *= 0.5
        table = table.reshape(4, -1, 2 * n)
        pairs = np.ascontiguousarray((x.astype(np.intp) * self.classes + x[:, ::-1]).T)
        states = np.empty((long, many, 2 * n), np.float32)
        h, c = np.zeros((2, many, 2 * n), np.float32)
        z, looked_up = np.empty((2, 4, many, 2 * n), np.float32)
        for t in range(long):
            np.matmul(h, step, out=z)
            for gate in range(4):
                np.take(table[gate], pairs[t], axis=0, out=looked_up[gate], mode="clip")
            z += looked_up
            np.tanh(z, out=z)
            z[:3] *= 0.5
            z[:3] += 0.5
            c *= z[0]
            z[1] *= z[3]
            c += z[1]
            h = states[t]
            np.tanh(c, out=h)
            h *= z[2]
        out, tags = np.zeros((2, len(self.p["bias"]), 2 * n), np.float32), len(self.p["bias"])
        out[0, :, :n], out[1, :, n:] = self.p["out"][:n].T, self.p["out"][n:].T
        e = (out.reshape(2 * tags, -1) @ states.reshape(long * many, -1).T).reshape(2, tags, long, many)
        return (e[0] + e[1][:, ::-1] + self.p["bias"][:, None, None]).transpose(1, 2, 0)

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag path (window, time) and, per character, its lead over being outside.

        Most windows hold no tag.  A search over two states only, outside and
        anywhere else by the best transitions, shows where none can pay off;
        the full search does the others.
        """
        e, step = self.emissions(x), self.p["step"]
        tags, lead = np.zeros(x.shape, np.int64), np.zeros(x.shape, np.float32)
        gain = e[:, :, 1:].max(2) - e[:, :, 0]
        enter, stay, leave = (float(s.max() - step[0, 0]) for s in (step[0, 1:], step[1:, 1:], step[1:, 0]))
        inside, most = gain[0], np.full(len(x), -np.inf, np.float32)
        for now in gain[1:]:
            most = np.maximum(most, inside + leave)
            inside = now + np.maximum(inside + stay, enter)
        open_ones = np.flatnonzero(np.maximum(most, inside) > -0.001)  # leaves room for rounding
        if not len(open_ones):
            return tags, lead
        e = e[:, open_ones]
        score, back = e[0], []
        for t in range(1, len(e)):
            options = score[:, :, None] + step
            back.append(options.argmax(1))
            score = options.max(1) + e[t]
        path = [score.argmax(1)]
        rows = np.arange(len(open_ones))
        for b in reversed(back):
            path.append(b[rows, path[-1]])
        best = np.stack(path[::-1], 1)
        tags[open_ones] = best
        lead[open_ones] = np.take_along_axis(e.transpose(1, 0, 2), best[:, :, None], 2)[:, :, 0] - e[:, :, 0].T
        return tags, lead

    def loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of tag paths ``y`` and its gradients."""
        both, tape = self._run(x)
        e, step = both @ self.p["out"] + self.p["bias"], self.p["step"]
        long, many, tags = e.shape
        ahead, behind = np.empty_like(e), np.zeros_like(e)
        ahead[0] = e[0]
        for t in range(1, long):
            ahead[t] = _logsum(ahead[t - 1][:, :, None] + step, 1) + e[t]
        for t in range(long - 2, -1, -1):
            behind[t] = _logsum(step + (e[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _logsum(ahead[-1], 1)
        one = np.eye(tags, dtype=np.float32)[y.T]
        gold = (e * one).sum((0, 2)) + step[y[:, :-1], y[:, 1:]].sum(1)
        de = (np.exp(ahead + behind - total[:, None]) - one) / many
        pairs = np.exp(ahead[:-1, :, :, None] + step + (e[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        g = {"step": (pairs.sum((0, 1)) - np.einsum("tbi,tbj->ij", one[:-1], one[1:])) / many,
             "out": np.einsum("tbh,tbk->hk", both, de), "bias": de.sum((0, 1))}
        dboth, n = de @ self.p["out"].T, self.hidden
        dh = dc = np.zeros((2, many, n), np.float32)
        dzs, hs = np.empty((2, long, many, 4 * n), np.float32), np.empty((2, long, many, n), np.float32)
        back = self.p["re"].transpose(0, 2, 1)
        for t, h, before, gates, new, out in reversed(tape):
            dh = dh + np.stack([dboth[t, :, :n], dboth[-1 - t, :, n:]])
            forget, enter, leave = gates[..., :n], gates[..., n:2 * n], gates[..., 2 * n:]
            dc = dc + dh * leave * (1 - out * out)
            dz = np.concatenate([dc * before * forget * (1 - forget), dc * new * enter * (1 - enter),
                                 dh * out * leave * (1 - leave), dc * enter * (1 - new * new)], 2)
            dzs[:, t], hs[:, t] = dz, h
            dh, dc = dz @ back, dc * forget
        flat = dzs.reshape(2, -1, 4 * n)
        seen = np.stack([x.T.ravel(), x[:, ::-1].T.ravel()])[:, None] == np.arange(self.classes)[:, None]
        g["in"], g["re"] = seen.astype(np.float32) @ flat, hs.reshape(2, -1, n).transpose(0, 2, 1) @ flat
        return float((total - gold).mean()), g

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 800, batch: int = 64, rate: float = 0.02,
            seed: int = 11) -> Tagger:
        """Adam with a rate that falls to zero; the same data give the same model."""
        r = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for i in range(1, steps + 1):
            pick = r.integers(0, len(x), batch)
            _, g = self.loss(x[pick], y[pick])
            size = sum(float((v * v).sum()) for v in g.values()) ** 0.5
            for k, v in g.items():
                v = v * min(1, 5 / (size + 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * v
                second[k] = 0.99 * second[k] + 0.01 * v * v
                self.p[k] -= (rate * (1 - i / steps) * (first[k] / (1 - 0.9 ** i))
                              / (np.sqrt(second[k] / (1 - 0.99 ** i)) + 1e-8)).astype(np.float32)
        return self
