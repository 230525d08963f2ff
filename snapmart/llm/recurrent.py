"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of rows of an input table and gives one logit per window.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class BiGRU:
    """``width`` inputs, ``units`` hidden units in each direction."""

    def __init__(self, width: int, units: int = 6, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.units = units
        shapes = {"v": (2 * units,), "w": (2 * units,), "c": (1,)}
        for way in "fb":
            shapes |= {f"W{way}": (width, 3 * units), f"U{way}": (units, 3 * units), f"b{way}": (3 * units,)}
        self.p = {k: (rng.normal(0, 0.4, s) * (k[0] not in "bc")).astype(np.float32) for k, s in shapes.items()}

    def gates(self, table: np.ndarray) -> dict[str, np.ndarray]:
        """Each input row's share of the gates, computed once however often a row occurs."""
        return {way: table @ self.p[f"W{way}"] + self.p[f"b{way}"] for way in "fb"}

    def forward(self, gates: dict[str, np.ndarray], at: np.ndarray, real: np.ndarray, keep: bool = False):
        """Logits of windows ``at`` (windows x steps, rows of the table); ``real`` is false on padding."""
        u, (n, steps) = self.units, at.shape
        out = np.empty((steps, n, 2 * u), np.float32)
        trace: dict[str, list] = {"f": [], "b": []}
        padded = ~real.all(0)
        for way, low in (("f", 0), ("b", u)):
            U, h = self.p[f"U{way}"], np.zeros((n, u), np.float32)
            for t in range(steps) if way == "f" else reversed(range(steps)):
                x, hu = gates[way][at[:, t]], h @ U
                rz = _sigmoid(x[:, : 2 * u] + hu[:, : 2 * u])
                r, z = rz[:, :u], rz[:, u:]
                c = np.tanh(x[:, 2 * u :] + r * hu[:, 2 * u :])
                new = c + z * (h - c)
                if padded[t]:
                    new = np.where(real[:, t, None], new, h)
                if keep:
                    trace[way].append((t, h, r, z, c, hu[:, 2 * u :]))
                h = new
                out[t, :, low : low + u] = h
        weight = out @ self.p["v"] + np.where(real, 0, -1e9).T
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnk->nk", weight, out)
        logit = pooled @ self.p["w"] + self.p["c"]
        return (logit, (out, weight, pooled, trace)) if keep else logit

    def gradients(self, table: np.ndarray, at: np.ndarray, real: np.ndarray, target: np.ndarray):
        """Mean log loss and its gradient by parameter."""
        u, n = self.units, len(at)
        logit, (out, weight, pooled, trace) = self.forward(self.gates(table), at, real, keep=True)
        off = (_sigmoid(logit) - target) / n
        g = {k: np.zeros_like(x) for k, x in self.p.items()}
        g["w"], g["c"] = off @ pooled, np.array([off.sum()], np.float32)
        d_pooled = off[:, None] * self.p["w"]
        d_weight = np.einsum("tnk,nk->tn", out, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        g["v"] = np.einsum("tn,tnk->k", d_score, out)
        d_out = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.p["v"]
        for way, low in (("f", 0), ("b", u)):
            U, carried = self.p[f"U{way}"], np.zeros((n, u), np.float32)
            for t, h, r, z, c, hu in reversed(trace[way]):
                d = d_out[t, :, low : low + u] + carried
                on = real[:, t, None]
                d_c = d * (1 - z) * (1 - c * c) * on
                d_z = d * (h - c) * z * (1 - z) * on
                d_r = d_c * hu * r * (1 - r)
                d_x = np.concatenate((d_r, d_z, d_c), 1)
                d_hu = np.concatenate((d_r, d_z, d_c * r), 1)
                g[f"W{way}"] += table[at[:, t]].T @ d_x
                g[f"b{way}"] += d_x.sum(0)
                g[f"U{way}"] += h.T @ d_hu
                carried = np.where(on, d * z + d_hu @ U.T, d)
        loss = np.mean(np.logaddexp(0, logit) - target * logit)
        return loss, g


class Adam:
    def __init__(self, rate: float = 0.01):
        self.rate, self.t = rate, 0
        self.m: dict[str, np.ndarray] = {}
        self.s: dict[str, np.ndarray] = {}

    def step(self, p: dict[str, np.ndarray], g: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, x in g.items():
            self.m[k] = 0.9 * self.m.get(k, 0) + 0.1 * x
            self.s[k] = 0.999 * self.s.get(k, 0) + 0.001 * x * x
            size = self.rate * np.sqrt(1 - 0.999**self.t) / (1 - 0.9**self.t)
            p[k] -= (size * self.m[k] / (np.sqrt(self.s[k]) + 1e-8)).astype(np.float32)
