"""URL filtering by a bit-parallel wildcard automaton.

All glob rules are packed into bit masks of several 64-bit words. One step per
character moves every rule of every URL in a batch at once: states advance where
the character fits, and stay where a wildcard covers it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.llm.text_arrays import text_bytes


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.name}**"


#: Hosts that are blocked where no rule fits, by what their names hold.
UNWANTED = ("*spam**", "*pills**", "*-bets**", "*adult-**", "*casino**")


class WildcardAutomaton:
    """Simulates all globs at once. ``*`` stands for any run without a slash, ``**`` for any run."""

    def __init__(self, globs: list[str]):
        tokens = [self._tokens(g) for g in globs]
        bits = sum(len(t) + 1 for t in tokens)
        self.words = max(1, -(-bits // 64))
        self.start = np.zeros(self.words, np.uint64)
        self.fits = np.zeros((256, self.words), np.uint64)
        self.stays = np.zeros((256, self.words), np.uint64)
        self.ends: list[tuple[int, np.uint64]] = []
        at = 0
        for pattern, glob in zip(tokens, globs, strict=True):
            for k, (byte, wild) in enumerate([(None, self._leading(glob)), *pattern]):
                word, bit = (at + k) // 64, np.uint64(1 << (at + k) % 64)
                if byte is None:
                    self.start[word] |= bit
                else:
                    self.fits[byte, word] |= bit
                if wild:
                    self.stays[:, word] |= bit
                if wild == "*":
                    self.stays[ord("/"), word] &= ~bit
            at += len(pattern) + 1
            self.ends.append(((at - 1) // 64, np.uint64(1 << (at - 1) % 64)))

    @staticmethod
    def _leading(glob: str) -> str:
        return glob[: len(glob) - len(glob.lstrip("*"))][:2]

    @classmethod
    def _tokens(cls, glob: str) -> list[tuple[int, str]]:
        """Each literal byte with the wildcard that follows it."""
        out: list[tuple[int, str]] = []
        for byte in glob.lstrip("*").encode():
            if byte == ord("*"):
                out[-1] = (out[-1][0], out[-1][1] + "*")
            else:
                out.append((byte, ""))
        return out

    def match(self, urls: pa.Array) -> np.ndarray:
        """Which globs fit which URL: one row per URL."""
        data, offsets = text_bytes(urls)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = offsets[:-1][order], sizes[order]
        state = np.tile(self.start, (len(order), 1))
        active = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), "left")
        for step, n in enumerate(active):
            byte, now = data[starts[:n] + step], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.fits[byte] | now & self.stays[byte]
        out = np.empty((len(order), len(self.ends)), bool)
        out[order] = np.stack([state[:, w] & b != 0 for w, b in self.ends], axis=1) if self.ends else False
        return out


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judged_url(host: Column, path: Column, rules: list[Rule], unwanted: tuple[str, ...] = UNWANTED) -> Column:
    """A struct with ``rule``, the longest rule that fits (else null), and ``verdict``.

    Without a rule, a URL is blocked if one of the ``unwanted`` globs fits, else
    allowed; so an empty host is allowed. Equally long rules: the first one given.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = WildcardAutomaton([r.glob for r in ranked] + list(unwanted))

    @F.arrow_udf("rule string, verdict string")
    def judge(canonical: pa.Array) -> pa.Array:
        fits = automaton.match(canonical)
        ruled, bad = fits[:, : len(ranked)], fits[:, len(ranked) :].any(axis=1)
        first = np.where(ruled.any(axis=1), ruled.argmax(axis=1) if ranked else 0, -1)
        rule = pa.array([ranked[i].name if i >= 0 else None for i in first], pa.string())
        verdict = pa.array([ranked[i].action if i >= 0 else ("block" if b else "allow") for i, b in zip(first, bad, strict=True)])
        return pa.StructArray.from_arrays([rule, verdict], ["rule", "verdict"])

    return judge(F.concat(F.lit("."), host, path))
