"""Allow and block rules for page addresses, looked up in a sorted digest array.

A rule names a host and the start of a path (``example.net/en/``) and holds
for the host and its subdomains. The 64-bit hashes of all rules are kept as a
sorted array in a file that every executor maps into memory, so a list of a
hundred million rules costs 800 MB of shared pages, not Python objects. Each
address probes the keys that could match it, longest first, by vectorised
binary search; a hit is confirmed against the stored rule text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from marquee.llm.arrays import mapped, publish
from marquee.llm.workers import prepare

PARTS = ("digests", "starts", "texts", "blocked", "lengths")


def _digest(keys: Sequence[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k.encode("utf-8", "surrogatepass")) for k in keys), np.uint64, len(keys))


class RuleArrays:
    """Rules as arrays: sorted digests, where each rule's text starts, the texts, verdicts, path lengths."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.digests, self.starts, self.texts, self.blocked, self.lengths = (arrays[name] for name in PARTS)

    @classmethod
    def build(cls, rules: Sequence[tuple[str, str]]) -> "RuleArrays":
        verdicts = {rule: verdict == "block" for verdict, rule in rules}
        names = list(verdicts)
        digests = _digest(names)
        order = np.argsort(digests, kind="stable")
        encoded = [names[i].encode() for i in order]
        return cls({
            "digests": digests[order],
            "starts": np.cumsum([0, *map(len, encoded)]).astype(np.int64),
            "texts": np.frombuffer(b"".join(encoded), np.uint8),
            "blocked": np.array([verdicts[names[i]] for i in order], bool),
            "lengths": np.array(sorted({len(name) - name.index("/") for name in names}), np.int64),
        })

    def find(self, keys: Sequence[str]) -> np.ndarray:
        """Index of the rule with each key's text, or -1."""
        found = np.full(len(keys), -1, np.int64)
        if not len(self.digests):
            return found
        digests = _digest(keys)
        at = np.searchsorted(self.digests, digests)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == digests):
            slot = at[i]
            while slot < len(self.digests) and self.digests[slot] == digests[i]:
                if self.text(slot) == keys[i]:
                    found[i] = slot
                    break
                slot += 1
        return found

    def text(self, slot: int) -> str:
        return self.texts[self.starts[slot]:self.starts[slot + 1]].tobytes().decode()

    def keys(self, host: str, path: str) -> list[str]:
        """Every rule text that would hold for an address."""
        labels = host.split(".")
        suffixes = [".".join(labels[i:]) for i in range(len(labels))]
        return [suffix + path[:n] for suffix in suffixes for n in self.lengths if n <= len(path)]

    def judge(self, hosts: Sequence[str], paths: Sequence[str], default: str) -> tuple[list, list]:
        """The longest rule that holds for each address and its verdict."""
        keys, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            own = self.keys(host, path)
            keys += own
            owner += [i] * len(own)
        rules: list[str | None] = [None] * len(hosts)
        verdicts = [default] * len(hosts)
        found = self.find(keys)
        for k in np.flatnonzero(found >= 0):
            i = owner[k]
            if rules[i] is None or len(keys[k]) > len(rules[i]):
                rules[i], verdicts[i] = keys[k], "block" if self.blocked[found[k]] else "allow"
        return rules, verdicts


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow") -> DataFrame:
    """Verdict on every address: ``page_id, host, path, rule, verdict``.

    ``rules`` are pairs of ``allow`` or ``block`` and a host with a path
    start, such as ``("block", "net/")``. A rule holds for its host and all
    subdomains where the path begins with the rule's path; the longest one
    decides. Without a rule, ``rule`` is NULL and ``default`` is the verdict.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or
    the end, with A-Z lower-cased; the path runs on to ``?``, ``#`` or the
    end. A NULL address, or one without ``://``, has an empty host and path.
    Every input row gives one output row; other columns are ignored.
    """
    spark = pages.sparkSession
    prepare(spark)
    name = publish(spark, "url-rules", RuleArrays.build(rules).arrays)
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    parts = pages.select(
        "page_id",
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = RuleArrays(mapped(name, PARTS))
        for batch in batches:
            found, verdicts = arrays.judge(batch.column(1).to_pylist(), batch.column(2).to_pylist(), default)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(verdicts, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    key = parts.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(run, f"page_id {key}, host string, path string, rule string, verdict string")
