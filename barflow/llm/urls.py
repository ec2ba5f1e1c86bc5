"""URL filters: rules on hosts and paths, held as a sorted array of digests.

A rule is a host and the start of a path (``example.com/en/``) with a verdict.
Rules are stored as files of sorted 64-bit xxhash keys with the full strings
behind them. Tasks map the files into memory, so only touched pages are loaded and
all tasks of a machine share them. A url's host suffixes and path starts are probed
by one binary search per batch, and a hit counts only if the stored string is equal.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from barflow.llm.columns import add_columns
from barflow.session import new_run_path, write_bytes
from barflow.sources.tables import read_table

#: Rules in one file; longer lists are split over several files.
FILE_RULES = 500_000

_URL = re.compile(r"([^/?#]*)([^?#]*)")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (ASCII lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    host, path = _URL.match(rest).groups() if mark else ("", "")
    return host.translate(_LOWER), path


def digest_file(rules: list[tuple[str, str, str]]) -> bytes:
    """Rules as ``(host, path, verdict)``, sorted by the digest of host and path.

    Layout: rule count; sorted keys; ends of the strings; strings (``host/path``,
    a zero byte, verdict). All numbers are 64-bit, little-endian.
    """
    rows = sorted((xxhash.xxh64_intdigest(key := (host + path).encode()), key + b"\0" + verdict.encode())
                  for host, path, verdict in rules)
    keys = np.array([k for k, _ in rows], "<u8")
    ends = np.cumsum([len(s) for _, s in rows], dtype="<u8")
    return np.array([len(rows)], "<u8").tobytes() + keys.tobytes() + ends.tobytes() + b"".join(s for _, s in rows)


class DigestArray:
    """A memory-mapped ``digest_file``."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view("<u8")[0])
        self.keys, self.ends, self.text = data[8:8 + 8 * n].view("<u8"), data[8 + 8 * n:8 + 16 * n].view("<u8"), \
            data[8 + 16 * n:]

    def find(self, strings: list[bytes], digests: np.ndarray) -> dict[int, str]:
        """Verdicts by position in ``strings``."""
        found = {}
        left, right = (np.searchsorted(self.keys, digests, side) for side in ("left", "right"))
        for i in np.flatnonzero(left < right).tolist():
            for at in range(left[i], right[i]):  # more than one only where digests collide
                stored = self.text[int(self.ends[at - 1]) if at else 0:int(self.ends[at])].tobytes()
                key, _, verdict = stored.partition(b"\0")
                if key == strings[i]:
                    found[i] = verdict.decode()
                    break
        return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    A rule ``(host, path, verdict)`` fits its host and all subdomains where the
    url's path starts with the rule's. The longest fitting rule wins; urls that
    none fits, null ones too, get ``default`` and a null ``rule``.
    """
    spark = pages.sparkSession
    names = []
    unique = sorted({(h, p): (h, p, v) for h, p, v in rules}.values())
    for at in range(0, len(unique), FILE_RULES):
        path = f"{new_run_path(spark, 'url_rules')}-{at}.digests"
        write_bytes(path, digest_file(unique[at:at + FILE_RULES]), spark)
        spark.sparkContext.addFile(path)
        names.append(path.rsplit("/", 1)[1])
    path_sizes = sorted({len(p) for _, p, _ in rules})

    def start():
        arrays = [DigestArray(SparkFiles.get(name)) for name in names]

        def judge(urls):
            parts = [host_and_path(u) for u in urls]
            probes = []
            for row, (host, path) in enumerate(parts):
                labels = host.split(".")
                probes += [(row, ".".join(labels[i:]) + path[:n]) for i in range(len(labels) if host else 0)
                           for n in path_sizes if n <= len(path)]
            strings = [text.encode("utf-8", "replace") for _, text in probes]
            digests = np.array([xxhash.xxh64_intdigest(s) for s in strings], np.uint64)
            best: dict[int, tuple[str, str]] = {}
            for array in arrays:
                for i, verdict in array.find(strings, digests).items():
                    row, rule = probes[i]
                    if row not in best or len(rule) > len(best[row][0]):
                        best[row] = (rule, verdict)
            return [(*part, *best.get(row, (None, default))) for row, part in enumerate(parts)]

        return judge

    return add_columns(pages, ["url"], "host string, path string, rule string, verdict string", start)


#: Which parts of the crawl to use: English pages of the example hosts, no French or Spanish ones under .net.
CRAWL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
               ("net", "/es/", "block"), ("net", "/fr/", "block")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, and by which rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
