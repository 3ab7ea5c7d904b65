"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule is a host and the start of a path. It fits the host and its subdomains.
The rules are written to one index file: the sorted 64-bit hashes of all rule
strings, then the strings themselves. Spark sends the file to every executor,
where tasks map it into memory; the pages of a rule list are then shared by
all tasks of a machine. A lookup is a binary search for all URLs of a batch at
once. A found digest counts only if the stored string is the same.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.session import new_run_id, ship_package

ALLOW, BLOCK = "allow", "block"
SITE_RULES = ((ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"),
              (BLOCK, "net/es/"), (BLOCK, "net/fr/"))


class RuleIndex:
    """Rule strings behind sorted digests.

    File layout, all little-endian: number of rules and of path lengths
    (two int64), the path lengths (int64), then for each rule in the order of
    its digest the digest (uint64), the end of its string (int64) and its
    verdict (int64, 1 blocks), and last the strings, one after the other.
    """

    def __init__(self, path: str):
        words = np.memmap(path, "<i8", "r", shape=(2,))
        n, lengths = int(words[0]), int(words[1])
        self.path_lengths = np.memmap(path, "<i8", "r", 16, (lengths,)).tolist() if lengths else []
        at = 16 + 8 * lengths
        if n:
            self.digests = np.memmap(path, "<u8", "r", at, (n,))
            self.ends = np.memmap(path, "<i8", "r", at + 8 * n, (n,))
            self.blocks = np.memmap(path, "<i8", "r", at + 16 * n, (n,))
            self.strings = np.memmap(path, np.uint8, "r", at + 24 * n)
        self.size = n

    @staticmethod
    def write(rules: Iterable[tuple[str, str]], path: str) -> None:
        """Of several verdicts for one rule string, the last counts."""
        verdicts = {rule.encode(): int(verdict == BLOCK) for verdict, rule in rules}
        ordered = sorted(verdicts, key=lambda r: (xxhash.xxh3_64_intdigest(r), r))
        lengths = sorted({len(r) - r.index(b"/") for r in ordered})
        with open(path, "wb") as out:
            out.write(np.array([len(ordered), len(lengths), *lengths], "<i8").tobytes())
            out.write(np.array([xxhash.xxh3_64_intdigest(r) for r in ordered], "<u8").tobytes())
            out.write(np.cumsum([len(r) for r in ordered]).astype("<i8").tobytes())
            out.write(np.array([verdicts[r] for r in ordered], "<i8").tobytes())
            out.write(b"".join(ordered))

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The number of the rule that equals each key, or -1."""
        if not self.size or not keys:
            return np.full(len(keys), -1, np.int64)
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
        found = np.searchsorted(self.digests, digests)
        found[found == self.size] = 0
        found = np.where(self.digests[found] == digests, found, -1)
        for k in np.flatnonzero(found >= 0):
            at = int(found[k])
            while at < self.size and self.digests[at] == digests[k] and self.string(at) != keys[k]:
                at += 1
            found[k] = at if at < self.size and self.string(at) == keys[k] else -1
        return found

    def string(self, at: int) -> bytes:
        return self.strings[int(self.ends[at - 1]) if at else 0:int(self.ends[at])].tobytes()


def possible_rules(host: bytes, path: bytes, path_lengths: list[int]) -> Iterator[bytes]:
    """Every rule string that would fit the URL, the longest first among those of one path."""
    starts = [path[:n] for n in path_lengths if n <= len(path)]
    while host and starts:
        for start in starts:
            yield host + start
        host = host.partition(b".")[2]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = SITE_RULES, otherwise: str = ALLOW) -> DataFrame:
    """page_id, url, host, path, rule, verdict for every row of ``pages`` (page_id, url).

    ``rules`` holds (verdict, host and path) pairs such as ("block", "net/es/").
    The host ends at the first slash of a rule. A rule fits its host and all
    subdomains when the URL's path starts with the rule's path; the longest
    fitting rule gives the verdict, else ``otherwise``. A NULL URL, or one
    without "://", has an empty host and path and fits no rule.
    """
    spark = pages.sparkSession
    ship_package(spark)
    name = f"url-rules-{new_run_id()}"
    index = Path(tempfile.mkdtemp(prefix="sonicat-rules-")) / name
    RuleIndex.write(rules, str(index))
    spark.sparkContext.addFile(str(index))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            owners, keys = [], []
            for k, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist())):
                for key in possible_rules(host.encode(), path.encode(), index.path_lengths):
                    owners.append(k)
                    keys.append(key)
            best: dict[int, int] = {}
            for owner, key, found in zip(owners, keys, index.find(keys).tolist()):
                if found >= 0 and (owner not in best or len(key) > len(index.string(best[owner]))):
                    best[owner] = found
            fits = [best.get(k) for k in range(len(batch))]
            rule = [None if f is None else index.string(f).decode() for f in fits]
            verdict = [otherwise if f is None else BLOCK if index.blocks[f] else ALLOW for f in fits]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                [*batch.schema.names, "rule", "verdict"])

    rest = F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    ).mapInArrow(judge, "page_id long, url string, host string, path string, rule string, verdict string")
