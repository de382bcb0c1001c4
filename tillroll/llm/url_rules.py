"""Judge URLs by listed sites and folders, through a blocked Bloom filter.

A rule lists a canonical address, host and path, with a verdict.  It fits its
host and all subdomains, if the URL's path starts with the rule's; the longest
fitting rule decides.  For every URL the few addresses that could be listed are
derived, and a blocked Bloom filter of the listed ones drops nearly all of those
that are not.  What passes goes to an exact join with the list, which removes
the false positives.

The filter's size is bounded, so it can be sent to every worker: a list too long
for it only lets more addresses through to the join.

A URL's host lies between the first ``://`` and the next ``/``, ``?`` or ``#``,
A-Z in lower case; its path follows, up to ``?`` or ``#``.  Null URLs and those
without ``://`` have neither.  URLs without a fitting rule are allowed.  If one
address is listed both ways, it is blocked.  Repeated rows are judged one by one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillroll.sources.inputs import read_table

ALLOW, BLOCK = "allow", "block"

#: Bits a listed address gets, and sets within one 512-bit block; and the largest filter, in blocks (64 MB).
BITS_PER_ADDRESS, BITS_SET, MOST_BLOCKS = 16, 7, 1 << 20

#: Sites and folders of the crawl policy: host, path, verdict.
CRAWL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add columns ``host`` and ``path``."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def _positions(hashes: Column, blocks: int) -> Column:
    """The bits that an address sets, all within one block of the filter."""
    block = F.shiftrightunsigned(hashes, 40) % blocks
    within = F.array(*[F.shiftrightunsigned(F.xxhash64(hashes), 9 * i).bitwiseAND(511) for i in range(BITS_SET)])
    return F.transform(within, lambda bit: block * 512 + bit)


def bloom_filter(listed: DataFrame) -> np.ndarray:
    """Bits of the blocked Bloom filter of the addresses in ``listed`` (host, path), packed by word of 64."""
    n = listed.count()
    blocks = min(MOST_BLOCKS, max(1, -(-n * BITS_PER_ADDRESS // 512)))
    bits = listed.select(F.explode(_positions(F.xxhash64("host", "path"), blocks)).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("set")
    )
    found = np.zeros(blocks * 8, np.uint64)
    for row in words.toLocalIterator():
        found[row["word"]] = row["set"] % (1 << 64)
    return found


def judge(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the deciding rule, or null) and ``verdict``.

    ``rules`` has columns host, path and verdict.  Columns of ``pages`` with one of
    the added names are replaced.
    """
    spark = pages.sparkSession
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    kinds = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    bits = bloom_filter(rules)
    blocks = len(bits) // 8
    shared = spark.sparkContext.broadcast(bits)

    labels = F.split("host", r"\.")
    addresses = F.array(*[
        F.when(
            (F.size(labels) >= k["labels"]) & (F.length("path") >= k["length"]),
            F.struct(F.substring_index("host", ".", -k["labels"]).alias("host"), F.substring("path", 1, k["length"]).alias("path")),
        )
        for k in kinds  # as many as the list has lengths
    ]) if kinds else F.expr("array(cast(null as struct<host string, path string>))")
    addresses = F.filter(addresses, lambda a: a.isNotNull())

    names = [c for c in dict.fromkeys([*pages.columns, "host", "path"]) if c not in ("rule", "verdict")]
    tried = with_host_and_path(pages, url).withColumn("_tried", addresses).withColumn(
        "_bits", F.flatten(F.transform("_tried", lambda a: _positions(F.xxhash64(a["host"], a["path"]), blocks)))
    )

    def keep_possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tried, bits = batch.column("_tried"), batch.column("_bits")
            at = np.asarray(bits.flatten(), np.int64).reshape(-1, BITS_SET)
            listed = ((shared.value[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).all(axis=1)
            offsets = np.asarray(tried.offsets)
            kept = np.concatenate([[0], np.cumsum(listed)])[offsets - offsets[0]]
            hits = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), tried.flatten().filter(pa.array(listed)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), hits], [*names, "_hits"])

    kept = StructType([*tried.select(*names).schema, StructField("_hits", tried.schema["_tried"].dataType)])
    possible = tried.select(*names, "_tried", "_bits").mapInArrow(keep_possible, kept)

    hits = possible.withColumn("_row", F.monotonically_increasing_id()).where(F.size("_hits") > 0)
    exact = rules.select(F.struct("host", "path").alias("_hit"), F.struct(F.length(F.concat("host", "path")).alias("length"),
                         F.length("host").alias("host_length"), F.concat("host", "path").alias("rule"), "verdict").alias("_rule"))
    decided = hits.withColumn("_hit", F.explode("_hits")).join(exact, "_hit", "left").groupBy("_row").agg(
        F.max("_rule").alias("_rule"), F.first(F.struct(*names)).alias("_page")
    )
    found = decided.select("_page.*", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", F.lit(ALLOW)).alias("verdict"))
    rest = possible.where(F.size("_hits") == 0).select(*names, F.lit(None).cast("string").alias("rule"), F.lit(ALLOW).alias("verdict"))
    return found.unionByName(rest)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the crawl policy on every URL of the folder's ``pages`` table."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
