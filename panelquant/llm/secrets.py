"""Secret scans: known credential patterns, plus values that only one owner has.

Fixed patterns find assignments, access keys and long hex strings.  Any other
long mixed string is only a candidate: a key that a document copied from a
manual turns up under many owners, a live one under its own.  Candidates are
counted by their hash over the whole corpus, and those of a single owner are
reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.llm.common import in_arrow, materialised, read_text_table, text_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# A candidate: at least 20 characters of a key's alphabet, with digits among letters of both cases.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "owned")
MIN_VALUE, MIN_ACCESS = 8, 16
# A value is live-looking if it occurs under one owner, in up to so many repositories.
MAX_OWNERS, MAX_REPOSITORIES = 1, 20

SPAN = "array<struct<start:int,kind:int,end:int,value:long>>"


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of the base matches and the candidates, sorted; kinds index KINDS."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    covered = sorted((a, b) for a, _, b, _ in found)
    for m in CANDIDATE.finditer(text):
        value = m[0]
        if (any(map(str.isupper, value)) and any(map(str.islower, value)) and sum(map(str.isdigit, value)) > 2
                and not any(a < m.end() and m.start() < b for a, b in covered)):
            found.append((m.start(), 3, m.end(), value))
    return sorted(found)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source") -> DataFrame:
    """(doc_id, spans) per row of ``docs``.

    ``spans`` holds (start, kind, end, value, n_owners, n_repositories) in code
    points, end exclusive, for every base match and every candidate that looks
    live; ``value`` is a hash, so the result carries no secret.  Null texts
    have none; a null owner or repository counts as no other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            spans = [[(a, kind, b, xxhash.xxh64_intdigest(value) - (1 << 63)) for a, kind, b, value in find_spans(x or "")]
                     for x in batch.column("text").to_pylist()]
            keys = ("start", "kind", "end", "value")
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array([[dict(zip(keys, s)) for s in x] for x in spans], kind)],
                ["doc_id", "repository", "owner", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(repository_col).cast("string").alias("repository"),
                       F.col(owner_col).cast("string").alias("owner"), F.col(text_col).cast("string").alias("text"))
    scanned = materialised(in_arrow(rows, run, f"doc_id long, repository string, owner string, spans {SPAN}")
                           .withColumn("row", F.monotonically_increasing_id()))
    values = scanned.select("repository", "owner", F.explode("spans.value").alias("value"))
    # Distinct pairs first: a value copied into a third of the corpus is a few rows per task before the shuffle.
    count = lambda column, name: values.select("value", column).distinct().groupBy("value").agg(F.count(column).alias(name))
    spread = count("owner", "n_owners").join(count("repository", "n_repositories"), "value")
    live = (F.col("n_owners") <= MAX_OWNERS) & (F.col("n_repositories") <= MAX_REPOSITORIES)
    judged = (scanned.select("row", F.explode("spans").alias("s")).withColumn("value", F.col("s.value")).join(spread, "value")
              .where((F.col("s.kind") < KINDS.index("owned")) | live).groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct("s.start", "s.kind", "s.end", "value", "n_owners", "n_repositories")))
                   .alias("spans")))
    none = F.array().cast(judged.schema["spans"].dataType)
    return scanned.drop("spans").join(judged, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: each document is a repository, its source the owner."""
    found = scan_secrets(read_text_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("owned"))
    copied = F.size(F.filter("spans", lambda s: s["n_owners"] > MAX_OWNERS)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
                        copied.alias("n_copied"))
