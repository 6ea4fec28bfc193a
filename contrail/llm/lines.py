"""Removal of lines that many documents share."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from contrail.llm.rows import packed, unpacked
from contrail.llm.textbatch import BLANKS

#: Rows that hold a common line are dealt to so many tasks.
SPREAD = 16

_KEPT = "struct<text: binary, n_lines: long, n_dropped: long>"


def _key(line: bytes) -> int:
    """Signed 64-bit hash of a line without outer blanks and A-Z case; 0 for a blank line."""
    bare = line.strip(BLANKS).lower()
    return xxhash.xxh3_64_intdigest(bare) - (1 << 63) if bare else 0


def _line_keys(texts: pa.Array) -> pa.Array:
    """The distinct keys of each text's lines; blank lines have none."""
    keys = [
        list({_key(line) for line in set((t or b"").split(b"\n"))} - {0}) for t in texts.to_pylist()
    ]
    return pa.array(keys, pa.list_(pa.int64()))


def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    out = []
    for text, keys in zip(texts.to_pylist(), dropped.to_pylist()):
        lines = (text or b"").split(b"\n")
        gone = set(keys or ())
        kept = [line for line in lines if _key(line) not in gone] if gone else lines
        out.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
    text, lines, dropped_lines = zip(*out) if out else ((), (), ())
    return pa.StructArray.from_arrays(
        [
            pa.array(text, pa.binary()),
            pa.array(lines, pa.int64()),
            pa.array(dropped_lines, pa.int64()),
        ],
        ["text", "n_lines", "n_dropped"],
    )


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents from all of them.

    Lines are compared without outer ASCII blanks and without regard to A-Z
    case; blank lines always stay. Every row counts as one document, repeated
    rows included. The lines are exploded to their hashes, counted (each task
    combines its own counts first, so a line that every document holds costs
    one row per task), and the hashes over the limit go back to the documents
    that have them.

    Returns ``docs`` with ``text_col`` replaced by the remaining lines, in
    order, and ``n_lines`` (before dropping) and ``n_dropped``. A null text is
    one empty line. A text whose lines are all dropped becomes empty.
    """
    text = F.col(f"`{text_col}`")
    line_keys = arrow_udf(_line_keys, "array<long>")
    without_lines = arrow_udf(_without_lines, _KEPT)
    keys = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.xxhash64(text).alias("text_key"),
        F.explode(line_keys(text.cast("binary"))).alias("line"),
    )
    common = keys.groupBy("line").count().where(F.col("count") >= min_docs).select("line")
    part = F.pmod(F.xxhash64("id", "text_key"), F.lit(SPREAD)).alias("part")
    parts = F.explode(F.array(*[F.lit(i).cast("long") for i in range(SPREAD)])).alias("part")
    dropped = (
        keys.select("*", part)
        .join(common.select("line", parts), ["line", "part"])
        .groupBy("id", "text_key")
        .agg(F.collect_set("line").alias("lines"))
    )
    rows = packed(docs, doc=F.col(f"`{id_col}`"), key=F.xxhash64(text), body=text.cast("binary"))
    same = rows["doc"].eqNullSafe(dropped["id"]) & (rows["key"] == dropped["text_key"])
    kept = rows.join(dropped, same, "left").select("row", without_lines("body", "lines").alias("k"))
    results = {
        text_col: F.col("k.text").cast("string"),
        "n_lines": F.col("k.n_lines"),
        "n_dropped": F.col("k.n_dropped"),
    }
    return unpacked(kept, docs.columns, **results)


def run_drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of what is left of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
