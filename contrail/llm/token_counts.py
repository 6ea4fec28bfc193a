"""Token counts of whole texts, remembered between runs by the texts' digests."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version as library_version

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from contrail.llm.rows import unused
from contrail.llm.textbatch import by_size
from contrail.sources.sinks import path_exists, scratch_path, stored

TOKENIZER = "piece_bpe_32k.model"
#: Texts with more tokens don't fit into one training sequence.
TOKEN_LIMIT = 4096

_COUNTS = "digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """A digest of all that decides a count: the tokenizer's file and its library."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    digest = hashlib.sha256(f"{library} {library_version(library)}\n".encode())
    with open(path, "rb") as file:
        digest.update(file.read())
    return digest.hexdigest()


def _counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts tokens as the file's own library does, without added special tokens."""
    if path.endswith(".model"):
        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


_counters: dict[str, Callable[[list[str]], list[int]]] = {}


def _count_tokens(texts: DataFrame, tokenizer: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _counters:
            _counters[tokenizer] = _counter(tokenizer)
        for batch in batches:
            found: list[int] = []
            for part in by_size(batch.column("text")):
                found += _counters[tokenizer]([t.decode("utf-8", "replace") for t in part])
            yield pa.record_batch(
                [batch.column("digest"), pa.array(found, pa.int64())], ["digest", "n_tokens"]
            )

    return texts.mapInArrow(count, _COUNTS)


def with_token_counts(
    docs: DataFrame,
    tokenizer: str,
    cache: str,
    text_col: str = "text",
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    Counts are kept under ``cache``, in a folder for each version of a
    tokenizer, by the SHA-256 digest of the normalised text. Only texts that the
    folder lacks are encoded, each once however many rows repeat it, and their
    counts are added to it. Runs may share a cache: if two add the same text,
    either count serves.

    ``tokenizer`` is the path of a tokenizers (.json) or sentencepiece (.model)
    file that every executor can read. ``normalise`` may map texts that the
    tokenizer treats alike to one text, such as lower case for a tokenizer that
    folds case; it must not change a count. Null texts count as empty, and empty
    ones have no tokens. Existing columns named like the results are replaced.

    Digests are looked up first, without their texts. If few texts are missing,
    the planner broadcasts their digests, and only these texts are shuffled.
    """
    spark = docs.sparkSession
    text = F.coalesce(normalise(F.col(f"`{text_col}`")), F.lit("")).cast("binary")
    key = unused(docs, "digest")
    keyed = docs.withColumn(key, F.unhex(F.sha2(text, 256)))
    digest = F.col(key).alias("digest")
    folder = f"{cache.rstrip('/')}/version={tokenizer_version(tokenizer)}"
    wanted = keyed.select(digest).distinct()
    if path_exists(spark, folder):
        cached = spark.read.schema(_COUNTS).parquet(folder)
        wanted = wanted.join(cached.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "digest", "left")
    else:
        wanted = wanted.withColumn("n_tokens", F.lit(None).cast("long"))
    wanted, _ = stored(wanted, "token-lookup")
    # As a table of its own, its size tells the planner whether to broadcast it.
    missing, _ = stored(wanted.where("n_tokens is null").select("digest"), "token-misses")
    texts = keyed.groupBy(digest).agg(F.min(text).alias("text"))
    fresh, _ = stored(
        _count_tokens(texts.join(missing, "digest", "left_semi"), tokenizer), "token-counts"
    )
    fresh.write.mode("append").parquet(folder)
    counts = wanted.where("n_tokens is not null").union(fresh).withColumnsRenamed(
        {"digest": key, "n_tokens": (found := unused(docs, "found"))}
    )
    size = F.octet_length(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).cast("long")
    return (
        keyed.withColumn("n_bytes", size)
        .join(counts, key)
        .withColumn("n_tokens", F.col(found))
        .drop(key, found)
    )


def run_count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, counted from an empty cache."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    cache = scratch_path(spark, "token-cache")
    return with_token_counts(docs, tokenizer, cache).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )
