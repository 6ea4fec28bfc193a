"""Quality rules whose limits follow each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.rows import packed, unpacked
from contrail.sources.sinks import ensure_checkpoint_dir

BLANKS = r"[\x20\x09-\x0D]+"
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares that the rules limit, and the least spread to assume for each.
SPREAD = {"word_length": 0.5, "symbols": 0.01, "dup_lines": 0.05, "repeats": 0.05}
#: A text fails beyond the upper (or lower) quartile by so many spreads. The
#: quartiles of a few texts are uncertain, so a group of n texts reaches
#: 1 + FEW / n times as far.
REACH, FEW = 4.0, 10.0


def _repeated_words(words: Column, n_words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text."""
    return F.when(n_words < 3, F.lit(0)).otherwise(
        F.aggregate(
            F.transform(words, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(words, i + 1) - at, F.lit(3)))),
            F.lit(0),
            lambda total, step: total + step,
        )
    )


def quality_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules look at.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (any of
    ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier
    line); ``n_repeat_words`` (words in 3-word windows found twice or more).
    Null texts count as empty. All of it runs as column expressions: windows
    are hashed with their place and sorted, so that equal ones are neighbours.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = packed(
        docs,
        words=words,
        lines=lines,
        n_symbols=F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
    )
    window = F.expr(
        "sort_array(transform(sequence(0, greatest(size(words), 3) - 3), i ->"
        " struct(xxhash64(words[i], get(words, i + 1), get(words, i + 2)) as h, i as i)))"
    )
    rows = rows.select(
        "row",
        "n_symbols",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") >= 3, window).alias("windows"),
    )
    windows = F.col("windows")
    twice = F.filter(
        windows,
        lambda w, i: (w.h == F.get(windows, i - 1).h) | (w.h == F.get(windows, i + 1).h),
    )
    rows = rows.withColumn("places", F.sort_array(F.transform(twice, lambda w: w.i))).drop("windows")
    repeated = F.coalesce(_repeated_words(F.col("places"), F.col("n_words")), F.lit(0))
    results = {name: F.col(name).cast("long") for name in SIGNALS[:-1]}
    results["n_repeat_words"] = repeated.cast("long")
    results["n_lines"] = F.col("n_lines").cast("long")
    return unpacked(rows, docs.columns, **results)


def _shares() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeats": F.col("n_repeat_words") / words,
    }


def adaptive_limits(signals: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Quartiles of every share per language and source, from mergeable sketches.

    Every language and source has its own limits, however few texts it has; they
    only get wider the fewer there are, so one text more changes them little.
    Tasks sketch their own texts, and the sketches of a group are merged. Texts
    without words are left out. Returns ``lang``, ``source`` and ``limits`` (per
    share: ``low``, ``high``).
    """
    lang, source = F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{source_col}`").alias("source")
    groups = signals.where("n_words > 0").groupBy(lang, source).agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(share).alias(name) for name, share in _shares().items()],
    )
    found = []
    for share, spread in SPREAD.items():
        low, high = (F.kll_sketch_get_quantile_double(share, F.lit(q)) for q in (0.25, 0.75))
        reach = REACH * (1 + FEW / F.col("n")) * F.greatest(high - low, F.lit(spread))
        found.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(share))
    return groups.select("lang", "source", F.struct(*found).alias("limits"))


def judge_quality(
    signals: DataFrame, lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """``signals`` with ``base_failed`` and ``kept``.

    Texts under 50 words, or with over half of their words in repeated windows,
    fail outright. The others are kept if every share lies within the limits
    of their language and source; null languages and sources are groups too.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    shares = _shares()
    within = F.lit(True)
    for name, share in shares.items():
        bounds = F.col("limits").getField(name)
        within &= share <= bounds.high
        if name == "word_length":
            within &= share >= bounds.low
    limits = adaptive_limits(signals, lang_col, source_col)
    rows = packed(
        signals,
        own_lang=F.col(f"`{lang_col}`"),
        own_source=F.col(f"`{source_col}`"),
        failed=failed,
        **{name: F.col(name) for name in (*SIGNALS, "n_lines")},
    )
    same = F.col("own_lang").eqNullSafe(F.col("lang")) & F.col("own_source").eqNullSafe(F.col("source"))
    joined = rows.join(limits, same, "left")
    return unpacked(
        joined,
        signals.columns,
        base_failed=F.col("failed"),
        kept=~F.col("failed") & F.coalesce(within, F.lit(False)),
    )


def run_judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    signals = quality_signals(docs.select("doc_id", "text", "lang", "source")).drop("text")
    return judge_quality(signals.checkpoint()).select("doc_id", *SIGNALS, "base_failed", "kept")
