"""Finding and removing benchmark passages in training text, with built-in functions only.

Texts are normalised to words: A-Z is lower-cased and every other ASCII character but letters and digits separates.
The windows of the benchmark are broadcast by their hash. Every window of every document probes that set, and a hit
is verified word for word. Only hits are shuffled, never the texts, and those of a repeated row are merged first.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ienami.functions.arrays import let
from ienami.operators.frames import union_all
from ienami.sources.folders import materialize

WINDOW_WORDS = 10
# A benchmark whose windows need more than this is broadcast in slices, with one scan of the documents for each.
MAX_BROADCAST_BYTES = 128 << 20
# Takes the place of a passage. It counts as a word, so the words around it cannot form a new window.
GAP_MARKER = "[…]"

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """What each document shares with the items (`item_id`, `text`) of `benchmark`.

    A window is `window_words` consecutive words of an item, or the whole of a shorter one. The result has `doc_id`,
    `text_hash`, `n_words`, `n_hit` (words inside any occurrence of a window), `spans` (start and end of each stretch
    of such words, counted in words, the end excluded) and `item_ids` (as strings, sorted).

    Null and empty texts have no words, on either side. An item without an id is found but not listed. Rows that are
    equal in id and text give one row; a null id is an id like any other. Other columns are ignored.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    row_bytes = (
        128
        + F.octet_length("wording")
        + F.octet_length(F.concat_ws("", "item_ids"))
        + 16 * F.size("item_ids")
    )
    n_bytes, lengths = windows.agg(F.sum(row_bytes), F.collect_set("length")).first()
    slices = -(-(n_bytes or 1) // max_broadcast_bytes)
    scans = (
        _find_window_matches(
            docs,
            windows.filter(F.pmod("key", F.lit(slices)) == number),
            sorted(lengths) or [window_words],
        )
        for number in range(slices)
    )
    hits = next(scans) if slices == 1 else union_all(map(materialize, scans))

    earlier = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("start")
    end = F.col("end")
    reach = F.col("reach")
    opens_span = end.isNotNull() & (reach.isNull() | (start > reach))
    starts = F.sort_array(F.collect_list(F.when(opens_span, start)))
    ends = F.array_compact(
        F.array_append(
            F.sort_array(F.collect_list(F.when(opens_span, reach))), F.max(end)
        )
    )
    return (
        hits.distinct()
        .withColumn("reach", F.max(end).over(earlier))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sum(F.greatest(end - F.greatest(start, reach), F.lit(0))).alias("n_hit"),
            F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows in which `find_contamination` finds nothing, unchanged and with their repeats."""
    return _join_spans(docs, benchmark, window_words, "left_anti").select("row.*")


def redact_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All rows, with each stretch that `find_contamination` finds replaced by `GAP_MARK` in `text`.

    Everything else stays as it is, character for character.
    """

    def without_spans(parts: Column) -> Column:
        # Separators and words alternate, so word i is part 2i + 2 when counted from 1.
        firsts = F.array_prepend(F.transform("spans.end", lambda end: 2 * end + 1), 1)
        stops = F.array_append(
            F.transform("spans.start", lambda start: 2 * start + 2), F.size(parts) + 1
        )
        kept = F.zip_with(
            firsts,
            stops,
            lambda first, stop: F.array_join(F.slice(parts, first, stop - first), ""),
        )
        return F.substr(F.array_join(kept, GAP_MARKER), F.lit(2))

    parts = F.regexp_extract_all(
        F.concat(F.lit(" "), "row.text"),
        F.lit(f"[{_SEPARATORS}]+|[^{_SEPARATORS}]+"),
        0,
    )
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
        let(parts, without_spans)
    )
    joined = _join_spans(docs, benchmark, window_words, "left")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _join_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int, how: str
) -> DataFrame:
    found = find_contamination(docs, benchmark, window_words).filter(F.col("n_hit") > 0)
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.xxhash64("row.text") == F.col("text_hash")
    )
    return docs.select(F.struct("*").alias("row")).join(
        materialize(found.select(*_DOCUMENT_KEY, "spans")), same, how
    )


def _tokenize() -> Column:
    lowered = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(f"[^{_SEPARATORS}]+"), 0).alias("words")


def _key(longest: int) -> Column:
    """The hash of the `length` words from `start`, read in place. The hash skips nulls."""
    start, length = F.col("start"), F.col("length")
    return F.xxhash64(
        length,
        *(
            F.when(length > step, F.get("words", start + step))
            for step in range(longest)
        ),
    )


def _window_text() -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """`key`, `wording`, `length` and `item_ids` of every distinct window."""
    return (
        benchmark.select(F.col("item_id").cast("string"), _tokenize())
        .withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .filter(F.col("length") > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
        )
        .groupBy(
            _key(window_words).alias("key"), _window_text().alias("wording"), "length"
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """A row for every occurrence of a window. Each document also keeps its first probe, with no `end` if it missed."""
    probes = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _tokenize())
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(F.size("words") - F.col("length"), F.lit(0))
                )
            ),
        )
    )
    # Written as two inequalities so that the wording is no join key and is built only where the hash has matched.
    verified = _window_text().between(F.col("wording"), F.col("wording"))
    is_hit = F.col("key").isNotNull()
    return (
        probes.join(
            F.broadcast(windows.drop("length")),
            (_key(lengths[-1]) == F.col("key")) & verified,
            "left",
        )
        .filter(is_hit | (F.col("start") == 0))
        .select(
            *_DOCUMENT_KEY,
            F.size("words").alias("n_words"),
            "start",
            F.when(is_hit, F.col("start") + F.col("length")).alias("end"),
            "item_ids",
        )
    )
