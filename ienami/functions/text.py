"""Text expressions for Japanese business data."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ienami.functions.batches import map_in_slices
from ienami.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WHITESPACE = r"\p{IsWhite_Space}"


def nfkc_batch(texts: pa.Array) -> pa.Array:
    """Normalise an Arrow array to NFKC, for use inside other Arrow UDFs."""
    return map_in_slices(_nfkc_slice, texts)


def nfkc_list(texts: pa.Array) -> list[str | None]:
    """Normalise a small Arrow array to NFKC and return Python strings."""
    return [text and unicodedata.normalize("NFKC", text) for text in texts.to_pylist()]


def _nfkc_slice(texts: pa.Array) -> pa.Array:
    return pa.array(nfkc_list(texts), texts.type)


def nfkc(text: Column) -> Column:
    """Normalise text to Unicode NFKC, unifying full- and half-width variants. Spark has no built-in equivalent."""
    return F.arrow_udf(nfkc_batch, StringType())(text)


def _nfkc_each_batch(lists: pa.Array) -> pa.Array:
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    offsets = pa.array([0, *lengths.cumsum()], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, nfkc_batch(lists.flatten()), mask=lists.is_null()
    )


def nfkc_each(texts: Column) -> Column:
    """Normalise every element of an array column to NFKC."""
    return F.arrow_udf(_nfkc_each_batch, "array<string>")(texts)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including ideographic spaces."""
    return F.regexp_replace(
        text, rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z", ""
    )


def remove_whitespace(text: Column) -> Column:
    """Remove all whitespace."""
    return F.regexp_replace(text, f"{_WHITESPACE}+", "")


def is_not_blank(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Return false for null."""
    return F.coalesce(text.rlike(f"[^{_WHITESPACE}]"), F.lit(False))


def extract_first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def character_ngrams(text: Column, length: int) -> Column:
    """Return all n-grams of `length` characters. These serve as tokens because Japanese has no word delimiters."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)


def sliding_windows(text: Column, size: int, step: int) -> Column:
    """Split text into windows of up to `size` characters with stride `step`, stopping once one reaches the end."""
    n_windows = (
        F.greatest(F.ceil((F.length(text) - size) / step), F.lit(0)).cast("int") + 1
    )
    return F.slice(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{size}}})).{{1,{step}}}"), 1),
        1,
        n_windows,
    )


def file_name(path: Column) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)
