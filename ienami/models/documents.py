"""Parse disclosure statements and brochures from page text into sections, elements and chunks.

Each document stays in a single row until it is exploded, so parsing and chunking need no shuffle, and every step is
linear in the length of the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ienami.functions.arrays import let, map_adjacent_pairs
from ienami.functions.text import file_name, nfkc_each, sliding_windows, strip
from ienami.operators.joins import repartition_if_small
from ienami.operators.ranking import latest_per_key

DISCLOSURE = "disclosure"
BROCHURE = "brochure"
OTHER = "other"
DOC_KINDS = (DISCLOSURE, BROCHURE, OTHER)
# File name prefix for each document kind.
KIND_PREFIXES = {DISCLOSURE: "jyusetsu_", BROCHURE: "pamphlet_"}

CHUNK_SIZE = 500
CHUNK_STEP = 450
CHUNK_COLUMNS = [
    "chunk_id",
    "file_path",
    "doc_kind",
    "property_id",
    "heading",
    "chunk_to_embed",
]

_FOOTER_PATTERN = r"\A- [0-9]+ -\z"
_HEADING_PATTERN = r"\A(?:■|第[0-9]+条)"
_FIGURE_CAPTION_PATTERN = r"\A■.*(?:図|図面|写真)\z"
# A short label and a value, separated by a colon or a space. The separator is optional for numeric values.
_TABLE_ROW_PATTERN = r"\A([^ :、。0-9]{1,20})(?:[: ]+([^ 、。]{1,20})|([0-9]+))\z"
_SECTIONS_SCHEMA = "array<array<struct<element_no: int, page_no: int, element_type: string, content: string>>>"
_DOCUMENT_COLUMNS = ["file_path", "doc_kind", "property_id", "updated_at"]


def filter_pdf_texts(doc_texts: DataFrame) -> DataFrame:
    """Keep the texts extracted from PDFs, excluding transcripts of recordings."""
    return doc_texts.filter(F.col("file_path").startswith("pdf/"))


def get_latest_versions(doc_texts: DataFrame) -> DataFrame:
    """Return the latest version of each file."""
    return latest_per_key(doc_texts, ["file_path"], ["updated_at"])


def parse_documents(doc_texts: DataFrame) -> DataFrame:
    """Return one row per document with its `sections`: element arrays that start with the title or a heading."""
    name = file_name(F.col("file_path"))
    kind = F.coalesce(
        *(
            F.when(name.startswith(prefix), kind)
            for kind, prefix in KIND_PREFIXES.items()
        ),
        F.lit(OTHER)
    )
    normalized = repartition_if_small(doc_texts, ["file_path"]).withColumns(
        {"doc_kind": kind, "pages": nfkc_each(F.col("page_texts"))}
    )
    return normalized.select(
        *_DOCUMENT_COLUMNS,
        let(_extract_elements(F.col("pages")), _split_into_sections).alias("sections")
    )


def parse_latest_pdfs(doc_texts: DataFrame) -> DataFrame:
    """Apply `parse_documents` to the latest version of every PDF."""
    return parse_documents(get_latest_versions(filter_pdf_texts(doc_texts)))


def _extract_elements(pages: Column) -> Column:
    def split_lines(page: Column, page_index: Column) -> Column:
        lines = F.split(F.coalesce(page, F.lit("")), "\n")
        return F.transform(
            lines,
            lambda line: F.struct(
                (page_index + 1).alias("page_no"), strip(line).alias("content")
            ),
        )

    def build_element(line: Column, index: Column) -> Column:
        element_type = (
            F.when(index == 0, "title")
            .when(line["content"].rlike(_HEADING_PATTERN), "heading")
            .otherwise("text")
        )
        return F.struct(
            index.alias("element_no"),
            line["page_no"].alias("page_no"),
            element_type.alias("element_type"),
            line["content"].alias("content"),
        )

    lines = F.flatten(F.transform(pages, split_lines))
    return F.transform(
        F.filter(
            lines,
            lambda line: (line["content"] != "")
            & ~line["content"].rlike(_FOOTER_PATTERN),
        ),
        build_element,
    )


def _split_into_sections(elements: Column) -> Column:
    section_starts = F.filter(
        elements, lambda element: element["element_type"] != "text"
    )["element_no"]
    return let(
        F.array_append(section_starts, F.size(elements)),
        lambda boundaries: map_adjacent_pairs(
            boundaries, lambda start, end: F.slice(elements, start + 1, end - start)
        ),
    )


def to_variant(documents: DataFrame) -> DataFrame:
    """Encode each non-empty document as a VARIANT for storage, so that future parsers can add fields."""
    non_empty = documents.filter(F.size("sections") > 0)
    return non_empty.select(
        *_DOCUMENT_COLUMNS, F.to_variant_object(F.struct("sections")).alias("parsed")
    )


def from_variant(stored_documents: DataFrame) -> DataFrame:
    """Decode the VARIANT produced by `to_variant` back into typed `sections`."""
    return stored_documents.select(
        *_DOCUMENT_COLUMNS,
        F.variant_get("parsed", "$.sections", _SECTIONS_SCHEMA).alias("sections")
    )


def sections(documents: DataFrame) -> DataFrame:
    """Return one row per section, with its `section_no`, `heading` (the title in section 0) and `elements`."""
    # With a non-outer explode, Spark would infer a filter on the array and parse every document again to evaluate it.
    exploded = documents.select(
        *_DOCUMENT_COLUMNS,
        F.posexplode_outer("sections").alias("section_no", "elements")
    )
    return exploded.filter(F.col("section_no").isNotNull()).withColumn(
        "heading", F.col("elements")[0]["content"]
    )


def elements(documents: DataFrame) -> DataFrame:
    """Return one row per title, heading or line of text, with its section heading."""
    return sections(documents).select(
        *_DOCUMENT_COLUMNS, "section_no", "heading", F.inline("elements")
    )


def chunks(documents: DataFrame) -> DataFrame:
    """Split each section's text into overlapping chunks, each prefixed with the heading for context.

    Lines are concatenated without a separator because line breaks can fall inside words.
    """
    body = F.array_join(
        F.slice(F.col("elements")["content"], 2, F.size("elements")), ""
    )
    exploded_chunks = F.posexplode(sliding_windows(body, CHUNK_SIZE, CHUNK_STEP)).alias(
        "chunk_no", "chunk"
    )
    return (
        sections(documents)
        .select("*", exploded_chunks)
        .withColumns(
            {
                "chunk_id": F.concat_ws("#", "file_path", "section_no", "chunk_no"),
                "chunk_to_embed": F.concat_ws("\n", "heading", "chunk"),
            }
        )
        .select(*CHUNK_COLUMNS, "updated_at")
    )


def extract_layout_blocks(doc_texts: DataFrame) -> DataFrame:
    """Extract each page's layout blocks, numbered in reading order, with their line range and width in characters.

    Consecutive text lines are merged into a paragraph, and consecutive label-value pairs into a table with `cells`.
    """
    text = F.col("text")
    block_type = F.col("block_type")
    line_no = F.col("line_no")
    reading_order = Window.partitionBy("file_path").orderBy("page_no", "line_no")
    is_footer = text.rlike(_FOOTER_PATTERN)
    # The end of a wrapped sentence can look like a table row, so check whether the previous line ends mid-sentence.
    previous_text = F.lag(text).over(reading_order)
    continues_sentence = F.coalesce(
        previous_text.rlike("[、。]") & ~previous_text.endswith("。"), F.lit(False)
    )
    line_type = (
        F.when(is_footer, "footer")
        .when(F.count_if(~is_footer).over(reading_order) == 1, "title")
        .when(text.rlike(_FIGURE_CAPTION_PATTERN), "figure")
        .when(text.rlike(_HEADING_PATTERN), "heading")
        .when(text.startswith("・"), "list_item")
        .when(text.rlike(_TABLE_ROW_PATTERN) & ~continues_sentence, "table")
        .otherwise("paragraph")
    )
    expected_line = F.lag(
        F.struct("page_no", (line_no + 1).alias("line_no"), block_type)
    ).over(reading_order)
    continues_block = block_type.isin("paragraph", "table") & expected_line.eqNullSafe(
        F.struct("page_no", line_no, block_type)
    )
    lines = F.col("lines")["text"]

    def parse_table_row(row: Column) -> Column:
        return F.struct(
            F.regexp_extract(row, _TABLE_ROW_PATTERN, 1).alias("label"),
            F.regexp_replace(row, _TABLE_ROW_PATTERN, "$2$3").alias("value"),
        )

    return (
        doc_texts.select(
            "file_path",
            "property_id",
            F.posexplode(nfkc_each(F.col("page_texts"))).alias("page_no", "page"),
        )
        .select(
            "file_path",
            "property_id",
            "page_no",
            F.posexplode(F.split("page", "\n")).alias("line_no", "text"),
        )
        .withColumns(
            {
                "page_no": F.col("page_no") + 1,
                "line_no": line_no + 1,
                "text": strip(text),
            }
        )
        .filter(text != "")
        .withColumn("block_type", line_type)
        .withColumn("starts_block", ~continues_block)
        .withColumn(
            "block_no", (F.count_if("starts_block").over(reading_order) - 1).cast("int")
        )
        .groupBy("file_path", "block_no", "property_id", "page_no", block_type)
        .agg(
            F.min(line_no).alias("first_line"),
            F.max(line_no).alias("last_line"),
            F.max(F.length(text)).alias("width"),
            F.sort_array(F.collect_list(F.struct(line_no, text))).alias("lines"),
        )
        .withColumns(
            {
                "content": F.when(
                    block_type == "table", F.array_join(lines, "\n")
                ).otherwise(F.array_join(lines, "")),
                "cells": F.when(
                    block_type == "table", F.transform(lines, parse_table_row)
                ),
            }
        )
        .drop("lines")
    )
