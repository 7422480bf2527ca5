"""PDF layout analysis: convert page elements into classified text, table and figure blocks in reading order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ienami.functions.text import nfkc
from ienami.operators.frames import prefix_columns, union_all
from ienami.operators.ranking import top_n_per_group
from ienami.sources.folders import materialize

# Distances in points: the maximum gap between adjacent edges, and between a figure and the caption below it.
ADJACENCY_TOLERANCE_PT = 1.0
CAPTION_GAP_PT = 10.0
# Minimum ratio of heading to body font size. Body size is the 25th percentile, weighted by character count.
HEADING_RATIO = 1.15

_PAGE_KEY = ["file_path", "page_no"]
_BBOX_COLUMNS = ["left", "bottom", "right", "top"]
_FOOTER_PATTERN = r"\A- [0-9]+ -\z"


def extract_layout_blocks(elements: DataFrame) -> DataFrame:
    """Return one row per block with `block_no` (reading order), `block_type`, bounding box and NFKC `content`.

    Tables have `cells` with row and column indices and spans, and `continued` is true for a table that continues from
    the previous page. A figure's content is its caption.
    """
    elements = materialize(elements.withColumn("content", nfkc(F.col("content"))))
    frames = elements.filter(F.col("kind") != "text").drop("content", "font_size")
    texts = _with_parent_frame(elements.filter(F.col("kind") == "text"), frames)
    sorted_content = F.sort_array(
        F.collect_list(F.struct(-F.col("top"), "left", "content"))
    )["content"]
    texts_by_frame = texts.dropna(subset="owner_place").groupBy(
        "file_path", F.col("owner_place").alias("place")
    )
    frame_content = texts_by_frame.agg(
        F.array_join(sorted_content, "").alias("content")
    )
    frames_with_content = frames.join(frame_content, ["file_path", "place"], "left")
    blocks = union_all(
        [
            texts.filter(F.col("owner_place").isNull()),
            frames_with_content.filter(F.col("kind") == "image"),
            _group_cells_into_tables(
                frames_with_content.filter(F.col("kind") == "cell")
            ),
        ]
    )

    document_window = Window.partitionBy("file_path")
    kind = F.col("kind")
    content = F.col("content")
    # Side-by-side figures may be top- or bottom-aligned, so detect lines by vertical overlap.
    top_down_window = document_window.orderBy("page_no", F.desc("top"), "left", "place")
    previous = F.lag(F.struct("page_no", "bottom", kind)).over(top_down_window)
    same_line = (
        (previous["page_no"] == F.col("page_no"))
        & (previous["kind"] == "image")
        & (previous["bottom"] < F.col("top"))
    )
    blocks_with_line_no = blocks.withColumn(
        "starts_line", ~F.coalesce(same_line, F.lit(False))
    ).withColumn("line_no", F.count_if("starts_line").over(top_down_window))
    reading_window = document_window.orderBy("line_no", "left", "place")
    is_footer = (kind == "text") & content.rlike(_FOOTER_PATTERN)
    char_count = F.when((kind == "text") & ~is_footer, F.length(content)).otherwise(0)
    body_font_size = F.percentile("font_size", 0.25, char_count).over(document_window)
    block_type = (
        F.when(kind == "image", "figure")
        .when(kind == "table", "table")
        .when(is_footer, "footer")
        .when(F.count_if(~is_footer).over(reading_window) == 1, "title")
        .when(F.col("font_size") >= HEADING_RATIO * body_font_size, "heading")
        .when(content.startswith("・"), "list_item")
        .otherwise("paragraph")
    )
    prev_non_footer = F.last(F.when(~is_footer, F.struct(kind, "page_no")), True).over(
        reading_window.rowsBetween(-2, -1)
    )
    is_continued = (
        (kind == "table")
        & (prev_non_footer["kind"] == "table")
        & (prev_non_footer["page_no"] == F.col("page_no") - 1)
    )
    return blocks_with_line_no.select(
        "file_path",
        (F.row_number().over(reading_window) - 1).alias("block_no"),
        "page_no",
        block_type.alias("block_type"),
        *_BBOX_COLUMNS,
        content,
        "cells",
        F.coalesce(is_continued, F.lit(False)).alias("continued"),
    )


def _with_parent_frame(texts: DataFrame, frames: DataFrame) -> DataFrame:
    """Add `owner_place`: the smallest cell containing the start of the text, or else the figure directly above it."""
    in_x_range = F.col("left").between(
        F.col("owner_left") - ADJACENCY_TOLERANCE_PT, F.col("owner_right")
    )
    in_cell = (F.col("owner_kind") == "cell") & F.col("bottom").between(
        F.col("owner_bottom"), F.col("owner_top")
    )
    gap = F.col("owner_bottom") - F.col("top")
    under_figure = (F.col("owner_kind") == "image") & gap.between(
        -ADJACENCY_TOLERANCE_PT, CAPTION_GAP_PT
    )
    same_page = [F.col(name) == F.col(f"owner_{name}") for name in _PAGE_KEY]
    candidates = texts.join(
        prefix_columns(frames, "owner_"),
        [*same_page, in_x_range & (in_cell | under_figure)],
        "left",
    )
    order_by = [
        "owner_kind",
        F.desc("owner_left"),
        F.desc("owner_bottom"),
        "owner_place",
    ]
    return top_n_per_group(candidates, ["file_path", "place"], order_by, 1).select(
        *texts.columns, "owner_place"
    )


def _group_cells_into_tables(cells: DataFrame) -> DataFrame:
    """Group adjacent rows of cells into tables. A cell's spans count the rows and columns that start within it."""
    top_down_window = Window.partitionBy(*_PAGE_KEY).orderBy(
        F.desc("top"), "left", "place"
    )
    min_bottom = F.min("bottom").over(
        top_down_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cells_with_table_no = cells.withColumn(
        "starts",
        min_bottom.isNull() | (F.col("top") < min_bottom - ADJACENCY_TOLERANCE_PT),
    ).withColumn("table_no", F.count_if("starts").over(top_down_window))
    bounds = [
        (-F.col("top")).alias("start"),
        F.col("left"),
        (-F.col("bottom")).alias("end"),
        F.col("right"),
    ]
    tables = cells_with_table_no.groupBy(*_PAGE_KEY, "table_no").agg(
        *(
            agg_func(name).alias(name)
            for agg_func, name in zip(
                (F.min, F.min, F.max, F.max, F.min), (*_BBOX_COLUMNS, "place")
            )
        ),
        F.sort_array(
            F.collect_list(
                F.struct(*bounds, F.coalesce("content", F.lit("")).alias("content"))
            )
        ).alias("cells"),
        F.collect_set(-F.col("top")).alias("row_edges"),
        F.collect_set("left").alias("column_edges"),
    )

    def count_edges_before(edges_col: str, position: Column) -> Column:
        return F.size(
            F.filter(edges_col, lambda edge: edge < position - ADJACENCY_TOLERANCE_PT)
        )

    def build_cell_struct(cell: Column) -> Column:
        row_no = count_edges_before("row_edges", cell["start"])
        column_no = count_edges_before("column_edges", cell["left"])
        return F.struct(
            row_no.alias("row_no"),
            column_no.alias("column_no"),
            (count_edges_before("row_edges", cell["end"]) - row_no).alias("row_span"),
            (count_edges_before("column_edges", cell["right"]) - column_no).alias(
                "column_span"
            ),
            cell["content"].alias("content"),
        )

    content = F.array_join("cells.content", " | ")
    return tables.withColumns(
        {
            "kind": F.lit("table"),
            "content": content,
            "cells": F.transform("cells", build_cell_struct),
        }
    )
