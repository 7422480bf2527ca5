"""Incrementally sync parsed documents, chunks and embeddings as new document versions arrive.

    doc_editions ──► bz_doc_parsed
                 └─► sl_doc_chunks ──► idx_property_docs

Reports and searches read these tables. Each commits the source version it processed, so an interrupted sync can resume.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.models import documents
from ienami.operators import vectors
from ienami.operators.embedding import DIMENSIONS, TextEmbedder
from ienami.operators.frames import create_literal_df, union_all
from ienami.operators.upsert import compute_changes, upsert
from ienami.session import run_concurrently
from ienami.sources.folders import FILE_STREAM_OPTIONS, Folder, materialized
from ienami.sources.raw import SCHEMAS
from ienami.sources.warehouse import SIGN_COLUMN, Table, Warehouse
from ienami.streaming.silver import process_available_batches

DOC_VERSIONS_TABLE = "doc_editions"
PARSED_TABLE = "bz_doc_parsed"
CHUNKS_TABLE = "sl_doc_chunks"
VECTORS_TABLE = "idx_property_docs"

_METADATA_COLUMNS = ["chunk_id", "file_path", "doc_kind", "property_id", "text_hash"]


class DocumentIndex:
    """Maintains the latest version of each document and the tables derived from it."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._editions = warehouse[DOC_VERSIONS_TABLE]

    def sync(self, input_dir: Folder) -> None:
        """Ingest new Parquet files of document text under `input_dir`, then stop."""
        spark = self._warehouse.spark
        schema = SCHEMAS["doc_texts"]
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True, **FILE_STREAM_OPTIONS
        )
        checkpoint_path = self._warehouse.stream_progress(DOC_VERSIONS_TABLE)
        process_available_batches(
            reader.parquet(input_dir.create().path),
            checkpoint_path,
            lambda batch_df, _: self.add(batch_df),
        )
        if not self._warehouse[CHUNKS_TABLE].version:
            self.add(create_literal_df(spark, [], schema))

    def add(self, doc_texts_df: DataFrame) -> None:
        """Upsert newer document versions and replace all their chunks. Stale versions and duplicates are not parsed."""
        upsert(
            self._editions,
            documents.filter_pdf_texts(doc_texts_df),
            ["file_path"],
            ["updated_at"],
            bulky=["page_texts"],
        )
        self.catch_up()

    def catch_up(self) -> None:
        """Apply unprocessed document versions to the derived tables, e.g. after a rebuild from an older archive."""
        if self._editions.version:
            tasks = {
                PARSED_TABLE: lambda: self._follow(
                    self._warehouse[PARSED_TABLE], documents.to_variant
                ),
                CHUNKS_TABLE: lambda: self._follow(
                    self._warehouse[CHUNKS_TABLE], documents.chunks
                ),
            }
            run_concurrently(self._warehouse.spark, tasks)
        if self._warehouse[VECTORS_TABLE].version:
            ChunkVectorIndex(self._warehouse).sync()

    def chunks(self) -> DataFrame:
        """Return the chunks of the latest document versions, one row per `chunk_id`."""
        return self._warehouse[CHUNKS_TABLE].read()

    def _follow(
        self, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        processed_version = table.progress.get(DOC_VERSIONS_TABLE, 0)
        source_version = self._editions.version
        if processed_version == source_version:
            return
        incoming_df = documents.get_latest_versions(
            self._editions.changes(processed_version, source_version).filter(
                F.col(SIGN_COLUMN) == 1
            )
        )
        delete_dfs = []
        if table.version:
            existing_versions_df = (
                table.read().groupBy("file_path").agg(F.max("updated_at").alias("held"))
            )
            incoming_df = incoming_df.join(
                existing_versions_df, "file_path", "left"
            ).filter("held IS NULL OR updated_at > held")
            delete_dfs.append(
                incoming_df.dropna(subset="held").select(
                    "file_path", F.lit(-1).alias(SIGN_COLUMN)
                )
            )
        inserts_df = transform(documents.parse_documents(incoming_df)).withColumn(
            SIGN_COLUMN, F.lit(1)
        )
        table.amend(
            union_all([inserts_df, *delete_dfs]),
            ["file_path"],
            {DOC_VERSIONS_TABLE: source_version},
        )


class ChunkVectorIndex:
    """A vector index with a unit-length embedding and filterable metadata for each chunk.

    The model is fitted on the first chunks indexed and then reused, so old and new embeddings are comparable.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._chunks = warehouse[CHUNKS_TABLE]
        self._model = warehouse[f"{VECTORS_TABLE}_model"]
        self.table = warehouse[VECTORS_TABLE]

    def sync(self) -> None:
        """Embed chunks with new or changed text, update the metadata of the rest, and remove deleted chunks."""
        processed_version = self.table.progress.get(CHUNKS_TABLE, 0)
        source_version = self._chunks.version
        if processed_version == source_version:
            return
        chunks_df = self._hashed(self._chunks.read())
        if not self.table.version:
            self.table.append(self._embedded(chunks_df), {CHUNKS_TABLE: source_version})
            return
        changed_files_df = self._chunks.changes(
            processed_version, source_version
        ).select("file_path")
        existing_df, chunks_df = (
            df.join(changed_files_df, "file_path", "left_semi")
            for df in (self.table.read(), chunks_df)
        )
        with materialized(
            compute_changes(
                existing_df.select(*_METADATA_COLUMNS),
                chunks_df.select(*_METADATA_COLUMNS),
            )
        ) as changes_df:
            changed_chunks_df = chunks_df.join(
                changes_df.filter(F.col(SIGN_COLUMN) == 1), "chunk_id", "left_semi"
            )
            inserts_df = self._with_vectors(changed_chunks_df, existing_df).withColumn(
                SIGN_COLUMN, F.lit(1)
            )
            self.table.amend(
                union_all([inserts_df, changes_df.filter(F.col(SIGN_COLUMN) == -1)]),
                ["chunk_id"],
                {CHUNKS_TABLE: source_version},
            )

    def read(self) -> DataFrame:
        """Return embeddings for the current chunks. Text changed since the last sync is embedded at read time."""
        if self.table.progress[CHUNKS_TABLE] == self._chunks.version:
            return self.table.read()
        return self._with_vectors(self._hashed(self._chunks.read()), self.table.read())

    def changes_since(self, version: int) -> DataFrame:
        """Label each chunk as `added`, `deleted`, `changed` or `kept` since `version`, with its current embedding."""
        previous_df = self.table.read(version).select(
            "chunk_id", F.struct("doc_kind", "text_hash").alias("old")
        )
        change_type = (
            F.when(F.col("old").isNull(), "added")
            .when(F.col("text_hash").isNull(), "deleted")
            .when(F.col("text_hash") != F.col("old.text_hash"), "changed")
            .otherwise("kept")
        )
        doc_kind = F.coalesce("doc_kind", "old.doc_kind")
        return previous_df.join(self.table.read(), "chunk_id", "full").select(
            "chunk_id",
            doc_kind.alias("doc_kind"),
            change_type.alias("change_type"),
            "embedding",
        )

    def search(
        self,
        questions: Sequence[str],
        top_k: int,
        doc_kinds: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the `top_k` nearest chunks per question, overall or for each of `doc_kinds`, filtering before ranking."""
        has_valid_vector = vectors.is_valid_vector(F.col("vector"), DIMENSIONS)
        chunks_df = (
            self.read()
            .withColumnsRenamed({"chunk_id": "vec_id", "embedding": "vector"})
            .filter(has_valid_vector)
        )
        questions_df = create_literal_df(
            self._spark, enumerate(questions, 1), "query_id int, question string"
        )
        queries_df = questions_df.withColumn(
            "vector", self._embedder().embed(F.col("question"))
        ).filter(has_valid_vector)
        candidate_dfs = (
            [chunks_df.filter(F.col("doc_kind") == doc_kind) for doc_kind in doc_kinds]
            if doc_kinds
            else [chunks_df]
        )
        return (
            union_all(
                vectors.find_exact_neighbours(queries_df, candidate_df, top_k)
                for candidate_df in candidate_dfs
            )
            .join(chunks_df, "vec_id")
            .withColumnsRenamed({"query_id": "question_no", "vec_id": "chunk_id"})
            .select(
                "question_no",
                "hit_rank",
                "chunk_id",
                "doc_kind",
                "property_id",
                "similarity",
            )
        )

    def _embedder(self) -> TextEmbedder:
        if self._model.version:
            return TextEmbedder.from_frame(self._model.read())
        embedder = TextEmbedder.fit(self._chunks.read(), "chunk_to_embed")
        if not self._chunks.read().isEmpty():
            self._model.replace(embedder.to_frame())
        return embedder

    def _embedded(self, chunks_df: DataFrame) -> DataFrame:
        return chunks_df.select(
            *_METADATA_COLUMNS,
            self._embedder().embed(F.col("chunk_to_embed")).alias("embedding"),
        )

    def _with_vectors(self, chunks_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        join_keys = ["chunk_id", "text_hash"]
        embeddings_df = existing_df.select(*join_keys, "embedding")
        reused_df = chunks_df.join(embeddings_df, join_keys).select(
            *_METADATA_COLUMNS, "embedding"
        )
        return reused_df.union(
            self._embedded(chunks_df.join(embeddings_df, join_keys, "left_anti"))
        )

    @staticmethod
    def _hashed(chunks_df: DataFrame) -> DataFrame:
        return chunks_df.withColumn("text_hash", F.xxhash64("chunk_to_embed"))
