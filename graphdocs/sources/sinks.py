"""Sinks: publish documents to a target, export search-index bulk files, the public index entry point."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdocs.vocabulary import DOCUMENT_DDL, URI

# Writer format of the search-index connector, used when its jar is on the classpath.
SEARCH_INDEX_FORMAT = "org.elasticsearch.spark.sql"


def publish_snapshot(
    documents: DataFrame,
    target: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    id_column: str | None = None,
) -> None:
    """Write all documents to ``target``, always replacing whatever it held.

    ``fmt`` is ``parquet`` or ``json`` for a folder, or the search-index
    connector's format with ``target`` naming the index; ``id_column`` becomes
    the connector's document-id option.
    """
    opts = dict(options or {})
    if id_column is not None:
        opts["es.mapping.id"] = id_column
    documents.write.format(fmt).options(**opts).mode("overwrite").save(target)


def read_snapshot(spark: SparkSession, target: str, fmt: str = "parquet", ddl: str = DOCUMENT_DDL) -> DataFrame:
    """Read a published folder back with the document schema."""
    return spark.read.schema(ddl).format(fmt).load(target)


def bulk_lines(documents: DataFrame, index_name: str = "entities", id_column: str | None = URI) -> DataFrame:
    """``(uri, action, document)``: the two JSON lines of a bulk request per document.

    ``action`` is ``{"index": {"_index": ..., "_id": ...}}`` (no ``_id`` when
    ``id_column`` is None); ``document`` holds every column of the row.  JSON
    escaping keeps strings exact and leaves no raw newline in either line.
    """
    target = [F.lit(index_name).alias("_index")]
    if id_column is not None:
        target.append(F.col(id_column).cast("string").alias("_id"))
    action = F.to_json(F.struct(F.struct(*target).alias("index")))
    document = F.to_json(F.struct(*[F.col(c) for c in documents.columns]))
    return documents.select(F.col(URI), action.alias("action"), document.alias("document"))


def write_bulk(bulk: DataFrame, target: str) -> None:
    """Write bulk lines as text files into a new folder: each row is the action line, LF, the document line.

    The folder must not exist: a bulk load does not delete stale documents,
    so each export goes to a fresh folder and is loaded into a fresh index.
    """
    bulk.select(F.concat_ws("\n", "action", "document").alias("value")).write.mode("errorifexists").text(target)
