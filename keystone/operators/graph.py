"""Graph vertices and edges as DataFrames with string property maps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystone.functions.columns import col_of, property_map


def to_vertices(df: DataFrame, identifier: str | Column, vertex_type: str,
                properties: Mapping[str, str | Column]) -> DataFrame:
    """(identifier, type, properties) rows; ``df`` must already hold one row per identifier."""
    return df.select(
        col_of(identifier).cast("bigint").alias("identifier"),
        F.lit(vertex_type).alias("type"),
        property_map(properties).alias("properties"),
    )


def to_edges(df: DataFrame, subject: str | Column, subject_type: str, obj: str | Column,
             object_type: str, edge_type: str, properties: Mapping[str, str | Column]) -> DataFrame:
    """(subject, object, edge type, properties) rows; ``df`` holds one row per edge."""
    return df.select(
        col_of(subject).cast("bigint").alias("subject_identifier"),
        F.lit(subject_type).alias("subject_type"),
        col_of(obj).cast("bigint").alias("object_identifier"),
        F.lit(object_type).alias("object_type"),
        F.lit(edge_type).alias("edge_type"),
        property_map(properties).alias("properties"),
    )
