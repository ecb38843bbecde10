"""Register warehouse tables as views in Spark's session catalog, such as `dm.dm_f101_round_f`."""

import json

from pyspark.sql import SparkSession

from ledgerloom.functions.literals import string_literal
from ledgerloom.sources.parts import Part, apply_revisions_sql, group_parts_by_layout
from ledgerloom.tables import Table

# Session config key that stores the registered warehouse's location and view names.
_VIEW_REGISTRY_KEY = "spark.ledgerloom.views"


def get_registered_location(spark: SparkSession) -> str | None:
    return _get_view_registry(spark)["location"]


def reset_views(spark: SparkSession, location: str) -> None:
    """Drop all registered views and record `location` as the session's warehouse."""
    for view_name in _get_view_registry(spark)["views"]:
        spark.sql(f"DROP VIEW IF EXISTS {view_name}")
    spark.conf.set(_VIEW_REGISTRY_KEY, json.dumps({"location": location, "views": []}))


def define_view(
    spark: SparkSession, table: Table, folder: str, parts: list[Part]
) -> None:
    """Create or replace a view over the table's current parts, using its qualified name."""
    query = _scan_sql(table, folder, [part for part in parts if not part.is_revision])
    if revisions := [part for part in parts if part.is_revision]:
        query = apply_revisions_sql(
            table, f"({query})", f"(SELECT * FROM {_files(folder, revisions)})"
        )
    view_name = f"`{table.namespace}`.`{table.name}`"
    registry = _get_view_registry(spark)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{table.namespace}`")
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
    spark.conf.set(
        _VIEW_REGISTRY_KEY,
        json.dumps(registry | {"views": sorted({view_name, *registry["views"]})}),
    )


def empty_table_sql(table: Table) -> str:
    null_columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in table.fields
    )
    return f"SELECT {null_columns} WHERE false"


def _get_view_registry(spark: SparkSession) -> dict:
    return json.loads(
        spark.conf.get(_VIEW_REGISTRY_KEY, '{"location": null, "views": []}')
    )


def _scan_sql(table: Table, folder: str, parts: list[Part]) -> str:
    projection = ", ".join(
        f"CAST(`{f.name}` AS {f.type}) AS `{f.name}`" for f in table.fields
    )
    scans = [
        f"SELECT {projection} FROM {_files(folder, group)}"
        for group in group_parts_by_layout(parts)
    ]
    return " UNION ALL ".join(scans) or empty_table_sql(table)


def _files(folder: str, parts: list[Part]) -> str:
    if parts[0].attached:
        return f"parquet.`{parts[0].path}`"
    path_glob = "{" + ",".join(part.path for part in parts) + "}"
    return f"parquet.`{folder}/{path_glob}` WITH (basePath = {string_literal(folder)})"
