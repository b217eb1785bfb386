"""Named SQL extracts and the join extracts built with the DataFrame API.

An extract spec names its source tables, its SQL (with ``{table}``
placeholders for the sources) and the ordered schema of the target it
loads.  Looking one up by name fails loudly when the name, the query or the
schema is missing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.conform import ColumnSpec, declared_columns, spark_schema
from rowsmith.sources.tables import read_table


@dataclass(frozen=True)
class ExtractSpec:
    name: str
    query: str
    sources: tuple[str, ...]
    columns: tuple[ColumnSpec, ...]

    @property
    def schema(self):
        return spark_schema(list(self.columns))


def load_specs(group: str, text: str | None = None) -> dict:
    """Raw spec entries of ``group`` from the packaged config, or from ``text``."""
    if text is None:
        text = resources.files("rowsmith.plans").joinpath("extracts.json").read_text()
    config = json.loads(text)
    if group not in config:
        raise KeyError(f"no extract group {group!r}")
    return config[group]


def resolve_extract(name: str, group: str = "staged", config_text: str | None = None) -> ExtractSpec:
    """Look up extract ``name``; a missing name, query or schema is an error."""
    specs = load_specs(group, config_text)
    if name not in specs:
        raise KeyError(f"no extract named {name!r} in {group!r}")
    entry = specs[name]
    query = (entry.get("query") or "").strip()
    if not query:
        raise ValueError(f"extract {name!r} has no query")
    schema = entry.get("target_schema") or []
    if not schema:
        raise ValueError(f"extract {name!r} declares no target schema")
    return ExtractSpec(name, query, tuple(entry.get("sources", ())), tuple(declared_columns(schema)))


def run_extract(spark: SparkSession, source_root: str, spec: ExtractSpec) -> DataFrame:
    """The spec's query as a lazy frame, with each ``{table}`` bound to that source table.

    Sources are passed to ``spark.sql`` as DataFrame arguments, so no
    session-wide view names are taken and jobs over different folders can
    share a session.
    """
    frames = {name: read_table(spark, source_root, name) for name in spec.sources}
    return spark.sql(spec.query, **frames)


def validate_extract(df: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Prove the extract compiles against its sources and fits the declared column count.

    Analysis resolves every table, column and type; ``check_runs`` also finds
    what fails only when rows are made.
    """
    fields = df.schema.fields
    if len(fields) != len(spec.columns):
        raise ValueError(f"extract {spec.name!r} returns {len(fields)} columns, target declares {len(spec.columns)}")
    return df


def check_runs(df: DataFrame) -> DataFrame:
    """Fetch one row of an extract, so that one that can't run fails before anything is written."""
    preview_rows(df, 1).collect()
    return df


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows (by ``order_by`` when given) with their column names."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def limit_rows(df: DataFrame, n: int = 1000, order_by: list[str] | None = None) -> DataFrame:
    """Cap a result at ``n`` rows; unordered unless ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select and order columns; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def project_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Name columns by position after checking their count."""
    if len(df.columns) != len(names):
        raise ValueError(f"{len(df.columns)} columns, {len(names)} names")
    return df.toDF(*names)
