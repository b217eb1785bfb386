"""Catalog web links for lineage assets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Path templates of the catalog's pages, by asset kind; ``{id}`` is the redirect id.
TRANSFORM_PATH = "/observe/pipeline/transformation/{id}/run"
TASK_PATH = "/observe/pipeline/task/{id}/run"
DATA_PATH = "/observe/data/{id}/measures"


def _fill(template: str, rid: Column) -> Column:
    before, after = template.split("{id}")
    return F.concat(F.lit(before), rid, F.lit(after))


def asset_url(base: Column, asset_group: Column, is_transform: Column, redirect_id: Column,
              transform_path: str = TRANSFORM_PATH, task_path: str = TASK_PATH,
              data_path: str = DATA_PATH) -> Column:
    """Swap the base URL's path for the asset's page; '#' when no page applies.

    Scheme, user info, host, port, query and fragment of ``base`` are kept.  A
    null redirect id is written as the text ``null``.  Any group other than
    exactly ``pipeline`` or ``data``, or a base that is not an absolute URL,
    gives ``#``.
    """
    scheme = F.try_parse_url(base, F.lit("PROTOCOL"))
    authority = F.try_parse_url(base, F.lit("AUTHORITY"))
    host = F.try_parse_url(base, F.lit("HOST"))
    query = F.try_parse_url(base, F.lit("QUERY"))
    ref = F.try_parse_url(base, F.lit("REF"))
    rid = F.coalesce(redirect_id, F.lit("null"))
    path = (F.when((asset_group == "pipeline") & F.coalesce(is_transform, F.lit(False)), _fill(transform_path, rid))
            .when(asset_group == "pipeline", _fill(task_path, rid))
            .when(asset_group == "data", _fill(data_path, rid)))
    absolute = scheme.isNotNull() & host.isNotNull() & (host != "")
    url = F.concat(scheme, F.lit("://"), authority, path,
                   F.coalesce(F.concat(F.lit("?"), query), F.lit("")),
                   F.coalesce(F.concat(F.lit("#"), ref), F.lit("")))
    return F.when(absolute & path.isNotNull(), url).otherwise(F.lit("#"))
