"""Push events: JSON records holding a list of commits with added, modified and removed paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Only the fields the change jobs use; anything else in an event is ignored.
PUSH_EVENT_SCHEMA = ("commits array<struct<added:array<string>,modified:array<string>,"
                     "removed:array<string>>>")


def read_push_events(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read push events with a declared schema.

    A missing or null commit list, or a field that is not an array, reads as
    null; ``operators.lineage.commit_paths`` treats those as empty.  With
    ``multiline`` each file holds one JSON document instead of one per line.
    """
    return (spark.read.schema(PUSH_EVENT_SCHEMA).option("mode", "PERMISSIVE")
            .option("multiLine", str(multiline).lower()).json(path))
