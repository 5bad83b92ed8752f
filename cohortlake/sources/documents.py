"""Load configuration documents and build small DataFrames from literals."""

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from cohortlake.functions.json_text import typed_literal
from cohortlake.sources import files
from cohortlake.sources.formats import Schema

try:
    import yaml
except ImportError:
    yaml = None


def load_built_in_document(name: str) -> dict:
    """Load a JSON document from the library's ``config`` folder."""
    return json.loads(
        (resources.files("cohortlake") / "config" / name).read_text("utf-8")
    )


def load_document(spark: SparkSession, path: str) -> dict:
    """Load a JSON or YAML document from any Hadoop-compatible file system."""
    text = files.read_text(spark, path)
    if not path.endswith((".yaml", ".yml")):
        return json.loads(text)
    if yaml is None:
        raise ImportError(f"Reading {path} needs PyYAML")
    return yaml.safe_load(text)


def literal_table(spark: SparkSession, rows: list[dict], schema: Schema) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, this starts no Python worker."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema.simpleString()
    array_literal = typed_literal(rows, f"array<{row_type}>")
    return spark.range(1, numPartitions=1).select(inline(array_literal))
