"""Writing small hand-made source tables to a scratch folder."""

from __future__ import annotations

import os
import tempfile

from riskframe.sources import SCHEMAS


def write_sources(spark, tables: dict[str, list[dict]]) -> str:
    """Write every source (empty when not given) as Parquet under a new scratch folder."""
    root = tempfile.mkdtemp(prefix="riskframe-small-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
