"""Row rules enforced inside a stream, where a whole-table check cannot run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starvault.schemas import TableSpec
from starvault.sources.tables import strict_cast


def strictly_conformed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The spec's columns in its types; a NULL in a required column or a value that does
    not fit its type fails the batch (so it is retried, never half written)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for c in spec.columns:
        col = strict_cast(F.col(c.name), c.name, types[c.name], c.data_type)
        if c.required:
            col = F.when(F.col(c.name).isNull(), F.raise_error(F.lit(f"{spec.name}: NULL in required {c.name}"))).otherwise(col)
        cols.append(col.alias(c.name))
    return df.select(*cols)
