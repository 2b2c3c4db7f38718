"""Small tables written by tests into a scratch folder laid out like real inputs."""

import tempfile


def table_folder(spark, **tables):
    """Write each (rows, ddl schema) as <name>.parquet in a new folder; return it."""
    folder = tempfile.mkdtemp(prefix="millstone-tables-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
