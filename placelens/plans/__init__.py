"""Jobs: one function per named query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the tables as ``<name>.parquet``.  Every job
returns a DataFrame with the columns it documents; jobs that also publish
(topic folders, snapshots, stream sinks) write under the session's shared
work folder (see ``placelens.session.work_root``).
"""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """SQL stating what query ``name`` returns, over the tables as views, if any."""
    f = resources.files(__package__) / f"{name}.sql"
    return f.read_text() if f.is_file() else None
