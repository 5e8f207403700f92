"""Academic-records analytics on Apache Spark: reports, grade entry, audit and retention."""

from gradeloom.session import build_session
from gradeloom.sources.records import Records
from gradeloom.sources.stored import StoredTable

__all__ = ["Records", "StoredTable", "build_session"]
