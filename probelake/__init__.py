"""probelake: probe-result, incident and alert analytics on Apache Spark.

Every operator is a pure ``DataFrame -> DataFrame`` function built from
Spark SQL built-ins, so Catalyst can push filters into the scans, prune
columns and keep the work inside whole-stage code generation.  Jobs that
maintain tables (roll-up refresh, incident processing, ingestion and the
streaming variants) live in ``probelake.plans`` and ``probelake.streaming``.
"""

from probelake.params import AS_OF, Thresholds

__all__ = ["AS_OF", "Thresholds"]
