"""syncwatch: monitoring of data-sync connectors as Spark jobs.

Landed connector snapshots become per-table row-count series, rolling features,
per-series anomaly and per-connector forecast models, rule alerts with
suppression, and notification tables. Every step is a DataFrame or Structured
Streaming operator; see the README for the job list.
"""

__all__ = ["params", "schemas", "session"]
