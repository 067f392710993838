"""healthsync: Spark jobs that move training records into a health information system.

The package extracts learner data from a learning platform's tables, links it to
persons, enrollments and events already held by a health information system,
plans the creates and updates that bring the two in line, flattens health-system
events and aggregate values into reporting tables, and relays aggregate values
between servers. Every step is a DataFrame transformation, so Catalyst plans it
and the work spreads over the cluster.
"""

__all__ = ["config", "schemas", "session"]
