"""adlake: a PySpark engine for a daily advertising data lake.

Raw landing files become append-only bronze tables, declarative cleaning rules
turn bronze into typed current-state silver tables (merged by key), and gold
reports aggregate silver. Every step is a DataFrame plan executed by Spark.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
