"""PySpark analytics engine for advertising data.

Loads raw ad-platform extracts into typed metric and action facts, keeps
current and versioned entity records, and builds configurable reports and
attribution, efficiency and return-on-spend analyses, all as DataFrame
plans that Spark optimizes and distributes.
"""
