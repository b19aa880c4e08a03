"""Expected-result SQL (DuckDB dialect) for the metric analyses that SQL can state
without the rule table's regular expressions; the relabelling itself is
checked against a direct evaluation of the rules in the tests."""

NORMALIZE_METRIC_NAMES_SQL = """
SELECT DISTINCT name, lower(regexp_replace(name, '[^a-zA-Z0-9:]+', '_', 'g')) AS normalized
FROM metric_samples
"""
