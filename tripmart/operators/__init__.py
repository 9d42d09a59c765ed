"""DataFrame operators: cleaning, loading, joins, models, reports and data tests."""
