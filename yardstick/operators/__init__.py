"""DataFrame -> DataFrame operators, grouped by analytic area."""
