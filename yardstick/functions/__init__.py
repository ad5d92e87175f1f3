"""Column-expression helpers: calendar periods, test statistics, fingerprints."""
