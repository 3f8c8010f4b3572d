"""Multi-site datasets with one file per key, represented as a table with one row per delivered file and its text."""
