"""Flows: DAGs of named steps over a dataset catalog, with parameters, hooks, gates and a run log."""
