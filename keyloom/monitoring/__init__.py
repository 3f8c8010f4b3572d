"""Run log reports across any number of sites, built from the ``job_runs`` and ``run_events`` DataFrames."""
