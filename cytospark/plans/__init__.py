"""End-to-end jobs. Each ``<job>(spark, folder)`` function reads the tables it
needs from ``folder`` and returns the job's result as a DataFrame; the
DataFrame-level functions next to them take inputs and parameters directly."""
