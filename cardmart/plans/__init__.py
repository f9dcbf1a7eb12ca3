"""Query plans: reports, analytics, audits, warehouse jobs and loan analytics.

Each plan is a function of DataFrames; each also has a ``*_job`` form that
takes ``(spark, source_dir)``, reads the raw tables from that folder, builds
the typed tables with the loaders and runs the plan on them.
"""
