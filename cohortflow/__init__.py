"""cohortflow: a PySpark engine for longitudinal health records.

The package lands monthly data drops, builds as-of snapshots, de-identifies
patients with keyed tokens and per-patient date shifts, derives patient
features and 30-day readmission labels, trains and evaluates a risk model
with Spark ML, and scores tables and streams.  Every step is a function from
DataFrames to DataFrames; the jobs in :mod:`cohortflow.plans` compose them.
"""

__version__ = "0.1.0"
