"""Runnable jobs: each takes a session and the folder holding the tables and returns a DataFrame.

Jobs that change state write their outputs (email table snapshots, mailbox
snapshots, label catalogs, action logs, reports, models) to a run folder
below the shared folder named by ``spark.checkpoint.dir``.
"""
