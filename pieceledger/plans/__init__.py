"""Runnable jobs: each function takes a session and the folder of input tables.

Every job reads the stored tables (``deal_state``, ``client_mapping``,
``market_snapshot``, ``address_lookups``, ``snapshot_files``) from one folder
and returns a DataFrame; jobs that store results write under the session's
checkpoint folder.  Where a job's answer can be stated in SQL, the SQL sits
beside it as a module constant used by the tests.
"""
