"""Query plans: the builds, reports and checks, as DataFrame-to-DataFrame functions.

Each module keeps DuckDB reference SQL for its queries beside the code
(constants named ``<QUERY>_SQL``); the test suite runs both over the same
tables and compares them.
"""
