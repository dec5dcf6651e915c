"""The jobs: operators wired to input tables and to the store.

Each area has a ``jobs`` module whose functions take a session and a data folder and return a
DataFrame. Those that publish something also take a ``store_dir``; without one they publish to a
scratch store that lasts as long as the application. The ``.sql`` file beside a job states its result
independently, in DuckDB's dialect, for the tests to compare with.
"""
