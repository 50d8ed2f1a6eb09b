"""DataFrame transformations.

Each subpackage has a `queries` module that runs its operators on a directory of ledger tables,
and an `sql` directory with equivalent plain SQL queries used by the tests.
"""
