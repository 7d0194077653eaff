"""Column expressions for cleaning and casting raw text and generating keys from it.

All use built-in Spark functions and are independent of the session time zone and ANSI mode.
"""
