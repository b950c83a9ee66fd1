"""DataFrame transformations parameterized by column name.

All operators are designed for skewed data, where one key may hold a large fraction of the rows. Most are lazy.
Those that iterate or choose a plan from input statistics (see ``skew``) trigger Spark jobs when called.
"""
