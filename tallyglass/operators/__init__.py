"""``DataFrame -> DataFrame`` operators, designed to be chained with ``DataFrame.transform``.

Conventions: NaN is treated as missing, row order is always defined by explicit sort keys, and no operator
assumes that a group fits in one task.
"""
