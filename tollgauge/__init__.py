"""tollgauge: toll-plaza traffic analytics on Spark.

Catalog selection, Bronze/Silver/Gold layers and the indicators built on
the Gold star schema, all written as DataFrame transformations.
"""
