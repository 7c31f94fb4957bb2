"""``DataFrame -> DataFrame`` operators over the sales, inventory and expense tables.

Each operator takes the input table(s) with their stored column names and
returns a lazy DataFrame, so callers' filters and projections still push down
to the scan.  Aggregates are plain ``groupBy``/``agg`` and therefore run as a
partial (map-side) aggregate, one hash exchange and a final aggregate: a hot
key (one product with a tenth of all sales) is combined before the shuffle.
"""
