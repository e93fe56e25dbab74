"""Back-office operations implemented as functions from tables to DataFrames.

A report takes `tables` and returns a DataFrame. A write operator takes `tables` and a batch of
requests and returns a `Change` equivalent to applying the requests one at a time in `seq` order.
Operators do not persist data; `farebox.jobs` commits their changes.
"""
