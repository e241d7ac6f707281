"""The store analyses, one module per subject.

Every operator takes a ``Store`` (or plain DataFrames) plus parameters and
returns a lazy DataFrame.  Operators never collect rows to the driver.
"""
