"""DataFrame-to-DataFrame operators.  Each takes and returns DataFrames, so the same code runs on a table and on a micro-batch."""
