"""DataFrame operators of the shop: each takes and returns DataFrames."""
