"""Jobs over a data folder: each takes (spark, folder) and returns a DataFrame.

A job reads the tables it needs, derives the clean inputs and applies the
operators; many keep their reference SQL next to them as a constant.
"""
