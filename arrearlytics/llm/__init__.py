"""Preparing text corpora for language-model training.

Ten operators over a table of documents: benchmark decontamination, line
deduplication, sequence packing, near-duplicate detection, a quality
classifier, licence scans, token counts, quality rules, sharding and a search
for personal data.  Each module holds one operator that takes and returns
DataFrames; ``queries`` applies them to a folder of tables.

Every operator takes the names of its id and text columns, reads no other
column unless its docstring says so, and leaves further columns of the input
alone.  A null text counts as an empty one.
"""
