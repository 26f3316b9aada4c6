"""Text corpus preparation for language-model training: scanning, filtering, deduplication and packing.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and ignore other columns. Null text is
treated as empty. All operators accept null and duplicate ids. `jobs` runs the operators on a data directory.
"""
