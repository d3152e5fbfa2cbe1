"""Reports for finance and operations.

Reports that accept `warehouse_dir` read from a loaded warehouse if one is given, and otherwise
derive the same rows from the extracts.
"""
