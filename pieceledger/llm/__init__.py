"""Training-data preparation on Spark: scans, de-duplication, search, mixing and packing of text.

Each module holds one operator with a general DataFrame interface.
``document_jobs`` applies them to a folder of tables.
"""
