"""Training-data operators: cleaning, de-duplicating, mixing and encoding text corpora.

Each module holds one operator over a table of documents (or conversations)
and can be used alone; ``queries`` holds the jobs over a folder of tables.
Columns other than those an operator names are never read, so tables may
carry any others.
"""
