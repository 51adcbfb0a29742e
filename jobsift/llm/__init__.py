"""Operators that prepare text for training language models: extract, filter, dedup and encode.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Reporting operators read only those
two; operators that filter or edit pass all other columns through unchanged, whatever their names.

Each operator's module can also be run as a job: ``python -m jobsift.llm.simhash DATA_DIR OUTPUT``.
"""
