"""Training-data operators: scoring, deduplication, decontamination, mixing, output.

Every operator takes a DataFrame of documents (``doc_id``, ``text``), or of
pages, and returns a table keyed by that id.  Operators select only the columns
they use, so other columns, whatever their names, neither clash nor travel.
A null text counts as an empty one.  Each row is one document.
"""
