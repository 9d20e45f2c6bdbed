"""Operators that turn a table of documents into training data for language models.

Operators read ``doc_id`` (bigint) and ``text``; some also read ``lang`` or ``source``. Unless
documented otherwise, null text is treated as empty, null and duplicate ids are passed through,
empty input produces empty output, and text is never truncated. Operators that return one result
per document ignore all other columns. Operators that return the documents themselves preserve
every input column, unless an added column with the same name overwrites it.
"""
