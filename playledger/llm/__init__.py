"""Operators that prepare a text corpus for training a language model.

They take DataFrames with a bigint ``doc_id`` and a string ``text``. Unless an operator says otherwise:

- a null text is an empty text, and every text is read to its end, however long;
- an empty table gives an empty result with the usual columns;
- an operator that adds columns keeps every row, repeated ones and those without an id too, passes
  other columns through, and replaces those that have the name of one of its own.
"""
