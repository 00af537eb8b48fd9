"""Operators that turn raw text into training data.

Every operator takes a DataFrame (by default with the columns ``doc_id`` and ``text``) and
returns a DataFrame.  ``queries`` applies each of them to the tables of one folder.
"""
