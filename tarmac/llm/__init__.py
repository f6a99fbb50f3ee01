"""Operators for preparing language-model training data from web documents.

Each module holds one operator that works on any DataFrame with the columns it names;
:mod:`tarmac.llm.queries` applies them to a folder of tables.
"""
