"""Operators that prepare document collections for language-model training.

Each module holds one operator that takes and returns DataFrames;
``reviewhouse.llm.jobs`` applies them to the ``documents``, ``pages``,
``labels`` and ``benchmark`` tables of a source folder.
"""
