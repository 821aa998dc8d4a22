"""Operators for preparing language-model training data.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to the stored tables ``documents``, ``pages`` and
``conversations``.
"""
