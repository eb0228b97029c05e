"""Operators that prepare text, web pages and embeddings for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them to the tables of a folder.  Nothing else in the
library imports this subpackage.
"""
