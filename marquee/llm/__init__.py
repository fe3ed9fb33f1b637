"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames:

* ``tokens``: exact token counts of a byte-level tokenizer
* ``language``: language identification by cross-parsing
* ``quality``: a trained, readable quality score
* ``rules``: rule-based quality filter with cross-document line counts
* ``near_copies``: groups of documents that nearly repeat each other
* ``passages``: removal of long passages that repeat across documents
* ``benchmark``: documents that hold benchmark questions
* ``licences``: licence statements
* ``urls``: allow and block rules for page addresses
* ``mixing``: sampling sources to target weights
* ``alignment``: which tokens of two tokenizers stand for each other
* ``spelling``: spelling variants of words
* ``nearest``: exact search for the most similar vectors

``jobs`` applies them to the tables of a data folder.
"""
