"""Text corpus preprocessing for language model training.

Operators take DataFrames. Document tables require ``doc_id`` and ``text``; other columns may
have any name. :mod:`riskloom.llm.jobs` applies the operators to the tables in a data directory.
"""

from riskloom.session import register_pickle_by_value

register_pickle_by_value(__name__)
