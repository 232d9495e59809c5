"""Text preprocessing for language-model training: filter, deduplicate, tokenize, pack and shard.

A documents table has an integer ``doc_id`` and a string ``text``. Unless an operator states
otherwise, null text is treated as empty, a null id is a valid id, duplicate rows are separate
documents, and empty input produces empty output. Extra columns never affect an operator,
regardless of name; one that shares a name with an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
