"""Preparing text corpora for language-model training.

Operators over a table of documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) or conversations. Each module documents its method and
what it does with NULLs, empty texts and repeated rows; ``jobs`` applies every
operator to the tables of a folder.

Operators add or return only the columns they name. Where a result column is
added to the documents, an existing column of that name is replaced.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers with their code, so a
# cluster needs no copy of the library on its machines.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
