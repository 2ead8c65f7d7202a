"""Text corpus preprocessing for language model training: cleaning, scoring, searching, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD;
- each document is processed in full, using memory proportional to the longest one;
- a null ``doc_id`` is preserved and ranks last when breaking ties;
- duplicate ids and duplicate rows are treated as separate documents;
- other columns are never read, regardless of name, and are overwritten if they collide with an output column;
- empty input produces an empty result with the usual schema.

Code that runs inside tasks is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
