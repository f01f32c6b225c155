"""Preparing text for language-model training: search, filters, extraction,
duplicate removal, tokens, chat formatting and packing.

Every operator takes and returns DataFrames.  Code that runs in Python tasks
is shipped with the tasks, so executors need not have this package installed.
"""

from pyspark import cloudpickle

import chatguard

cloudpickle.register_pickle_by_value(chatguard)
