"""Text corpus preprocessing for language model training. Not imported by the rest of preyweb.

Operators take `documents` (`doc_id`, `text`) or `pages` (`page_id`, `url`, `html`). They select
only the columns they need, so extra columns never cause name collisions, and they do not assume
ids are unique or non-null. `jobs` applies each operator to a directory of tables.
"""

from pyspark import cloudpickle

import preyweb

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(preyweb)
